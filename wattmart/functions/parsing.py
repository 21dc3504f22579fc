"""Strict parsers for the headers, numbers and timestamps in raw source text.

Each parser returns null for invalid input and never raises. Input is validated against a regex
first, because Spark's casts also accept values such as '1d', 'NaN' or 'Infinity'.
"""

from __future__ import annotations

from wattmart.functions import strings_sql

# Placeholder that exports use for a missing number.
MISSING_CELL = "-"

# (pattern, replacement) pairs, applied in order to normalise an export's header line.
HEADER_REWRITES = (
    ("∅", "avg"),
    ("€", "eur"),
    (r"\[([^;\]]*)\]", " $1"),
    ("(?iu)Calculated resolutions", ""),
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Patterns for a number ('-1.5e3'), an export timestamp ('Mar 5, 2021 1:00 PM') and a flow
# document timestamp ('2021-03-05T13:00Z').
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
EXPORT_TIME_PATTERN = r"(?i)[a-z]{3} \d\d?, (?!0000)\d{4} (?:0?[1-9]|1[0-2]):\d\d [ap]m"
DOCUMENT_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\dZ"


def full_match_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether the entire text matches the pattern."""
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {strings_sql(anchored_pattern)}"


def normalise_headers_sql(header_line: str) -> str:
    """The headers in snake case: 'Lignite [MWh] Calculated resolutions' gives 'lignite_mwh'."""
    cleaned = header_line
    for rewrite in HEADER_REWRITES:
        cleaned = f"regexp_replace({cleaned}, {strings_sql(*rewrite)})"
    snake_cased = f"regexp_replace(lower({cleaned}), '[^a-z0-9;]+', '_')"
    return f"split(btrim({snake_cased}, '_'), '_?;_?')"


def _parse_finite_decimal_sql(text: str, padding: str) -> str:
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    number = f"nanvl(try_cast({text} AS double) % double('Infinity'), NULL)"
    return f"if({full_match_sql(text, f'{padding}*{DECIMAL_PATTERN}{padding}*')}, {number}, NULL)"


def parse_export_number_sql(cell: str) -> str:
    """Return SQL that parses an export cell as a finite number.

    Comma thousands separators and surrounding spaces are allowed.
    """
    return _parse_finite_decimal_sql(f"replace({cell}, ',')", " ")


def parse_export_time_sql(cell: str) -> str:
    """Return SQL that parses an export cell as a wall-clock timestamp, or null if invalid."""
    year_and_time = f"substring_index({cell}, ', ', -1)"
    year = f"int(substring({year_and_time}, 1, 4))"
    # find_in_set returns 0 for an unknown month, which results in a null timestamp.
    month = f"find_in_set(lower(substring({cell}, 1, 3)), '{','.join(MONTHS)}')"
    day = f"int(substring_index(substring({cell}, 5, 3), ',', 1))"
    hour_12 = f"int(substring_index(substring({year_and_time}, 6, 3), ':', 1))"
    hour = f"{hour_12} % 12 + if(substring({cell}, -2, 1) IN ('P', 'p'), 12, 0)"
    minute = f"int(substring({cell}, -5, 2))"
    timestamp = f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"
    return f"if({full_match_sql(cell, EXPORT_TIME_PATTERN)}, {timestamp}, NULL)"


def parse_document_number_sql(text: str) -> str:
    """Return SQL that parses a flow document element as a finite number.

    Surrounding whitespace is allowed.
    """
    return _parse_finite_decimal_sql(text, r"\s")


def parse_document_time_sql(text: str) -> str:
    """Return SQL that parses a flow document element as a UTC timestamp_ntz, or null if invalid."""
    is_match = full_match_sql(text, rf"\s*{DOCUMENT_TIME_PATTERN}\s*")
    return f"if({is_match}, try_cast(substring_index({text}, 'Z', 1) AS timestamp_ntz), NULL)"
