"""PII detection in pure SQL: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

from wattmart.functions import strings_sql
from wattmart.llm.columns import let_sql, prefix_scan_sql


class Detector(NamedTuple):
    """Detection rule for one type of PII entity.

    A match of ``pattern`` is accepted if its ``value`` satisfies the ``valid`` predicate. ``hint``
    is a cheap prefilter that must hold for every ``body`` containing a match. ``identity``
    normalises different representations of an entity to the same value.
    """

    kind: str
    pattern: str
    valid: str = "true"
    hint: str = "true"
    identity: str = "lower(value)"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# The Luhn checksum replaces every second digit from the right with the digit sum of its double.
_LUHN_SUM = f"""aggregate(
    transform(
        split(reverse({_DIGITS}), ''),
        (digit, at) -> int(if(at % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
    0, (total, digit) -> total + digit)"""

# The possessive quantifiers and lookbehinds don't affect what matches. They stop Java's regex
# engine from recursing through long digit runs and from retrying at every offset in a long word.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(body, '@')",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid="forall(split(value, '[.]'), part -> (try_cast(part AS int) <= 255) <=> true)",
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        valid=f"if(length({_DIGITS}) IN (16, 17, 18, 19), {_LUHN_SUM} % 10 = 0, false)",
        identity=_DIGITS,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=f"{_DIGITS} RLIKE '^.{{8,15}}$'",
        hint="contains(body, '+')",
        identity=_DIGITS,
    ),
)


def transform_matches_sql(
    pattern: str, result_sql: str, valid: str = "true", hint: str = "true"
) -> str:
    """Build SQL for an array of ``result_sql`` per valid regex match in ``body``, left to right.

    ``result_sql`` can reference the match's ``value`` and its ``start`` and ``end`` offsets in
    code points. Spark has no function that returns all match offsets, so they are computed as a
    prefix sum of the match and gap lengths.
    """
    regex = strings_sql(pattern)
    match_result = let_sql(
        result_sql,
        value="hits[hit]",
        end="ends[hit]",
        start="end - length(value)",
    )
    transformed_matches = let_sql(
        f"transform(chosen, hit -> {match_result})",
        gaps=f"split(body, {regex})",
        ends=prefix_scan_sql(
            "transform(hits, (value, hit) -> length(gaps[hit]) + length(value))"
        ),
    )
    return let_sql(
        f"if(size(chosen) > 0, {transformed_matches}, array())",
        hits=f"if({hint}, regexp_extract_all(body, {regex}, 0), array())",
        chosen=f"filter(transform(hits, (value, hit) -> if({valid}, hit, -1)), hit -> hit >= 0)",
    )


def transform_mentions_sql(detectors: tuple[Detector, ...], result_sql: str) -> str:
    """Apply ``transform_matches_sql`` for each detector and concatenate the results.

    ``result_sql`` can also reference ``kind`` and ``entity``.
    """
    detector_results = (
        transform_matches_sql(
            detector.pattern,
            let_sql(
                result_sql, kind=strings_sql(detector.kind), entity=detector.identity
            ),
            detector.valid,
            detector.hint,
        )
        for detector in detectors
    )
    return f"concat({', '.join(detector_results)})"
