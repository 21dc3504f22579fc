"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from wattmart.llm.tables import CORPUS_SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po an el ut ho".split(),
    "bb": "sch ber gen ung keit zu pf ach ein lich ver ö".split(),
    "cc": "da vy zhi ko pro stv ya bl ych om sk je".split(),
}


def generate_prose(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language, with about a dozen words per line."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ".\n"], [11, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, CORPUS_SCHEMAS["documents"], rows)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to cause name collisions or quoting errors."""
    default_names = (
        "_work0",
        "_work1_key",
        "a.b",
        "body",
        "value",
        "count",
        "start",
        "path",
        "row_key",
    )
    return df.withColumns({name: lit("mine") for name in (*default_names, *names)})


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "Ünï 😀 çödé\u00a0no\u2003break 漢字 İstanbul ΟΔΟΣ e\u0301 \u0301a \x1c\x85 ٣\x00",
    "it's we'LL  <|endoftext|> </s>\r\n\r\n  trailing  ",
    "\ufeffback\\slash 'quoted' \"twice\" $1 {braces}",
    "z" * 20_000,
    generate_prose("long", 30_000),
    generate_prose("twice", 80),
    generate_prose("twice", 80),
]

# Covers nulls in every column, two texts sharing an id, and exact duplicate rows.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, None, None, None, None),
    (None, generate_prose("no id", 70), None, None, None),
    (50, generate_prose("one", 70), "aa", None, None),
    (50, generate_prose("other", 70, "bb"), "bb", "web", 1),
    *[(60, generate_prose("repeated", 70, "bb") + " kim@example.org", "bb", "web", 1)]
    * 3,
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame from ``EDGE_CASE_ROWS``."""
    return create_df(spark, CORPUS_SCHEMAS["documents"], EDGE_CASE_ROWS)
