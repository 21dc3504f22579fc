"""Tests for invertible paragraph sketches against exact set differences."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import create_df
from wattmart.llm.paragraph_sketch import (
    FINGERPRINT_WIDTH,
    paragraphs_with_digests_sql,
    with_difference,
    with_fingerprint_difference,
    with_sketch,
)


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def make_sketch_pairs_df(spark, pairs):
    df = create_df(
        spark,
        "doc_id int, a string, b string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    return with_sketch(with_sketch(df, "a", "old"), "b", "new")


def test_peeling_recovers_exact_paragraph_difference(spark):
    rng = Random(7)
    pairs = [
        *zip(EDGE_CASE_TEXTS[:8], EDGE_CASE_TEXTS[1:8]),
        *(
            [lines(rng.sample(range(n), rng.randint(0, n))) for _ in "ab"]
            for n in range(150)
        ),
    ]
    diff_df = with_difference(
        make_sketch_pairs_df(spark, pairs), "old", "new"
    ).selectExpr(
        "doc_id",
        f"{paragraphs_with_digests_sql('a', 'difference.removed')} AS removed",
        f"{paragraphs_with_digests_sql('b', 'difference.added')} AS added",
        "difference.likeness",
    )
    for pair, row in zip(
        pairs, collect_by_doc_id(diff_df, "removed", "added", "likeness"), strict=True
    ):
        old, new = map(paragraphs, pair)
        jaccard = len(old & new) / len(old | new) if old | new else 1
        assert (set(row[0]), set(row[1]), row[2]) == (old - new, new - old, jaccard)


def test_required_width_scales_with_difference_not_document_length(spark):
    pairs = [
        (lines(range(20_000)), lines(range(2, 20_001))),
        (lines(range(10_000)), lines(range(5_000, 15_000))),
    ]
    small_diff, large_diff = collect_by_doc_id(
        with_difference(make_sketch_pairs_df(spark, pairs), "old", "new"), "difference"
    )
    assert (len(small_diff.removed), len(small_diff.added), small_diff.width) == (
        2,
        1,
        FINGERPRINT_WIDTH,
    )
    assert (len(large_diff.removed), len(large_diff.added), large_diff.likeness) == (
        5000,
        5000,
        1 / 3,
    )
    assert 10_000 / 3 < large_diff.width < 20_000


def test_decodes_small_difference_from_fingerprints_only(spark):
    pairs = [
        (lines(range(500)), lines(range(2, 501))),
        (lines(range(500)), ""),
        (None, None),
    ]
    df = with_difference(make_sketch_pairs_df(spark, pairs), "old", "new")
    df = with_fingerprint_difference(df, "old.fingerprint", "new.fingerprint", "alone")
    (full_diff, fingerprint_diff), (_, oversized_diff), (_, empty_diff) = (
        collect_by_doc_id(df, "difference", "alone")
    )
    assert tuple(fingerprint_diff) == (True, full_diff.removed, full_diff.added)
    assert not oversized_diff.complete
    assert tuple(empty_diff) == (True, [], [])


def test_fingerprint_depends_on_full_paragraph_set(spark):
    texts = [
        "a\nb",
        " b\r\n\na\na",
        "a\nc",
        None,
        " \n",
        lines(range(999)),
        lines(range(1000)),
    ]
    fingerprints = collect_by_doc_id(
        with_sketch(documents(spark, texts)), "sketch.fingerprint"
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
    ]
    assert max(map(len, fingerprints)) < 32 * 3 * FINGERPRINT_WIDTH


def test_null_sketch_returns_null_and_width_mismatch_raises(spark):
    df = make_sketch_pairs_df(spark, [("a", "b")]).selectExpr(
        "*", "if(doc_id < 0, old, NULL) AS none"
    )
    assert collect_by_doc_id(with_difference(df, "none", "new"), "difference") == [None]
    with pytest.raises(Exception, match="different widths"):
        with_difference(with_sketch(df, "b", "new", width=9), "old", "new").collect()
