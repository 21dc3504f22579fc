"""Tests for shared column expressions and batch processing helpers."""

from __future__ import annotations

from itertools import accumulate

from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import create_df, collect_sorted_tuples
from wattmart.llm.batches import BATCH_BYTES, per_group, map_list_batches
from wattmart.llm.columns import utf32_substring_sql, prefix_scan_sql


def test_prefix_scan_handles_arrays_of_any_length(spark):
    arrays = [
        [(7 * k) % 11 for k in range(size)]
        for size in (0, 1, 2, 3, 4, 5, 31, 32, 33, 1000)
    ]
    result_df = create_df(
        spark, "doc_id int, numbers array<int>", enumerate(arrays)
    ).selectExpr(
        "doc_id",
        f"{prefix_scan_sql('numbers')} AS totals",
        f"{prefix_scan_sql('numbers', 'greatest({}, {})')} AS peaks",
    )
    expected = [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]
    assert collect_by_doc_id(result_df, "totals", "peaks") == expected


def test_substring_preserves_non_bmp_characters_and_byte_order_marks(spark):
    substring_sql = utf32_substring_sql("encode(text, 'UTF-32')", "1", "4")
    result_df = documents(spark, ["😀\ufeff😀ab", "a", None]).selectExpr(
        "doc_id", f"{substring_sql} AS part"
    )
    assert collect_by_doc_id(result_df, "part") == ["\ufeff😀a", "", None]


def test_batch_size_is_bounded_without_splitting_texts(spark):
    texts = ["x" * (BATCH_BYTES // 3)] * 12 + ["y" * 3 * BATCH_BYTES]
    sizes = map_list_batches(
        lambda: lambda batch: [(len(t), len(batch)) for t in batch], "own int, n int"
    )
    actual = collect_by_doc_id(
        documents(spark, texts).coalesce(1).withColumn("sizes", sizes), "sizes"
    )
    assert [row.own for row in actual] == [len(text) for text in texts]
    assert max(row.n for row in actual) <= 4


def test_groups_are_complete_and_sorted_across_batches(spark):
    def summarise(key, rows):
        values = [value for value, in rows]
        yield *key, len(values), values == sorted(values)

    input_df = spark.range(60_000).selectExpr(
        "-id AS value", "nullif(id % 3, 0) AS key"
    )
    result_df = per_group(
        input_df, ["key"], summarise, "key bigint, n int, ordered boolean", ["value"]
    )
    assert collect_sorted_tuples(result_df) == [
        (None, 20_000, True),
        (1, 20_000, True),
        (2, 20_000, True),
    ]
