"""Tests for the pipeline from raw documents to packed sequences. Texts and addresses are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import list_data_files, create_df, stopped_at, collect_sorted_tuples
from wattmart.llm.tables import CORPUS_SCHEMAS

STAGES = dict(corpus_pipeline.STAGES)
ALL_IDS = [None, None, *range(11), 50, 50, 60, 60, 60]


def test_pipeline_applies_every_stage_and_resumes_after_interruption(spark, tmp_path):
    clean_docs = [
        (generate_prose(seed, 150, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(20)
    ]
    dirty_docs = [
        ("12345 " * 80, "aa"),
        (generate_prose("short", 30), "aa"),
        clean_docs[0],
        (clean_docs[1][0] + " kalo", None),
        (generate_prose("private", 100) + " kim@example.org", "aa"),
    ]
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in enumerate(clean_docs + dirty_docs)
    ]
    create_df(spark, CORPUS_SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dir = f"{tmp_path}/out"

    with stopped_at(corpus_pipeline, "sanitise"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    files_before_resume = list_data_files(output_dir)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert files_before_resume < list_data_files(output_dir)

    stage_outputs = {
        name: collect_sorted_tuples(spark.read.parquet(f"{output_dir}/{name}"))
        for name in STAGES
    }
    assert [[row[0] for row in rows[40:]] for rows in stage_outputs.values()] == [
        *([41, 42, 43, 44], [42, 43, 44]),
        *[[44]] * 3,
    ]
    masked_text = generate_prose("private", 100) + " [EMAIL]"
    assert stage_outputs["pii"] == [
        *rows[:40],
        (44, masked_text, "aa", "web", len(masked_text)),
    ]
    assert collect_sorted_tuples(packed_df) == stage_outputs["best_fit_packing"]


@pytest.mark.parametrize(
    ("name", "must_stay", "must_go"),
    [
        ("language_id", [None, 8, 9, 10], [0, 1, 2]),
        ("quality_rules", [None, 8, 9, 10, 50, 50, 60, 60, 60], range(8)),
        ("jaccard_join", [None, 0, *range(3, 10), 50, 50, 60], [1, 2, 10]),
        ("pii", ALL_IDS, []),
        ("best_fit_packing", ALL_IDS, []),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, name, must_stay, must_go
):
    assert len(ALL_IDS) == len(EDGE_CASE_ROWS)
    input_df = with_conflicting_columns(
        make_edge_case_documents(spark), "kept", "rejected", "sanitised", "length"
    )
    result_df = STAGES[name](spark, input_df, "")
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == make_edge_case_documents(spark).dtypes
    ids = [row[0] for row in collect_sorted_tuples(result_df, "doc_id")]
    assert [doc_id for doc_id in ids if doc_id in must_stay] == must_stay
    assert set(ids).isdisjoint(must_go)
    assert STAGES[name](spark, input_df.limit(0), "").collect() == []
