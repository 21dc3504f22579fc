"""Tests for the quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from pydoc_data.topics import topics
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import keep_prose
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tests.support import get_physical_plan
from wattmart.llm.compression_bands import (
    QualityThresholds,
    document_quality,
    fit_bands,
    judge_quality,
)
from wattmart.llm.tables import read_documents

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_plainly(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text := text or "")
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    n_repeat_words = sum(
        any(
            trigram_counts[tuple(words[i : i + 3])] > 1
            for i in range(max(pos - 2, 0), pos + 1)
        )
        for pos in range(len(words))
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:pos] for pos, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def generate_base64_noise(n_words: int) -> str:
    rng = Random(n_words)
    return " ".join(b64encode(rng.randbytes(15)).decode() for _ in range(n_words))


def generate_random_letters(n_words: int) -> str:
    rng = Random(n_words)
    letter_groups = (
        rng.choices(ascii_lowercase, k=rng.randint(2, 10)) for _ in range(n_words)
    )
    return " ".join(map("".join, letter_groups))


def generate_symbol_heavy_text(n_words: int) -> str:
    return " ".join(f"{word}###" for word in generate_prose("junk", n_words).split())


def generate_varied_length_prose(count: int, lang: str = "aa") -> list[str]:
    return [
        generate_prose(seed, round(60 * 50 ** (seed / count)), lang)
        for seed in range(count)
    ]


def test_counts_match_reference_implementation(spark, sample_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "#a\n#a\n \n \n#a\r\n<|>",
        generate_prose(1, 49),
    ]
    assert collect_by_doc_id(
        judge_quality(documents(spark, texts)), *COUNT_COLUMNS
    ) == [*map(counted_plainly, texts)]
    texts = collect_by_doc_id(read_documents(spark, sample_dir), "text")
    assert collect_by_doc_id(document_quality(spark, sample_dir), *COUNT_COLUMNS) == [
        *map(counted_plainly, texts)
    ]


def test_each_rule_reports_its_rejection_reason(spark):
    listing = " ".join(f"catalogue-entry-number-{i}" for i in range(400))
    cases = {
        generate_prose(1, 50): None,
        generate_prose(1, 49): "too few words",
        " ".join([generate_prose(2, 40)] * 2): "repeats",
        listing: "repetitive",
        generate_base64_noise(60): "incompressible",
        generate_base64_noise(5000): "incompressible",
        generate_prose(3, 2000) + " " + listing: "repetitive in parts",
        generate_prose(3, 2000)
        + " "
        + generate_base64_noise(450): "incompressible in parts",
        generate_prose(3, 2000) + " " + generate_base64_noise(60): None,
    }
    actual = collect_by_doc_id(judge_quality(documents(spark, cases)), "reason", "kept")
    assert actual == [(reason, reason is None) for reason in cases.values()]


def test_english_prose_of_any_length_is_within_bands(spark):
    words = " ".join(topics[name] for name in ("objects", "execmodel", "types")).split()
    texts = [" ".join(words[:count]) for count in (50, 100, 300, 1000, 3000, 6000)]
    assert (
        collect_by_doc_id(judge_quality(documents(spark, texts)), "reason")
        == [None] * 6
    )


def test_rejects_long_random_letters_and_hex_dumps_even_in_noise_only_corpus(spark):
    texts = [
        generate_random_letters(n_words) for n_words in (*range(300, 3000, 100), 20_000)
    ]
    texts += [
        Random(size).randbytes(size).hex(" ", 4) for size in (2300, 20_000, 150_000)
    ]
    assert set(collect_by_doc_id(judge_quality(documents(spark, texts)), "reason")) == {
        "incompressible"
    }
    assert keep_prose(spark, documents(spark, texts), "").collect() == []


def test_drops_long_low_quality_sample_documents_and_keeps_clean_ones(
    spark, sample_dir
):
    docs = read_documents(spark, sample_dir)
    labelled_df = docs.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    low_quality_ids = set(
        collect_by_doc_id(
            labelled_df.filter("quality = 0 AND octet_length(text) > 5000"), "doc_id"
        )
    )
    quality_df = document_quality(spark, sample_dir)
    results = collect_by_doc_id(quality_df, "doc_id", "base_failed", "kept")
    kept_ids = {doc_id for doc_id, _, kept in results if kept}
    out_of_band_ids = {
        doc_id for doc_id, base_failed, kept in results if not base_failed and not kept
    }
    assert low_quality_ids & out_of_band_ids and low_quality_ids.isdisjoint(kept_ids)
    assert out_of_band_ids.isdisjoint(
        collect_by_doc_id(labelled_df.filter("quality = 1"), "doc_id")
    )
    assert (
        set(collect_by_doc_id(keep_prose(spark, docs, sample_dir), "doc_id"))
        == kept_ids
    )


def test_thresholds_ignore_noisy_near_duplicates_and_keep_length_outliers(spark):
    clean_texts = [
        *generate_varied_length_prose(200),
        generate_prose("short", 50),
        generate_prose("long", 30_000),
    ]
    noisy_text = generate_symbol_heavy_text(1000)
    corpus_df = documents(
        spark, [*clean_texts, *(f"{noisy_text} {i}" for i in range(500))]
    )
    assert all(collect_by_doc_id(judge_quality(corpus_df), "kept"))
    assert collect_by_doc_id(keep_prose(spark, corpus_df, ""), "doc_id") == [
        *range(len(clean_texts))
    ]


def test_keeps_minority_language_that_compresses_better(spark):
    minority_df = documents(spark, generate_varied_length_prose(50, "bb")).withColumn(
        "lang", lit("b'b")
    )
    corpus_df = documents(spark, generate_varied_length_prose(400)).union(minority_df)
    assert keep_prose(spark, corpus_df, "").count() == 450


def test_thresholds_are_interpolated_by_log_length(spark):
    thresholds = QualityThresholds(bands=((100, 0.4, 1.0), (400, 0.2, 0.6)))
    lengths_df = spark.sql("VALUES 0, 200, 999 AS lengths(n)")
    actual = [
        tuple(row) for row in lengths_df.selectExpr(*thresholds.band_sql("n")).collect()
    ]
    assert actual == [(0.4, 1.0), pytest.approx((0.3, 0.8)), (0.2, 0.6)]


def test_bands_can_be_fitted_to_less_compressible_script(spark):
    rng = Random(1)
    cjk_chars = [chr(0x4E00 + 5 * i) for i in range(4000)]
    words = ["".join(rng.choices(cjk_chars, k=2)) for _ in range(20_000)]
    cjk_df = documents(
        spark, [" ".join(rng.sample(words, n)) for n in range(60, 3000, 49)]
    )
    assert not all(collect_by_doc_id(judge_quality(cjk_df), "kept"))
    assert all(
        collect_by_doc_id(
            judge_quality(cjk_df, fit_bands(cjk_df.filter("doc_id % 2 = 0"))), "kept"
        )
    )
    assert fit_bands(cjk_df.limit(0)) == QualityThresholds()


def test_filtering_on_kept_evaluates_compression_udf_once(spark, sample_dir):
    plan = get_physical_plan(
        judge_quality(read_documents(spark, sample_dir)).filter("kept")
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
