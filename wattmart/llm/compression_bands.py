"""Quality filters that use compression ratios to detect repetitive text and random noise."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, percentile_approx

from wattmart.llm.batches import map_list_batches
from wattmart.llm.columns import with_struct_fields
from wattmart.llm.ratio_statistics import (
    LENGTH_STEPS,
    RATIO_STEPS,
    Band,
    build_ratio_bands,
    is_outlier_group,
    compute_ratio_stats_by_length,
)
from wattmart.llm.tables import read_documents

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_bytes bigint, ratio double, chunk_ratios array<double>
"""

# Removing whitespace and continuation bytes from UTF-8 leaves one byte per word character.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filters.

    ``bands`` lists the minimum and maximum compression ratio (compressed / original size) at
    selected lengths in bytes. Longer prose compresses better, so the bounds decrease with length,
    and are interpolated on log length between entries. The defaults target prose in alphabetic
    scripts. They stay below the ratios of Base64, random letters (from 2 KB) and hex words
    (from 6 KB).

    ``usual_bands`` tightens these bounds to the typical range of a corpus, and ``language_bands``
    overrides ``usual_bands`` for specific ``lang`` values. ``fit_corpus_thresholds`` derives both.
    """

    bands: tuple[Band, ...] = (
        (64, 0.45, 1.10),
        (256, 0.35, 0.89),
        (512, 0.31, 0.81),
        (1024, 0.27, 0.70),
        (2048, 0.245, 0.59),
        (4096, 0.22, 0.55),
        (5120, 0.214, 0.51),
        (8192, 0.202, 0.49),
        (65536, 0.15, 0.47),
    )
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    usual_bands: tuple[Band, ...] = ()
    language_bands: tuple[tuple[str, tuple[Band, ...]], ...] = ()

    def band_sql(self, length: str) -> tuple[str, str]:
        """Return SQL expressions for the minimum and maximum compression ratio at ``length``."""

        def interpolate_sql(bands: tuple[Band, ...], bound_idx: int) -> str:
            when_clauses = " ".join(
                f"WHEN {length} < {upper[0]} THEN {lower[bound_idx]}D + {upper[bound_idx] - lower[bound_idx]}D"
                f" * log({upper[0] / lower[0]}D, greatest({length} / {lower[0]}, 1))"
                for lower, upper in pairwise(bands)
            )
            last_bound = f"{bands[-1][bound_idx]}D"
            return (
                f"CASE {when_clauses} ELSE {last_bound} END"
                if when_clauses
                else last_bound
            )

        def build_bound_sql(bound_idx: int, tighten_fn: str) -> str:
            corpus_bound = (
                interpolate_sql(self.usual_bands, bound_idx)
                if self.usual_bands
                else "NULL"
            )
            language_clauses = " ".join(
                f"WHEN X'{lang.encode().hex()}' THEN {interpolate_sql(bands, bound_idx)}"
                for lang, bands in self.language_bands
            )
            if language_clauses:
                corpus_bound = (
                    f"CASE binary(lang) {language_clauses} ELSE {corpus_bound} END"
                )
            return f"{tighten_fn}({interpolate_sql(self.bands, bound_idx)}, {corpus_bound})"

        return build_bound_sql(1, "greatest"), build_bound_sql(2, "least")


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start
        for start, count in enumerate(map(trigram_counts.get, trigrams))
        if count > 1
    ]
    return len({start + offset for start in starts for offset in range(3)})


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        len(text),
    )


def _make_metrics_fn(chunk_bytes: int) -> Callable[[list[bytes]], Iterator[tuple]]:
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False
    )
    compress = zstandard.ZstdCompressor(compression_params=compression_params).compress

    def compute_ratio(data: bytes) -> float | None:
        return len(compress(data)) / len(data) if data else None

    def compute_metrics(text: bytes) -> tuple:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        return (
            *_compute_text_counts(text),
            compute_ratio(text),
            [compute_ratio(text[i : i + chunk_bytes]) for i in starts],
        )

    return lambda texts: map(compute_metrics, texts)


def judge_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add word counts, zstandard compression ratios and a ``kept`` flag to each document.

    ``base_failed`` flags documents with too few words or too many words in repeated trigrams.
    ``within_bands`` checks the full-text ``ratio`` and the share of ``repetitive_chunks`` and
    ``incompressible_chunks`` in ``n_chunks``, which catches bad sections that the overall ratio
    would mask. The last chunk is aligned to the end of the text so all chunks have equal length.
    A document is kept if it passes both checks; otherwise ``reason`` names the first failed rule.

    Null or empty text has zero counts and a null ratio, and fails the minimum word count. Ratio
    bounds are inclusive. Text is never truncated, duplicate rows get the same result, existing
    output columns are overwritten, and empty input produces empty output.
    """
    metrics_df = with_struct_fields(
        documents,
        map_list_batches(lambda: _make_metrics_fn(limits.chunk_bytes), _METRICS_SCHEMA),
    )
    min_ratio, max_ratio = limits.band_sql("n_bytes")
    min_chunk_ratio, max_chunk_ratio = limits.band_sql(str(limits.chunk_bytes))
    too_short = f"n_words < {limits.min_words}"
    too_repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    bad_chunk_count = "repetitive_chunks + incompressible_chunks"
    band_failure_reason = f"""CASE
        WHEN {bad_chunk_count} > {limits.max_bad_chunk_share} * n_chunks
        THEN if(repetitive_chunks < incompressible_chunks, 'incompressible', 'repetitive')
            || if({bad_chunk_count} < n_chunks, ' in parts', '')
        WHEN ratio < {min_ratio} THEN 'repetitive'
        WHEN ratio > {max_ratio} THEN 'incompressible'
    END"""
    base_failure_reason = f"CASE WHEN {too_short} THEN 'too few words' WHEN {too_repetitive} THEN 'repeats' END"
    column_exprs = {
        "n_chunks": "size(chunk_ratios)",
        "repetitive_chunks": f"size(filter(chunk_ratios, part -> part < {min_chunk_ratio}))",
        "incompressible_chunks": f"size(filter(chunk_ratios, part -> part > {max_chunk_ratio}))",
        "base_failed": f"{too_short} OR {too_repetitive}",
    }
    return (
        metrics_df.withColumns({name: expr(sql) for name, sql in column_exprs.items()})
        .withColumn("within_bands", isnull(expr(band_failure_reason)))
        .withColumn(
            "reason", expr(f"nvl({base_failure_reason}, {band_failure_reason})")
        )
        .withColumn("kept", isnull("reason"))
    )


def fit_bands(
    reference_df: DataFrame, tail_fraction: float = 0.01, margin: float = 0.1
) -> QualityThresholds:
    """Fit ratio bands to trusted documents, for a script or genre that the defaults don't suit.

    Documents that pass the word count checks are bucketed by length to the nearest power of two.
    Each bucket's band excludes ``tail_fraction`` of the ratios at either end and is then widened
    by the relative ``margin``. Falls back to the default bands if no documents pass.
    """
    valid_df = judge_quality(reference_df).where("NOT base_failed")
    length_buckets = valid_df.groupBy(expr("bigint(pow(2, round(log2(n_bytes))))"))
    quantiles = length_buckets.agg(
        percentile_approx("ratio", [tail_fraction, 1 - tail_fraction])
    ).collect()
    bands = [
        (size, low * (1 - margin), high * (1 + margin))
        for size, (low, high) in quantiles
    ]
    return QualityThresholds(bands=tuple(sorted(bands)) or QualityThresholds.bands)


def fit_corpus_thresholds(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> QualityThresholds:
    """Tighten ``limits`` to the typical compression ratios of a possibly noisy corpus.

    Uses every document that passes ``limits``, in a single pass that shuffles and collects only a
    histogram. Each band is built around the median ratio for its length, with a width based on the
    median absolute deviation, so low-quality text is detected as long as it is a minority at that
    length. A ``lang`` with outlying ratios gets its own bands. Returns ``limits`` unchanged if
    there are too few documents.
    """
    bin_cols = (
        expr(f"int(round({LENGTH_STEPS} * log2(n_bytes))) AS step"),
        expr(f"round({RATIO_STEPS} * ratio) / {RATIO_STEPS} AS ratio"),
    )
    valid_df = judge_quality(documents.select("text", "lang"), limits).where("kept")
    histogram = (
        valid_df.groupBy("lang", *bin_cols)
        .agg(F.count("*").alias("n_docs"))
        .toArrow()
        .to_pandas()
    )
    corpus_stats = compute_ratio_stats_by_length(histogram)
    if not corpus_stats:
        return limits
    language_stats = (
        (lang, compute_ratio_stats_by_length(group))
        for lang, group in histogram.groupby("lang")
    )
    language_bands = tuple(
        (lang, build_ratio_bands(stats))
        for lang, stats in language_stats
        if is_outlier_group(stats, corpus_stats)
    )
    return replace(
        limits,
        usual_bands=build_ratio_bands(corpus_stats),
        language_bands=language_bands,
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document's quality using word counts and corpus-fitted compression bands."""
    documents = read_documents(spark, input_dir)
    return judge_quality(documents, fit_corpus_thresholds(documents)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "within_bands", "ratio"),
        *("n_chunks", "repetitive_chunks", "incompressible_chunks"),
    )
