"""Language identification by comparing compressed sizes across per-language dictionaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    xxhash64,
)

from wattmart.functions import strings_sql
from wattmart.llm.batches import map_list_batches
from wattmart.llm.columns import let_sql, unused_column_prefix, with_struct_fields
from wattmart.llm.tables import read_corpus_table, read_documents

UNDETERMINED = "und"

# Keeps the total dictionary size under 150 MB with the default sample settings.
MAX_LANGUAGES = 256

# Compress in chunks, since a long text's own history would soon outweigh the dictionary.
CHUNK_BYTES = 2048

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"


def train_dictionaries(
    labelled_df: DataFrame, max_excerpts: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from a bounded sample of ``text``.

    Each dictionary holds up to ``max_excerpts`` excerpts of ``excerpt_chars`` characters, taken
    from the middle of documents. Excerpts are hashed into ``max_excerpts`` buckets, keeping the
    one with the lowest hash per bucket. This deduplicates excerpts, makes the sample independent
    of row order, and avoids skew from large languages. Rows with a null ``lang`` or no letters
    are ignored.
    """
    excerpt_start = f"greatest(int((length(text) - {excerpt_chars}) / 2), 1)"
    dictionary_rows = (
        labelled_df.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .selectExpr(
            "lang", f"substr(text, {excerpt_start}, {excerpt_chars}) AS excerpt"
        )
        .withColumn("draw", xxhash64("excerpt"))
        .groupBy("lang", pmod("draw", lit(max_excerpts)))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), "\n").cast("binary"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(dictionary_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    return {lang: bytes(content) for lang, content in dictionary_rows}


def _make_compressed_size_fn(
    dict_contents: list[bytes], level: int
) -> Callable[[list[bytes]], Iterator[list[int]]]:
    def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
        compression_params = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=CHUNK_BYTES,
            dict_size=max(map(len, dict_contents)),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=compression_params)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=compression_params
        )

    compressors = [make_compressor(content) for content in dict_contents]

    def compute_compressed_sizes(text: bytes) -> list[int]:
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        return [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]

    return lambda texts: map(compute_compressed_sizes, texts)


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Add ``lang_pred``, the language whose dictionary gives the smallest compressed size.

    ``score`` is the margin, from 0 to 1: the fraction of bytes saved relative to the second-best
    language, or 1 if there is only one language. ``rejected`` flags margins below ``min_margin``,
    which are typical of mixed-language, unknown-language and very short texts. The prediction
    uses only the ``text`` column.

    Text that is null or has no letters is labelled 'und', scored 0 and rejected, as is all text if
    ``dictionaries`` is empty. Ties are broken alphabetically. Text is never truncated, duplicate
    rows get the same result, existing output columns are overwritten, and empty input produces
    empty output.
    """
    languages = sorted(dictionaries)
    dict_contents = [dictionaries[lang] for lang in languages]
    sizes_col = unused_column_prefix(documents)
    sizes_df = documents.withColumn(
        sizes_col,
        map_list_batches(
            lambda: _make_compressed_size_fn(dict_contents, level), "array<bigint>"
        ),
    )
    prediction_sql = let_sql(
        f"""named_struct(
            'lang_pred', array({strings_sql(UNDETERMINED, *languages)})[winner],
            'score', margin,
            'rejected', winner = 0 OR margin < {min_margin})""",
        ranked=f"sort_array({sizes_col})",
        winner=f"if({_HAS_LETTER}, int(nvl(array_position({sizes_col}, get(ranked, 0)), 0)), 0)",
        margin="if(winner = 0, 0D, nvl(1 - ranked[0] / get(ranked, 1), 1D))",
    )
    return with_struct_fields(sizes_df, expr(prediction_sql)).drop(sizes_col)


def is_held_out() -> Column:
    """Flag the third of the documents held out for evaluation, using a checksum of ``doc_id``."""
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build dictionaries from the training split and predict the language of every document."""
    train_df = read_corpus_table(spark, input_dir, "documents").filter(~is_held_out())
    predictions_df = identify_languages(
        read_documents(spark, input_dir), train_dictionaries(train_df)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
