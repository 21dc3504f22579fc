"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage reads the previous stage's output and writes its result to Parquet before the next
stage starts. All stages except the last return the ``documents`` schema.

Every stage processes texts of any length without truncation, drops extra columns regardless of
their names, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wattmart.llm.compression_bands import fit_corpus_thresholds, judge_quality
from wattmart.llm.language import identify_languages, is_held_out, train_dictionaries
from wattmart.llm.near_duplicates import drop_near_duplicates
from wattmart.llm.packing import TOKENIZER_FILE, pack_documents
from wattmart.llm.sanitisation import sanitise
from wattmart.llm.tables import read_corpus_table
from wattmart.llm.tokens import read_tokenizer_file
from wattmart.operators.placement import repartition_across_cores
from wattmart.storage import files
from wattmart.storage.parquet import store
from wattmart.storage.workspace import resolve_output_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Packing shares its executors with idle Python workers left over from earlier stages, so it uses
# smaller encoding batches than when it runs standalone.
ENCODING_BATCH_BYTES = 4 << 20


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop documents whose language cannot be identified.

    Null texts, empty texts and ties between languages are dropped, as is every row if there are no
    training labels. A null ``lang`` alone does not drop a row. Duplicate rows get the same result.
    """
    dictionaries = train_dictionaries(docs.filter(~is_held_out()))
    identified_df = identify_languages(
        repartition_across_cores(docs.select(DOCUMENT_COLUMNS)), dictionaries
    )
    return identified_df.filter("NOT rejected").select(DOCUMENT_COLUMNS)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, or unusually repetitive or incompressible.

    Null and empty texts are dropped. Texts exactly at a threshold pass. Duplicate rows get the same result.
    """
    return (
        judge_quality(docs, fit_corpus_thresholds(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id per cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null ids sort last, and a hash breaks ties between equal ids.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and any text that reveals it. No rows are dropped.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are left unchanged.
    """
    n_chars = expr("if(sanitised <=> text, n_chars, length(sanitised))")
    masked_df = sanitise(docs).withColumns(
        {"n_chars": n_chars, "text": col("sanitised")}
    )
    return masked_df.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return each chunk with its token ids and position in a packed sequence.

    A null or empty text yields one single-token chunk. Duplicate rows are each packed.
    """
    return pack_documents(
        docs, read_tokenizer_file(TOKENIZER_FILE), encoding_bytes=ENCODING_BATCH_BYTES
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_per_class),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a table named after it in ``output_dir``. Rerunning with the same directory
    resumes after the last completed stage, so use a new directory for new documents.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.join_path(resolved_dir, name)
        if not files.is_committed(spark, path):
            store(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
