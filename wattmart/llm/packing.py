"""Pack tokenised documents into training sequences, splitting only those that don't fit."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    crc32,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattmart.llm.batches import map_array_batches
from wattmart.llm.bin_completion import complete_bins
from wattmart.llm.tables import read_documents
from wattmart.llm.tokens import TOKEN_DTYPE, read_tokenizer_file
from wattmart.llm.word_encoder import WordEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_CAPACITY = 2048
END_OF_DOCUMENT = 0

# Each shard is packed independently, which on average wastes half a sequence out of thousands.
SHARD_DOCUMENTS = 8192
SHARD_TEXT_BYTES = 64 << 20
SEARCH_STEPS_PER_PIECE = 20

# Larger batches have a lower proportion of distinct words to encode.
_ENCODING_BATCH_BYTES = 16 << 20


def tokenise_and_split(
    documents: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_CAPACITY,
    encoding_bytes: int = _ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Tokenise each text, append end-of-document id 0, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``token_ids``. The tokenizer must split on whitespace and discard it, which
    allows each distinct word in a batch to be encoded only once.
    """
    end_token = np.array([END_OF_DOCUMENT], TOKEN_DTYPE).tobytes()
    piece_bytes = capacity * TOKEN_DTYPE.itemsize

    def init_task() -> Callable[[pa.Array], Iterator[list[bytes]]]:
        encoder = WordEncoder(tokenizer_json)

        def encode_and_split(texts: pa.Array) -> Iterator[list[bytes]]:
            terminated_ids = (ids + end_token for ids in encoder.encode(texts))
            return (
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in terminated_ids
            )

        return encode_and_split

    token_chunks = map_array_batches(
        init_task, "array<binary>", slice_bytes=encoding_bytes
    )
    pieces = posexplode_outer(token_chunks).alias("piece", "token_ids")
    return documents.select("doc_id", pieces).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(token_ids) DIV {TOKEN_DTYPE.itemsize} AS length",
        "token_ids",
    )


def _assign_bins_and_offsets(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the lengths and return each one's bin id and offset within that bin."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    max_steps = SEARCH_STEPS_PER_PIECE * max(len(lengths), 1000)
    for bin_id, bin_lengths in enumerate(complete_bins(lengths, capacity, max_steps)):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            bin_ids[row], offsets[row] = bin_id, offset
            offset += length
    return bin_ids, offsets


def _loads(
    batches: Iterable[pa.RecordBatch], capacity: int, flush_rows: int
) -> Iterator[pa.Table]:
    """Yield full-length pieces immediately, and buffer the rest up to about ``flush_rows`` rows."""
    buffer = []
    for batch in batches:
        lengths = batch["length"].to_numpy(zero_copy_only=False)
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"A piece has 1 to {capacity} tokens")
        yield pa.table(batch.filter(lengths == capacity))
        buffer.append(batch.filter(lengths < capacity))
        if sum(map(len, buffer)) >= flush_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    Pieces are partitioned round-robin, so every shard gets the same length distribution
    regardless of input skew. Each shard is sorted so that task retries pack it deterministically.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for table in filter(len, _loads(batches, capacity, 2 * SHARD_DOCUMENTS)):
            bin_ids, offsets = _assign_bins_and_offsets(
                table["length"].to_pylist(), capacity
            )
            packed = table.append_column("sequence_id", pa.array(base_id + bin_ids))
            yield from packed.append_column("offset", pa.array(offsets)).to_batches(
                1024
            )
            base_id += int(bin_ids.max()) + 1

    partitioned = pieces.repartition(num_shards).sortWithinPartitions(
        xxhash64(*pieces.columns)
    )
    return partitioned.mapInArrow(pack_partition, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_CAPACITY,
    keep_ids: bool = True,
    encoding_bytes: int = _ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Pack all document pieces into the fewest ``capacity``-token sequences the search finds.

    Returns the columns of ``tokenise_and_split`` plus ``ids_crc32``, ``sequence_id`` and
    ``offset``; other input columns are dropped. If ``keep_ids`` is false, token ids are dropped
    before the shuffle, leaving only the packing plan. Each task encodes ``encoding_bytes`` of text
    at a time; smaller values use less memory but run slower, without changing the result.

    A null or empty text yields a single one-token piece. Duplicate rows, and rows with a null or
    duplicate ``doc_id``, are each packed. Pieces of equal length are interchangeable, and empty
    input yields no pieces.
    """
    num_documents, total_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = math.ceil(
        max(num_documents / SHARD_DOCUMENTS, (total_bytes or 0) / SHARD_TEXT_BYTES, 1)
    )
    pieces = tokenise_and_split(documents, tokenizer_json, capacity, encoding_bytes)
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids"))
    return pack_pieces(
        pieces if keep_ids else pieces.drop("token_ids"), num_shards, capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def packing_plan(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to an offset in a 2,048-token sequence."""
    tokenizer_json = read_tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_documents(spark, input_dir), tokenizer_json, keep_ids=False
    )
