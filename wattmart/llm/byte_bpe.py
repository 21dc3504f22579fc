"""Byte-level BPE that looks up each pre-token directly and falls back to byte merges on a miss."""

from __future__ import annotations

import struct
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from wattmart.llm.batches import map_list_batches
from wattmart.llm.columns import with_struct_fields
from wattmart.llm.perfect_hash import PerfectHash
from wattmart.llm.tables import read_documents
from wattmart.llm.tokens import TOKEN_DTYPE, EncodingCache, read_tokenizer_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizer pattern used to train the ranks: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge adjacent parts in O(n log n), lowest rank first and leftmost on a tie.

    The parts form a doubly linked list: ``ends[start]`` is the end offset of the part at
    ``start``, or 0 once it has been merged into its predecessor, and ``starts[end]`` is the back
    pointer. Stale heap entries, whose parts changed after they were pushed, are skipped.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(piece[starts[start] : end])) is not None:
            heappush(heap, (rank, starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


class Vocabulary:
    """Token ranks, with a lookup table indexed by a minimal perfect hash."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        self._slots = [
            (tokens[index], struct.pack("<I", ranks[tokens[index]]))
            for index in np.argsort(self._hash.slots(tokens))
        ]

    def encode(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield the packed token IDs for each pre-token."""
        for piece, slot in zip(pieces, self._hash.slots(pieces).tolist()):
            token, token_id = self._slots[slot]
            if token == piece:
                yield token_id
            else:
                ids = merge_bytes(piece, self.ranks)
                yield struct.pack(f"<{len(ids)}I", *ids)


def _make_encoder(
    vocabulary: Vocabulary, pattern: str
) -> Callable[[list[bytes]], list[bytes]]:
    split = regex.compile(pattern).findall
    cache = EncodingCache(
        lambda pieces: vocabulary.encode([piece.encode() for piece in pieces])
    )
    return lambda texts: cache.join(
        [split(text.decode(errors="replace")) for text in texts]
    )


def encode_texts(
    documents_df: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each full text and add ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    Each match of ``pattern`` is encoded independently. Special tokens are treated as plain text,
    and invalid UTF-8 is replaced with U+FFFD. Null or empty text produces no tokens. Tied merges
    are applied leftmost first, and even a very long word is encoded in O(n log n). Duplicate rows
    are preserved, existing output columns are overwritten, and empty input produces empty output.
    """
    token_ids = map_list_batches(lambda: _make_encoder(vocabulary, pattern), "binary")
    encoded_df = with_struct_fields(
        documents_df, F.struct(token_ids.alias("token_ids"))
    )
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(token_ids) DIV {TOKEN_DTYPE.itemsize}")
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. Null ``token_ids`` are
    treated as empty, and an out-of-vocabulary ID makes the row's result null.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())

    def decode(rows: list[bytes]) -> list[bytes | None]:
        ids = np.frombuffer(b"".join(rows), TOKEN_DTYPE)
        offsets = np.cumsum([0, *map(len, rows)]) // TOKEN_DTYPE.itemsize
        row_tokens = pa.ListArray.from_arrays(
            offsets, tokens.take(np.minimum(ids, unknown_id))
        )
        return pc.binary_join(row_tokens, b"").to_pylist()

    token_ids = coalesce("token_ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", map_list_batches(lambda: decode, "binary", token_ids)
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs."""
    vocabulary = Vocabulary(parse_ranks(read_tokenizer_file(RANKS_FILE, tokenizer_dir)))
    encoded_df = encode_texts(read_documents(spark, input_dir), vocabulary)
    return decode_tokens(encoded_df, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
