"""Tests for the bin completion algorithm and for packing documents into sequences."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, chain
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    with_conflicting_columns,
)
from wattmart.llm import packing
from wattmart.llm.bin_completion import (
    pack_best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from wattmart.llm.tables import read_documents
from wattmart.llm.tokens import read_tokenizer_file
from wattmart.llm.word_encoder import WordEncoder


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer_file(packing.TOKENIZER_FILE)


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    best = [(0, capacity)]
    for mask in range(1, 1 << len(lengths)):
        candidates = (
            (*best[mask ^ 1 << k], size)
            for k, size in enumerate(lengths)
            if mask >> k & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in candidates
            )
        )
    return best[-1][0]


def expected_pieces(rows: list[tuple], tokenizer_json: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces[doc_id, piece, start, len(chunk), crc32(chunk.tobytes())] += 1
    return pieces


def count_pieces(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    )


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_bin_completion_is_optimal_and_lower_bound_holds(lengths):
    bins = complete_bins(lengths, 30, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == brute_force_min_bins(lengths, 30)
    )


def test_bin_completion_beats_best_fit_and_is_no_worse_at_step_limit():
    lengths = [51, 27, 26, 23, 23] * 60
    assert (
        len(pack_best_fit_decreasing(lengths, 100)),
        len(complete_bins(lengths, 100, 10_000)),
    ) == (110, 90)
    lengths = Random(1).choices(range(300, 900), k=3000)
    bin_counts = []
    for max_steps in (0, 500, 60_000):
        bins = complete_bins(lengths, 2048, max_steps)
        assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 2048
        bin_counts.append(len(bins))
    assert (
        len(pack_best_fit_decreasing(lengths, 2048))
        == bin_counts[0]
        >= bin_counts[1]
        > bin_counts[2]
    )


def test_word_encoder_matches_reference_tokenizer_on_unicode_text(tokenizer_json):
    rng = Random(4)
    alphabet = [*map(chr, range(0x380)), *" .,;'s" * 40]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(2000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = WordEncoder(tokenizer_json).encode(
        pa.array(["skipped", *texts], pa.binary())[1:]
    )
    assert list(actual) == [
        np.array(encoding.ids, "<u4").tobytes() for encoding in expected
    ]
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(read_tokenizer_file("byte_bpe_50k.json"))


def test_packs_entire_sample_into_minimum_sequences(spark, sample_dir, tokenizer_json):
    rows = packing.packing_plan(spark, sample_dir).collect()
    document_rows = read_documents(spark, sample_dir).collect()
    assert count_pieces(rows) == expected_pieces(document_rows, tokenizer_json, 2048)
    assert count_gapless_sequences(rows, 2048) == bin_count_lower_bound(
        [r.length for r in rows], 2048
    )


def test_packs_and_assembles_edge_case_rows(spark, tokenizer_json):
    conflicting_df = with_conflicting_columns(
        make_edge_case_documents(spark), "piece", "length", "offset", "sequence_id"
    )
    packed_df = packing.pack_documents(conflicting_df, tokenizer_json, capacity=256)
    rows = packed_df.collect()
    assert count_pieces(rows) == expected_pieces(EDGE_CASE_ROWS, tokenizer_json, 256)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(rows, 256) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert (
        packing.pack_documents(conflicting_df.limit(0), tokenizer_json).collect() == []
    )


@pytest.mark.parametrize("shards", [1, 4])
def test_shard_sizes_are_bounded_for_skewed_input(spark, shards):
    pieces_df = spark.range(40_000).selectExpr("if(id % 10 = 0, 10L, 5L) AS length")
    rows = packing.pack_pieces(pieces_df, shards, capacity=10).collect()
    assert len(rows) == 40_000
    assert 22_000 <= count_gapless_sequences(rows, 10) <= 22_004
    assert (
        max(Counter(row.sequence_id >> 32 for row in rows).values()) < 40_100 / shards
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        packing.pack_pieces(spark.sql("SELECT 11L AS length"), 1, capacity=10).collect()
