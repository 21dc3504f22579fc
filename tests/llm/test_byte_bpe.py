"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import create_df
from wattmart.llm import byte_bpe
from wattmart.llm.perfect_hash import PerfectHash
from wattmart.llm.tables import read_documents
from wattmart.llm.tokens import EncodingCache, read_tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary(
        byte_bpe.parse_ranks(read_tokenizer_file(byte_bpe.RANKS_FILE))
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(database=None, deadline=None)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=200, unique=True))
def test_hash_is_perfect_and_minimal(keys):
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert 0 <= table.slots([b"a stranger"])[0] < len(keys)


@settings(database=None, deadline=None, max_examples=300)
@given(word=st.text("aeinstéß漢", min_size=1, max_size=40))
def test_heap_merge_matches_naive_lowest_rank_merge(vocabulary, word):
    ranks = vocabulary.ranks
    parts = [bytes([byte]) for byte in word.encode()]
    while pairs := [
        (ranks[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert byte_bpe.merge_bytes(word.encode(), ranks) == [ranks[part] for part in parts]


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    actual = list(byte_bpe.Vocabulary(ranks).encode([b"abc", b"abd"]))
    assert actual == [pack_token_ids([300]), pack_token_ids([97, 98, 100])]
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(f"a{chr(code)}1 {chr(code)}" for code in range(1, 0x500)),
    ]
    encoded_df = byte_bpe.encode_texts(documents(spark, texts), vocabulary)
    actual = collect_by_doc_id(
        byte_bpe.decode_tokens(encoded_df, vocabulary),
        "n_tokens",
        "token_ids",
        "decoded",
    )
    for text, row in zip(texts, actual, strict=True):
        ids = library.encode_ordinary(text or "")
        assert row == (len(ids), pack_token_ids(ids), (text or "").encode())


def test_sample_encoding_matches_tiktoken(spark, sample_dir, library):
    expected = [
        (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text in collect_by_doc_id(read_documents(spark, sample_dir), "text")
        for ids in [library.encode_ordinary(text)]
    ]
    result_df = byte_bpe.token_round_trip(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate(
        [
            None,
            pack_token_ids([vocabulary.ranks[b"\xc3"]]),
            pack_token_ids([5, 2**32 - 1]),
        ]
    )
    decoded_df = byte_bpe.decode_tokens(
        create_df(spark, "doc_id int, token_ids binary", rows), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [b"", b"\xc3", None]


def test_cache_encodes_each_piece_once_until_full():
    for limit, expected in ((10_000, [b"a", b"b"]), (1, [b"a", b"a", b"b"])):
        misses = []
        cache = EncodingCache(
            lambda pieces: misses.extend(pieces) or map(bytes.upper, pieces), limit
        )
        assert cache.join([[b"a", b"a"], []]) + cache.join([[b"b", b"a"]]) == [
            b"AA",
            b"",
            b"BA",
        ]
        assert sorted(misses) == expected
