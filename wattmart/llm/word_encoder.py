"""Batch encoding with a word-level tokenizer, encoding each distinct word only once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from operator import attrgetter
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattmart.llm.tokens import TOKEN_DTYPE

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

# Keep batches small so each can reuse the memory freed by the previous one.
_TEXT_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 1024


def _iter_batches(values: pa.Array, size: int) -> Iterator[pa.Array]:
    return (values.slice(start, size) for start in range(0, len(values), size))


def _encode_with_dedup(
    strings: pa.Array, encode: Callable[[list[bytes]], pa.Array]
) -> pa.Array:
    dict_array = strings.view(pa.binary()).dictionary_encode()
    ids = (
        encode(batch.to_numpy(False))
        for batch in _iter_batches(dict_array.dictionary, _WORD_BATCH_SIZE)
    )
    return pa.concat_arrays(ids).take(dict_array.indices)


class WordEncoder:
    """Encodes text with a ``tokenizers`` tokenizer that splits on whitespace and discards it.

    Normalisation and pre-tokenization dominate that library's runtime, so this class precomputes
    how each Latin letter is normalised and which punctuation is split off. Words made of those
    letters and trailing punctuation take a fast path that passes the letters directly to the model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._pre_tokens(" a\n a") != ["a", "a"]:
            raise ValueError("The tokenizer has to split at white space and drop it")
        self._spelling = {
            ord(letter): parts[0][1:-1]
            for letter in _LATIN_LETTERS
            if len(parts := self._pre_tokens(f"a{letter}a")) == 1
        }
        self._letters = "".join(map(chr, self._spelling))
        self._signs = "".join(
            char for char in punctuation if self._pre_tokens(f"a{char}") == ["a", char]
        )
        self._ignores_case = self._pre_tokens(ascii_uppercase) == [ascii_lowercase]
        self._plain = f"^[{self._letters}]+({'|'.join(map(re.escape, self._signs))})*$"
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(re.match(self._plain, token.content) for token in added_tokens):
            self._plain = "^$"

    def encode(self, texts: pa.BinaryArray) -> Iterator[bytes]:
        """Yield the token ids of each text as little-endian uint32 bytes."""
        strings = texts.cast(pa.binary()).view(pa.string())
        split_batches = [
            pc.ascii_split_whitespace(batch)
            for batch in _iter_batches(strings, _TEXT_BATCH_SIZE)
        ]
        batch_offsets = [batch.offsets for batch in split_batches]
        words = pa.chunked_array([batch.values for batch in split_batches], pa.string())
        del split_batches
        # Dictionary-encode all chunks against one shared dictionary.
        words = words.dictionary_encode().combine_chunks()
        ids = self._encode_words(words.dictionary)
        indices = words.indices
        for offsets in batch_offsets:
            num_words = offsets[-1].as_py()
            batch_ids = ids.take(indices[:num_words])
            indices = indices[num_words:]
            yield from pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch_ids), b""
            ).to_pylist()

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, self._plain)
        plain_words = pc.if_else(is_plain, words, "")
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(plain_words, self._letters), words
        )
        stems = pc.ascii_rtrim(
            pc.ascii_lower(plain_words) if self._ignores_case else plain_words,
            self._signs,
        )
        return pc.binary_join_element_wise(
            _encode_with_dedup(stems, self._encode_letters),
            _encode_with_dedup(remainders, self._encode_fully),
            b"",
        )

    def _encode_letters(self, stems: list[bytes]) -> pa.BinaryArray:
        normalised = b" ".join(stems).decode().translate(self._spelling).split(" ")
        tokens = list(map(self._tokenizer.model.tokenize, normalised))
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), TOKEN_DTYPE
        )
        offsets = (
            np.cumsum([0, *map(len, tokens)], dtype=np.int32) * TOKEN_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(tokens), buffers)

    def _encode_fully(self, words: list[bytes]) -> pa.BinaryArray:
        texts = (word.decode(errors="replace") for word in words)
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(ids, TOKEN_DTYPE).tobytes() for ids in encoded], pa.binary()
        )
