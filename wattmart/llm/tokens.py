"""The binary format of token ids, tokenizer file loading and an encoding cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

# Token ids are serialised as one binary value per text, in the layout training loaders memory-map.
TOKEN_DTYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 140


def read_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. Its content is shipped to the executors with the job.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class EncodingCache:
    """Caches the token ids of each distinct text piece. Resets when it exceeds its memory limit."""

    def __init__(
        self, encode: Callable[[list], Iterable[bytes]], limit: int = MAX_CACHE_BYTES
    ) -> None:
        self._encode, self._limit = encode, limit
        self._ids, self._size = {}, 0

    def join(self, texts: list[list]) -> list[bytes]:
        """Return the concatenated token ids of each text, given as a list of pieces."""
        if self._size > self._limit:
            self._ids, self._size = {}, 0
        misses = list(set().union(*texts).difference(self._ids))
        ids = list(self._encode(misses))
        self._ids.update(zip(misses, ids))
        self._size += (
            _BYTES_PER_ENTRY * len(misses) + sum(map(len, misses)) + sum(map(len, ids))
        )
        return [b"".join(map(self._ids.__getitem__, pieces)) for pieces in texts]
