"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

_UINT64_MASK = 2**64 - 1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def _compute_slot(
    hashes: int | np.ndarray, displacement: int | np.ndarray, size: int
) -> int | np.ndarray:
    """Compute the slot for a displacement. Python ints and uint64 arrays give the same result."""
    mixed = (
        hashes ^ (displacement * _GOLDEN_RATIO & _UINT64_MASK)
    ) * _GOLDEN_RATIO & _UINT64_MASK
    return (mixed >> 32) % size


class PerfectHash:
    """Maps n distinct keys one-to-one to slots 0 to n - 1. Unknown keys get an arbitrary slot.

    Keys are hashed into n buckets. In descending order of size, each bucket gets the first
    displacement that maps its keys to free slots. Single-key buckets store a remaining slot
    directly, encoded as ``~slot``.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = set(map(xxh3_64_intdigest, keys))
        if not keys or len(hashes) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self.size = len(keys)
        self._shifts = np.zeros(self.size, np.int32)
        buckets = defaultdict(list)
        for key_hash in sorted(hashes):
            buckets[key_hash % self.size].append(key_hash)
        free_slots = set(range(self.size))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_hashes) == 1:
                self._shifts[bucket] = ~free_slots.pop()
                continue
            for displacement in count():
                slots = {
                    _compute_slot(key_hash, displacement, self.size)
                    for key_hash in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    self._shifts[bucket] = displacement
                    free_slots -= slots
                    break

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot for each key."""
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        displacements = self._shifts[hashes % self.size]
        displaced_slots = _compute_slot(
            hashes, displacements.astype(np.uint64), self.size
        )
        return np.where(
            displacements < 0, ~displacements, displaced_slots.astype(np.int64)
        )
