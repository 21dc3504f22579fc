"""Task-local hashing, sketching and blockwise comparison of word shingle sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Number of values in a MinHash signature, each the minimum under a different permutation.
SIGNATURE_SIZE = 128

# Number of bits a sketch keeps per signature value.
SKETCH_BITS = 4

_MINHASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(SIGNATURE_SIZE)],
    np.uint32,
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048
_MATRIX_CELLS = 4 << 20


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each ``width``-word shingle. A shorter text forms one shingle."""
    words = text.split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= _GOLDEN_RATIO
    return shingles


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text."""
    shingles = np.sort(shingle_hashes(text, width))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    values = (shingles >> 32).astype(np.uint32)
    minima = [
        np.multiply.outer(
            _MINHASH_MULTIPLIERS, values[start : start + _SHINGLE_BATCH_SIZE]
        ).min(axis=1)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
    ]
    return np.minimum.reduce(minima)


def compute_bit_sketch(signature: np.ndarray) -> bytes:
    """Reduce a signature to ``SKETCH_BITS`` bits per position, packed as consecutive bit planes."""
    mixed = (signature * _GOLDEN_RATIO >> 56).astype(np.uint8)
    return np.packbits(
        np.unpackbits(mixed[None], axis=0, count=SKETCH_BITS), axis=1
    ).tobytes()


def count_sketch_differences(
    left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Count differing positions per sketch pair: a lower bound on signature Hamming distance."""
    left_bits, right_bits = (
        np.frombuffer(b"".join(sketches), np.uint64)
        .reshape(len(sketches), SKETCH_BITS, -1)
        .T.copy()
        for sketches in (left, right)
    )
    batch_size = max(1, (1 << 14) // len(right))
    return np.concatenate(
        [
            np.bitwise_count(
                np.bitwise_or.reduce(
                    left_bits[:, :, start : start + batch_size, None]
                    ^ right_bits[:, :, None],
                    axis=1,
                )
            ).sum(axis=0, dtype=np.uint8)
            for start in range(0, len(left), batch_size)
        ]
    )


def compute_jaccard_similarities(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between ``sets[left]`` and ``sets[right]``.

    Intersection sizes are a product of incidence matrices over shingles that occur more than once.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    shingle_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    num_shared = shingle_ids.max(initial=-1) + 1
    batch_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_shared, batch_size):
        batch = slice(*np.searchsorted(shingle_ids, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, num_shared - start)), np.float32
        )
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def find_cluster_centres(
    sets: Sequence[np.ndarray], threshold: float
) -> list[np.ndarray]:
    """Cluster similar sets and return each cluster's majority shingles, largest cluster first."""
    is_similar = (
        compute_jaccard_similarities(sets, slice(None), slice(None)) >= threshold
    )
    centres = []
    while (
        len(cluster := np.flatnonzero(is_similar[is_similar.sum(axis=1).argmax()])) > 1
    ):
        values, counts = np.unique(
            np.concatenate([sets[k] for k in cluster]), return_counts=True
        )
        centres.append(values[2 * counts > len(cluster)])
        is_similar[cluster] = is_similar[:, cluster] = False
    return centres


def is_near_centre(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the centre that any two such sets meet the threshold.

    The intersection of two sets is at least the centre minus their missing shingles, and their
    union is at most the centre plus their extra shingles. Each set may use half the resulting slack.
    """
    num_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    num_missing = len(centre) - num_shared
    num_extra = len(shingles) - num_shared
    return 2 * (num_missing + threshold * num_extra) <= (1 - threshold) * len(centre)
