"""Bloom filter for splitting a large table by key membership without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from wattmart.operators.placement import MAX_BROADCAST_ROWS
from wattmart.storage.workspace import checkpoint_df


class BloomFilter:
    """A Bloom filter of keys, stored as a broadcast table of at most ``words`` rows.

    It has no false negatives but may have false positives, so an exact check must follow. Adding
    millions of keys raises the false positive rate but never exceeds the size limit.
    """

    def __init__(self, keys_df: DataFrame, words: int = MAX_BROADCAST_ROWS) -> None:
        self._words = words
        word_index, bitmask = self._place(keys_df.columns)
        bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bitmask).alias("sieve_bits")
        )
        self._filled = checkpoint_df(bitmap)

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return possible matches and definite non-matches. Rows with the same key stay together.

        ``keys`` must match the filter's key columns in order and type. Null is treated as a value.
        """
        word_index, bitmask = self._place(keys)
        probed = df.join(
            broadcast(self._filled), word_index == col("sieve_word"), "left"
        )
        might_contain = col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        candidates = probed.filter(might_contain)
        unmatched = probed.filter(~might_contain)
        return candidates.select(df.columns), unmatched.select(df.columns)

    def _place(self, keys: Sequence[str]) -> tuple[Column, Column]:
        hash_sql = f"xxhash64({', '.join(keys)})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (46, 52, 58)
        )
        return expr(f"pmod({hash_sql}, {self._words})"), expr(" | ".join(bit_exprs))
