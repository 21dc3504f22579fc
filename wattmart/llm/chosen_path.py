"""Candidate bucketing for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

All sets start in one bucket, which is split recursively on sampled tokens. Sets that share the
sampled tokens land in the same child bucket, so similar sets tend to follow the same path while
dissimilar sets are separated early. Tokens are sampled from the sets' signatures, where each
position holds a uniformly sampled shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from wattmart.llm.shingles import SIGNATURE_SIZE
from wattmart.llm.tables import WorkingTables
from wattmart.operators.placement import broadcast_if_small

TOKENS_PER_SPLIT = 2

# Expected number of child buckets shared by a pair at the similarity threshold. A value above 1
# keeps the pair's collision probability from decaying to zero as the depth increases.
_BRANCHING_FACTOR = 1.25

# Depth assumed when planning the initial runs. More runs are added if splitting goes deeper.
_USUAL_DEPTH = 6


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, target recall and size limits for the join.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and in the
    deepest bucket; all other pairs are more likely to be found. ``small_bucket`` is the largest
    bucket size for which comparing all sketches is cheaper than splitting again. The block sizes
    bound per-task memory use and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    small_bucket: int = 512
    sketch_block: int = 2048
    text_block: int = 512
    text_block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold lies in (0, 1] and the recall in (0, 1)")

    @property
    def branches(self) -> int:
        """The number of splits per bucket, each on separately sampled tokens."""
        return math.ceil(_BRANCHING_FACTOR / self.threshold**TOKENS_PER_SPLIT)

    def text_blocks_sql(self, n_texts: str, n_bytes: str) -> str:
        """Return SQL for the number of blocks needed to hold the given text and byte counts."""
        return f"ceil(greatest({n_texts} / {self.text_block}, {n_bytes} / {self.text_block_bytes}))"

    def _difference_odds(self) -> np.ndarray:
        """Return the PMF of the signature Hamming distance for a pair at the threshold."""
        n, p_match = SIGNATURE_SIZE, self.threshold
        return np.array(
            [
                math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k)
                for k in range(n + 1)
            ]
        )

    @property
    def max_differences(self) -> int:
        """The maximum number of positions in which a candidate pair's sketches may differ.

        This cutoff uses 1% of the false-negative budget.
        """
        cdf = np.cumsum(self._difference_odds())
        return int(np.searchsorted(cdf, 1 - (1 - self.recall) / 100))

    def recall_after(self, runs: int, depth: int) -> float:
        """Return the probability that a pair at the threshold is a candidate in at least one run."""
        pmf = self._difference_odds()[: self.max_differences + 1]
        p_collision = (1 - np.arange(len(pmf)) / SIGNATURE_SIZE) ** TOKENS_PER_SPLIT
        p_survival = np.ones(len(pmf))
        for _ in range(depth):
            p_survival = 1 - (1 - p_collision * p_survival) ** self.branches
        return float(pmf @ (1 - (1 - p_survival) ** runs))

    def runs_needed(self, depth: int) -> int:
        """Return the minimum number of runs that reaches the target recall at this depth."""
        return next(
            runs for runs in count(1) if self.recall_after(runs, depth) >= self.recall
        )


def _split_buckets(members_df: DataFrame, n_branches: int) -> DataFrame:
    """Extend each member's ``path`` with its tokens at positions chosen by hashing the path."""

    def sample_token_sql(branch: int, sample_index: int) -> str:
        position = f"pmod(hash(path, {branch}, {sample_index}), {SIGNATURE_SIZE})"
        return f"substr(signature, 4 * {position} + 1, 4)"

    paths = (
        f"xxhash64(path, {branch}, {', '.join(sample_token_sql(branch, k) for k in range(TOKENS_PER_SPLIT))})"
        for branch in range(n_branches)
    )
    return members_df.selectExpr(
        "set_no",
        "parent_size",
        "was_stalled",
        f"explode(array({', '.join(paths)})) AS path",
    )


def _levels(
    sets: DataFrame, runs: range, settings: JoinSettings, work: WorkingTables
) -> Iterator[DataFrame]:
    """Yield the leaf buckets level by level, processing all the given runs together."""
    signatures_df = sets.select("set_no", "signature")
    members_df = signatures_df.withColumns(
        {"parent_size": lit(sets.count()), "was_stalled": lit(False)}
    ).withColumn("path", explode(lit(list(runs))))
    # Splitting only helps while the branches hold fewer pairs than their parent. A single stall can
    # come from resampling the same tokens; two consecutive stalls mean the sets are all similar.
    is_stalled = f"size * sqrt({settings.branches}) >= parent_size"
    is_leaf = expr(f"size <= {settings.small_bucket} OR was_stalled AND {is_stalled}")
    while True:
        children_df = _split_buckets(members_df, settings.branches)
        sizes_df = (
            children_df.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        level_df = work.store(children_df.join(work.lookup(sizes_df), "path"))
        yield level_df.filter(is_leaf).select("path", "size", "set_no")
        large_buckets_df = level_df.filter(~is_leaf).selectExpr(
            "set_no", "path", "size AS parent_size", f"{is_stalled} AS was_stalled"
        )
        if not (n_remaining := large_buckets_df.count()):
            return
        members_df = signatures_df.join(
            broadcast_if_small(large_buckets_df, n_remaining), "set_no"
        )


def build_candidate_buckets(
    sets: DataFrame, settings: JoinSettings, work: WorkingTables
) -> DataFrame:
    """Return the candidate buckets, with one row of ``path``, ``size`` and ``set_no`` per member.

    ``sets`` is a materialised table with ``set_no`` and ``signature``. Runs are added until the
    target recall is met at the maximum depth reached by any run.
    """
    bucket_dfs, n_runs, depth = [], 0, _USUAL_DEPTH
    while (required_runs := settings.runs_needed(depth)) > n_runs:
        level_dfs = list(_levels(sets, range(n_runs, required_runs), settings, work))
        bucket_dfs = bucket_dfs + level_dfs
        n_runs = required_runs
        depth = max(depth, len(level_dfs))
    return reduce(DataFrame.unionByName, bucket_dfs)
