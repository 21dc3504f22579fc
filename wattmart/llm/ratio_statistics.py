"""Outlier-robust statistics for a corpus's compression ratios by document length."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

Band = tuple[int, float, float]

# Resolution of the document histogram: steps per doubling of length, and per unit of ratio.
LENGTH_STEPS = 32
RATIO_STEPS = 1000

_MIN_CELLS = 20
_MAD_TO_STDDEV = 1.4826
_MAX_TEXT_BYTES = 1 << 32

# The bounds are asymmetric because compression ratios of prose are right-skewed.
_DEVIATIONS_BELOW, _DEVIATIONS_ABOVE = 4, 6


class RatioStats(NamedTuple):
    """Median and robust deviation of the compression ratio for texts of about ``size`` bytes."""

    size: int
    median: float
    deviation: float

    @property
    def band(self) -> Band:
        """The text length, with the lower and upper bounds of its expected ratio."""
        return (
            self.size,
            self.median - _DEVIATIONS_BELOW * self.deviation,
            self.median + _DEVIATIONS_ABOVE * self.deviation,
        )


def _compute_ratio_stats(
    histogram: pd.DataFrame, shorter_stats: list[RatioStats]
) -> RatioStats:
    # Weight each length step equally so that exact or near duplicates can't dominate the baseline.
    weights = histogram["n_docs"] / histogram.groupby("step")["n_docs"].transform("sum")

    def weighted_median(values: pd.Series) -> float:
        return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))

    size = round(2 ** (weighted_median(histogram["step"]) / LENGTH_STEPS))
    median_ratio = weighted_median(histogram["ratio"])
    deviation = _MAD_TO_STDDEV * weighted_median(
        (histogram["ratio"] - median_ratio).abs()
    )
    if shorter_stats:
        # Longer prose varies no more than shorter prose, so extra spread is from low-quality text.
        deviation = min(
            deviation,
            float(np.median([stats.deviation for stats in shorter_stats[-3:]])),
        )
    # Enforce a minimum deviation: unseen texts vary even if the sample is uniform, and short
    # texts are noisier.
    return RatioStats(
        size, median_ratio, max(deviation, 0.015 * median_ratio, 0.5 / math.sqrt(size))
    )


def compute_ratio_stats_by_length(histogram: pd.DataFrame) -> list[RatioStats]:
    """Compute statistics per length bucket from ``n_docs`` by length ``step`` and ``ratio``.

    A bucket spans half a doubling in length, or more where data is sparse. A range with too few
    populated histogram cells does not form its own bucket.
    """
    histogram = histogram.groupby(["step", "ratio"], as_index=False)["n_docs"].sum()
    bucket_starts = []
    start_step = None
    bucket_cells = 0
    for step, step_cells in histogram.groupby("step").size().items():
        if (
            start_step is None
            or bucket_cells >= _MIN_CELLS
            and step - start_step >= LENGTH_STEPS // 2
        ):
            start_step, bucket_cells = step, 0
        if bucket_cells < _MIN_CELLS <= bucket_cells + step_cells:
            bucket_starts.append(start_step)
        bucket_cells += step_cells
    if not bucket_starts:
        return []
    bucket_stats = []
    for _, bucket in histogram.groupby(
        np.searchsorted(bucket_starts, histogram["step"], side="right")
    ):
        bucket_stats.append(_compute_ratio_stats(bucket, bucket_stats))
    return bucket_stats


def is_outlier_group(
    group_stats: list[RatioStats], corpus_stats: list[RatioStats]
) -> bool:
    """Return whether a group's median ratio is an outlier relative to the corpus at any length."""
    sizes, medians, deviations = zip(*corpus_stats)

    def interpolate(size: int, values: tuple[float, ...]) -> float:
        return np.interp(math.log(size), np.log(sizes), values)

    return any(
        abs(group_median - interpolate(size, medians))
        > 3 * interpolate(size, deviations)
        for size, group_median, _ in group_stats
    )


def build_ratio_bands(bucket_stats: list[RatioStats]) -> tuple[Band, ...]:
    """Build expected ratio bands for all lengths, widening them where no bucket has data.

    Ratios decrease with length at a diminishing rate. A lower bound therefore also holds for
    shorter texts and an upper bound for longer ones. Beyond the last bucket, the lower bound can
    safely be extrapolated at a constant slope.
    """
    first, last = bucket_stats[0], bucket_stats[-1]
    bands = [(first.size // 2, first.band[1], 2.0)]
    for shorter, longer in pairwise(bucket_stats):
        size, low, high = shorter.band
        bands.append(shorter.band)
        if longer.size > 3 * size:
            bands.append((size * 3 // 2, min(low, longer.band[1]), high))
    size, low, high = last.band
    reference_stats = [
        stats
        for stats in bucket_stats
        if 3 * stats.size <= size and stats.median > last.median
    ]
    if not reference_stats:
        return *bands, last.band, (2 * size, 0.0, high)
    slope = (reference_stats[-1].median - last.median) / math.log(
        size / reference_stats[-1].size
    )
    return (
        *bands,
        last.band,
        (_MAX_TEXT_BYTES, low - slope * math.log(_MAX_TEXT_BYTES / size), high),
    )
