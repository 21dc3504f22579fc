"""Reproducible stratified sampling with a fixed sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number, xxhash64


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each stratum, or all rows if it has fewer.

    Adds ``sample_no`` (1-based) and ``stratum_rows``. Every row gets a random waiting time and
    those with the lowest are selected. The times are hashed from the row values, so neither order
    nor partitioning matters. Duplicates are sampled as separate rows: each copy follows the
    previous one by an exponential variate divided by the number of copies remaining, so a row is
    exploded into at most ``sample_size`` copies. Spark applies the rank limit in every task before
    the shuffle.
    """
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    stratum_sizes = distinct_rows.groupBy(*strata).agg(
        F.sum("copies").alias("stratum_rows")
    )

    uniform_sql = f"(shiftrightunsigned(xxhash64(row_hash, gone), 11) + 1) / {2**53}D"
    waiting_time_sql = f"""aggregate(
        sequence(0, copy_no), 0D, (waited, gone) -> waited - ln({uniform_sql}) / (copies - gone)
    )"""
    rank_window = Window.partitionBy(*strata).orderBy("waiting_time", "row_hash")
    sampled = (
        distinct_rows.withColumn("row_hash", xxhash64(lit(seed), *df.columns))
        .selectExpr(
            "*", f"explode(sequence(0, least(copies, {sample_size}) - 1)) AS copy_no"
        )
        .withColumn("waiting_time", expr(waiting_time_sql))
        .withColumn("sample_no", row_number().over(rank_window))
        .filter(f"sample_no <= {sample_size}")
    )
    return sampled.join(stratum_sizes, list(strata)).select(
        *df.columns, "sample_no", "stratum_rows"
    )
