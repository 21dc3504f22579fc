"""Deduplication and upserts for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wattmart.operators.placement import prepare_lookup


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    The result has the keys, the selected row's ``order`` and ``carry`` columns, and the named
    aggregates over all rows of the key. It uses an aggregation rather than a window, so each
    task sends one candidate per key to the shuffle, however many duplicates it has read.
    """
    latest_record = expr(f"max(struct({', '.join([*order, *carry])})) AS winner")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    # Spark uses a sort-based aggregate here, which is fastest if the first key has high
    # cardinality, so put timestamps before zones.
    group_keys = sorted(keys, key=lambda key: not key.endswith("_utc"))
    aggregated = rows.groupBy(group_keys).agg(latest_record, *agg_exprs)
    return aggregated.selectExpr(*keys, "winner.*", *aggregates)


def get_latest_groups(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of the latest version of each key."""
    return rows.join(
        newest(rows, keys, version_cols), [*keys, *version_cols], "left_semi"
    )


def upsert_groups(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Merge existing and incoming rows, keeping all rows of the latest version of each key.

    Existing rows with a null version are replaced by any incoming version. On equal versions the
    incoming rows replace the existing ones, so batches can be replayed in any order or grouping.
    """
    candidates = existing.filter(col(version_cols[0]).isNotNull()).withColumn(
        "is_delivered", lit(False)
    )
    candidates = candidates.unionByName(incoming.withColumn("is_delivered", lit(True)))
    upsert_versions = prepare_lookup(
        newest(candidates, keys, [*version_cols, "is_delivered"]).filter("is_delivered")
    )
    unchanged = existing.join(upsert_versions, list(keys), "left_anti")
    return unchanged.unionByName(
        incoming.join(upsert_versions, [*keys, *version_cols], "left_semi")
    )
