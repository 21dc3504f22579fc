"""Market categories: seasons, peak hours, price bands, share buckets and trade positions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wattmart.functions import strings_sql


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges, where ``limits[i]`` is the exclusive upper bound of label ``i``.

    The last label has no upper bound and applies to all remaining values, including null.
    """

    limits: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.limits) + 1 or list(self.limits) != sorted(
            self.limits
        ):
            raise ValueError(
                "Bands need ascending limits and one label more than limits"
            )

    def label(self, value: str) -> Column:
        """Return the label of the band that contains ``value``."""
        when_clauses = " ".join(
            f"WHEN {value} < {limit} THEN {strings_sql(label)}"
            for limit, label in zip(self.limits, self.labels)
        )
        return expr(f"CASE {when_clauses} ELSE {strings_sql(self.labels[-1])} END")


# Dashboards depend on these limits and labels. Prices are in EUR/MWh and shares in percent.
COARSE_PRICE_BANDS = Bands((0, 50, 100), ("Negative", "Low", "Medium", "High"))
FINE_PRICE_BANDS = Bands(
    (0, 50, 100, 200),
    ("Negative", "Low (0–50)", "Medium (50–100)", "High (100–200)", "Very High (>200)"),
)
SHARE_BUCKETS = Bands(
    (25, 50, 75),
    (
        "1 — Low (0–25%)",
        "2 — Medium-Low (25–50%)",
        "3 — Medium-High (50–75%)",
        "4 — High (75–100%)",
    ),
)

# Meteorological seasons in display order; each has three months, and winter begins in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# First and last hour of the weekday peak, inclusive.
PEAK_HOURS = (8, 19)

# Trade positions.
EXPORTER = "Net Exporter"
IMPORTER = "Net Importer"
BALANCED = "Balanced"
UNKNOWN = "Unknown"

# Prices at or below this value (EUR/MWh) are placeholders for a missing price.
PLACEHOLDER_PRICE = -500.0

# A flow's direction is 'HOME_to_<code>' for exports and '<code>_to_HOME' for imports.
EXPORT_PREFIX = "HOME_to_"
IMPORT_SUFFIX = "_to_HOME"


def season(month: str) -> Column:
    """Map a month number (1 to 12) to its season."""
    return expr(f"get(array({strings_sql(*SEASONS)}), int({month} % 12 DIV 3))")


def season_order(season_name: str) -> Column:
    """Return a season's position in the display order, starting at 1 for winter."""
    return expr(f"int(array_position(array({strings_sql(*SEASONS)}), {season_name}))")


def is_weekend(timestamp: str) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return expr(f"weekday({timestamp}) >= 5")


def is_peak_hour(timestamp: str) -> Column:
    """Return whether a timestamp falls within weekday peak hours; false if it is null."""
    first_hour, last_hour = PEAK_HOURS
    return expr(
        f"(weekday({timestamp}) < 5 AND hour({timestamp}) BETWEEN {first_hour} AND {last_hour}) IS TRUE"
    )


def is_valid_price(price: str = "price_eur_mwh") -> Column:
    """Return a predicate that excludes placeholders and nulls but allows other negative prices."""
    return expr(f"{price} > {PLACEHOLDER_PRICE}D")


def negative_price_hours() -> Column:
    """Count the group's rows with a negative price."""
    return expr("count_if(price_eur_mwh < 0)")


def is_export(direction: str = "direction") -> Column:
    """Return whether a flow leaves the home zone. Every other direction counts as an import."""
    return expr(f"startswith({direction}, '{EXPORT_PREFIX}')")


def trade_position(net_flow: str) -> Column:
    """Return the trade position for a net flow (exports minus imports)."""
    return expr(f"""CASE
        WHEN {net_flow} > 0 THEN '{EXPORTER}'
        WHEN {net_flow} < 0 THEN '{IMPORTER}'
        WHEN {net_flow} = 0 THEN '{BALANCED}'
        ELSE '{UNKNOWN}'
    END""")
