"""Descriptions of the warehouse models and columns."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

# Spark shows a column's comment in DESCRIBE. Schemas have no table-level metadata, so the
# model description is also stored in every column's metadata.
COLUMN_KEY = "comment"
MODEL_KEY = "model"

MODEL_DESCRIPTIONS = {
    "market_fact": "One row pairs a zone's generation in an hour with a valid price and its trade.",
    "staged_fact": "One row is a fact row with a time and a valid price, in the marts' types.",
    "enriched_fact": "One row is a staged row with source shares, bands and market value added.",
    "hourly_mart": "One row is a zone's hour, stored for analysis; a repeated hour has several.",
    "daily_mart": "One row sums up the hours of one zone on one UTC day.",
    "merit_order_mart": "One row sums up a zone's hours of one share bucket, season, year and "
    "time of use.",
}

_SOURCE_LABELS = {
    "biomass_mwh": "biomass",
    "hydropower_mwh": "hydropower",
    "wind_offshore_mwh": "wind at sea",
    "wind_onshore_mwh": "wind on land",
    "photovoltaics_mwh": "solar panels",
    "other_renewable_mwh": "the remaining renewable sources",
    "total_wind_mwh": "wind at sea and on land",
    "total_renewable_mwh": "all renewable sources",
    "total_generation_mwh": "all sources except pumped storage",
}

# Maps each daily mart column to the hourly column it sums.
DAILY_SUMS = {
    "daily_generation_mwh": "total_generation_mwh",
    "daily_renewable_mwh": "total_renewable_mwh",
    "daily_wind_mwh": "total_wind_mwh",
    "daily_solar_mwh": "photovoltaics_mwh",
    "daily_biomass_mwh": "biomass_mwh",
    "daily_hydro_mwh": "hydropower_mwh",
}

COLUMN_DESCRIPTIONS = {
    "zone_id": "Number of the market zone",
    "interval_start_utc": "Start of the hour, in UTC",
    "date": "Calendar day, in UTC",
    "year": "Calendar year, in UTC",
    "month": "Month of the year, 1 to 12",
    "hour": "Hour of the UTC day, 0 to 23",
    "day_of_week": "Day of the week, from 1 for Sunday to 7 for Saturday",
    "is_weekend": "Whether the day is a Saturday or a Sunday",
    "is_peak_hour": "Whether the time lies between 08:00 and 20:00 UTC on Monday to Friday",
    "season": "Winter from December to February, then Spring, Summer and Autumn",
    **{
        name: f"Energy generated from {source}, in MWh"
        for name, source in _SOURCE_LABELS.items()
    },
    **{
        name: f"Energy generated over the day from {_SOURCE_LABELS[hourly_col]}, in MWh"
        for name, hourly_col in DAILY_SUMS.items()
    },
    "avg_renewable_mwh": "Mean hourly energy generated from all renewable sources, in MWh",
    "renewable_share_pct": "Share of renewable sources in generation, in percent",
    "wind_share_pct": "Share of wind in generation, in percent",
    "solar_share_pct": "Share of solar power in generation, in percent",
    "biomass_share_pct": "Share of biomass in generation, in percent",
    "renewable_share_bucket": "The quarter of 0 to 100 percent that the renewable share lies in",
    "price_eur_mwh": "Day-ahead price, in euros per MWh",
    "spark_price_band": "Coarse price class, with limits at 0, 50 and 100 euros per MWh",
    "price_band": "Fine price class, with limits at 0, 50, 100 and 200 euros per MWh",
    "total_exports_mwh": "Energy sent to all neighbours, in MWh",
    "total_imports_mwh": "Energy received from all neighbours, in MWh",
    "net_flow_mwh": "Exports minus imports, in MWh; null without flow data",
    "trade_position": "Net Exporter, Net Importer or Balanced; Unknown without flow data",
    "market_value_keur": "All generation at the day-ahead price, in thousands of euros",
    "renewable_market_value_keur": "Renewable generation at that price, in thousands of euros",
    "hour_count": "Number of hourly rows, repeats included",
    "negative_price_hours": "Number of hourly rows priced below zero",
    "negative_price_pct": "Share of hourly rows priced below zero, in percent",
}

_STATISTIC_LABELS = {
    "avg": "Mean",
    "min": "Lowest",
    "max": "Highest",
    "stddev": "Sample standard deviation of the",
}


def describe_column(model: str, column_name: str) -> str:
    """Return a column's description, deriving it from the hourly column for unlisted aggregates."""
    if (model, column_name) == ("market_fact", "price_band"):
        column_name = "spark_price_band"
    if column_name in COLUMN_DESCRIPTIONS:
        return COLUMN_DESCRIPTIONS[column_name]
    statistic, _, hourly_col = column_name.partition("_")
    return f"{_STATISTIC_LABELS[statistic]} hourly {COLUMN_DESCRIPTIONS[hourly_col][0].lower()}{COLUMN_DESCRIPTIONS[hourly_col][1:]}"


def annotate_schema(model: str, schema: StructType | str) -> StructType:
    """Return the schema with the model and column descriptions in each field's metadata."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={
                    COLUMN_KEY: describe_column(model, field.name),
                    MODEL_KEY: MODEL_DESCRIPTIONS[model],
                },
            )
            for field in fields
        ]
    )
