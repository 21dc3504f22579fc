"""Explicit schemas for the input tables.

All timestamps are UTC wall-clock times (``timestamp_ntz``). Parquet stores an instant as an
offset from the Unix epoch, so reading it as this type yields the UTC time without any
conversion, regardless of the session time zone.
"""

# Generation columns by category. Totals exclude pumped storage, which only returns stored energy.
RENEWABLE_SOURCES = (
    "biomass_mwh",
    "hydropower_mwh",
    "wind_offshore_mwh",
    "wind_onshore_mwh",
    "photovoltaics_mwh",
    "other_renewable_mwh",
)
CONVENTIONAL_SOURCES = (
    "lignite_mwh",
    "hard_coal_mwh",
    "fossil_gas_mwh",
    "nuclear_mwh",
    "other_conventional_mwh",
)
SOURCES = RENEWABLE_SOURCES + CONVENTIONAL_SOURCES
GENERATION_MEASURES = (*SOURCES, "pumped_storage_mwh")

ZONE_HOUR = ("zone_id", "interval_start_utc")
BORDER = ("zone_id", "neighbor_id")
BORDER_HOUR = (*BORDER, "hour_utc")
FLOW_AMOUNTS = ("total_exports_mwh", "total_imports_mwh")


def double_columns_ddl(*names: str) -> str:
    """Return a DDL fragment that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


HOURLY_FLOW_COLUMNS = f"""
    zone_id bigint, neighbor_id bigint, hour_utc timestamp_ntz, {double_columns_ddl(*FLOW_AMOUNTS)}
"""
_EXPORT_FILES_SCHEMA = """
    file_id bigint, zone_id bigint, file_name string, time_zone string,
    received_at timestamp_ntz, csv_text string
"""

INPUT_SCHEMAS = {
    "market_zones": """
        zone_id bigint, zone_code string, area_code string, zone_name string,
        latitude double, longitude double, time_zone string
    """,
    "zone_borders": "zone_id bigint, neighbor_id bigint",
    "generation_hours": f"""
        zone_id bigint, interval_start_utc timestamp_ntz, {double_columns_ddl(*GENERATION_MEASURES)},
        loaded_at timestamp_ntz
    """,
    "price_hours": """
        zone_id bigint, interval_start_utc timestamp_ntz, price_eur_mwh double,
        avg_neighbours_eur_mwh double, loaded_at timestamp_ntz
    """,
    "flow_hours": f"{HOURLY_FLOW_COLUMNS}, loaded_at timestamp_ntz",
    "generation_files": _EXPORT_FILES_SCHEMA,
    "price_files": _EXPORT_FILES_SCHEMA,
    "load_runs": """
        run_id bigint, zone_id bigint, started_at timestamp_ntz,
        single_day date, range_start date, range_end date
    """,
    "flow_responses": """
        response_id bigint, run_id bigint, zone_id bigint, neighbor_id bigint, direction string,
        request_day date, attempt int, http_status int, fetched_at timestamp_ntz, body string
    """,
    "flow_readings": """
        zone_id bigint, neighbor_id bigint, direction string, timestamp_utc timestamp_ntz,
        flow_mwh double, received_at timestamp_ntz
    """,
}

# The arrival timestamp column of each feed.
ARRIVAL_COLUMNS = {
    "generation_hours": "loaded_at",
    "price_hours": "loaded_at",
    "flow_hours": "loaded_at",
    "generation_files": "received_at",
    "price_files": "received_at",
    "flow_responses": "fetched_at",
    "flow_readings": "received_at",
}
