"""Builders for synthetic source data: CSV exports, XML responses and live readings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from tests.support import HOUR, at

MORNING = at("2021-03-06 06:00")
HOME_PRICE_HEADER = "Home zone [€/MWh] Calculated resolutions"


def export_line(start: datetime, *cells: object) -> str:
    """Build a CSV export line for the hour beginning at ``start``."""
    bounds = (start, start + HOUR)
    timestamps = (
        f"{ts:%b} {ts.day}, {ts.year} {ts.hour % 12 or 12}:{ts:%M %p}" for ts in bounds
    )
    return ";".join([*timestamps, *map(str, cells)])


def make_export_csv(headers: Iterable[str], lines: Iterable[str]) -> str:
    """Build a CSV export with the start and end date columns followed by ``headers``."""
    return "\n".join([";".join(["Start date", "End date", *headers]), *lines]) + "\n"


def make_export_file_row(
    file_id: int, csv_text: str | None, **overrides: object
) -> dict:
    """Build a ``generation_files`` or ``price_files`` row."""
    defaults = {"zone_id": 1, "file_name": f"{file_id}.csv", "received_at": MORNING}
    return {**defaults, "file_id": file_id, "csv_text": csv_text, **overrides}


def make_period_xml(
    start: datetime, quantities: Iterable[object], resolution: str = "PT60M"
) -> str:
    """Build a flow document's ``Period`` element with 1-based positions."""
    points = "".join(
        f"<Point><position>{position}</position><quantity>{quantity}</quantity></Point>"
        for position, quantity in enumerate(quantities, 1)
    )
    interval = f"<timeInterval><start>{start:%Y-%m-%dT%H:%MZ}</start></timeInterval>"
    return f"<Period>{interval}<resolution>{resolution}</resolution>{points}</Period>"


def document(*periods: str) -> str:
    """Build an XML flow document with the given periods."""
    root = "Publication_MarketDocument"
    return f'<{root} xmlns="urn:example"><TimeSeries>{"".join(periods)}</TimeSeries></{root}>'


def make_acknowledgement_xml(reason: str) -> str:
    """Build the XML acknowledgement returned when no data is available."""
    root = "Acknowledgement_MarketDocument"
    return f"<{root}><Reason><code>999</code><text>{reason}</text></Reason></{root}>"


def response(response_id: int, body: str | None, **overrides: object) -> dict:
    """Build a ``flow_responses`` row, defaulting to exports from zone 1 to zone 2 on 5 March 2021."""
    request = {
        "zone_id": 1,
        "neighbor_id": 2,
        "direction": "HOME_to_B",
        "run_id": 1,
        "attempt": 1,
    }
    metadata = {
        "request_day": at("2021-03-05").date(),
        "http_status": 200,
        "fetched_at": MORNING,
    }
    return {
        **request,
        **metadata,
        "response_id": response_id,
        "body": body,
        **overrides,
    }


def make_flow_reading(
    event_time: datetime,
    flow_mwh: float | None,
    delay_hours: float = 1,
    **overrides: object,
) -> dict:
    """Build a ``flow_readings`` row, defaulting to an export from zone 1 to zone 2."""
    series_key = {"zone_id": 1, "neighbor_id": 2, "direction": "HOME_to_B"}
    timestamps = {
        "timestamp_utc": event_time,
        "received_at": event_time + delay_hours * HOUR,
    }
    return {**series_key, **timestamps, "flow_mwh": flow_mwh, **overrides}
