"""Generate a small synthetic market dataset with the data quality issues seen in real feeds.

Values are drawn from short lists so that rounding ties, equal prices and zero sums are common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import count, product
from random import Random

from tests import deliveries
from tests.support import DAY, HOUR, at
from wattmart.sources.schemas import GENERATION_MEASURES, RENEWABLE_SOURCES

ZONES = (1, 2, 3, 4)
BORDERS = ((1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 3), (1, 1), (1, 5), (4, 99))
TIME_ZONES = ("Europe/Berlin", None, "Australia/Lord_Howe", "+01:00", "UTC")

# The blocks span a year boundary, the start of the holdout period and two DST transitions.
BLOCK_STARTS = ("2020-07-01", "2020-12-31", "2021-06-30", "2021-10-02", "2021-10-30")
HOURS = [at(start) + hour * HOUR for start in BLOCK_STARTS for hour in range(60)]
DELIVERY_DAYS = tuple(map(at, ("2021-10-03", "2021-10-30", "2021-10-31", "2021-11-02")))

PRICES = (-499.99, -20.01, -0.01, 0.0, 1.01, 49.99, 50.0, 50.0, 50.0, 100.0, 200.0)
AMOUNTS = (0.0, 0.0, 0.25, 10.5, 10.5, 300.0, 1234.75, -2.0, None)
CSV_CELLS = (
    "1,234.50",
    "0",
    "12.5",
    " 7.25 ",
    "1e2",
    "-3.5",
    "-999.00",
    "-",
    "",
    "nan",
    "1d",
    "–",
)


def _generate_dirty_rows(
    random: Random, key: dict, time_column: str, make_values: Callable[[], dict]
) -> Iterator[dict]:
    """Yield up to two rows for a key, simulating gaps, duplicates, revisions, conflicts and null timestamps."""
    loaded_at = key[time_column].replace(hour=6, minute=5) + DAY
    row = {**key, **make_values(), "loaded_at": loaded_at}
    draw = random.random()
    if draw < 0.02:
        yield from (row, row)
    elif draw < 0.1:
        delay = random.choice((0 * HOUR, HOUR / 12, 3 * DAY, 20 * DAY, -4 * DAY))
        yield from (row, {**row, **make_values(), "loaded_at": loaded_at + delay})
    elif draw < 0.11 and time_column == "interval_start_utc":
        yield {**row, time_column: None}
    elif draw > 0.12:
        yield row


def _random_generation_values(random: Random, hour: datetime) -> dict:
    if random.random() < 0.04:
        return dict.fromkeys(GENERATION_MEASURES, random.choice((None, 0.0)))
    default_choices = (None, 0.0, 0.1, 0.2, 100.25, 401.0, 399.0, -0.3)
    renewable_choices = default_choices if hour.hour > 9 else (None, 0.0, 0.05, 1.0)
    return {
        name: random.choice(
            renewable_choices if name in RENEWABLE_SOURCES else default_choices
        )
        for name in GENERATION_MEASURES
    }


def _random_price_values(random: Random) -> dict:
    choices = (None, -500.0, -999.0, 3000.0) if random.random() < 0.03 else PRICES
    return {"price_eur_mwh": random.choice(choices), "avg_neighbours_eur_mwh": 40.0}


def _random_flow_values(random: Random) -> dict:
    return {
        name: random.choice(AMOUNTS)
        for name in ("total_exports_mwh", "total_imports_mwh")
    }


def _history(random: Random) -> dict[str, list[dict]]:
    generation, prices, flows = [], [], []
    for zone, hour in product(ZONES, HOURS):
        key = {"zone_id": zone, "interval_start_utc": hour}
        time_column = "interval_start_utc"
        generation += _generate_dirty_rows(
            random, key, time_column, partial(_random_generation_values, random, hour)
        )
        prices += _generate_dirty_rows(
            random, key, time_column, partial(_random_price_values, random)
        )
    for (zone, neighbor), hour in product(BORDERS, HOURS[20:]):
        key = {"zone_id": zone, "neighbor_id": neighbor, "hour_utc": hour}
        flows += _generate_dirty_rows(
            random, key, "hour_utc", partial(_random_flow_values, random)
        )
    return {"generation_hours": generation, "price_hours": prices, "flow_hours": flows}


def _generate_export_files(random: Random, headers: list[str]) -> Iterator[dict]:
    file_ids = count(1)
    for text in (None, "", deliveries.make_export_csv(headers, []), "Date;Value\n1;2"):
        yield deliveries.make_export_file_row(next(file_ids), text)
    for zone, day, _ in product(ZONES, DELIVERY_DAYS, range(2)):
        columns = [*random.choices(headers, k=len(headers)), "Closed [MWh]"]
        lines = []
        for hour in (0, 1, 2, 2, 3, 12, 23):
            cells = random.choices(CSV_CELLS, k=len(headers))
            line = deliveries.export_line(day + hour * HOUR, *cells, "-")
            malformed_lines = ("", line[:30], f"{line};1", line.replace("2021", "21"))
            lines.append(
                random.choice(malformed_lines) if random.random() < 0.15 else line
            )
        text = deliveries.make_export_csv(columns, lines)
        yield deliveries.make_export_file_row(
            next(file_ids),
            random.choice(
                (text, text.rstrip("\n"), "\ufeff" + text.replace("\n", "\r\n"))
            ),
            zone_id=zone,
            time_zone=random.choice(TIME_ZONES),
            received_at=day + random.choice((1, 1, 9)) * DAY,
        )


def _generate_load_runs() -> list[dict]:
    first_day, second_day, third_day = (day.date() for day in DELIVERY_DAYS[1:])
    run_params = (
        {},
        {"single_day": first_day},
        {"range_start": first_day, "range_end": third_day, "single_day": second_day},
        {"range_start": third_day, "range_end": first_day},
        {"range_start": first_day},
    )
    return [
        {
            "run_id": run_id,
            "zone_id": zone,
            "started_at": at("2021-11-01") + run_id % 3 * HOUR,
            **params,
        }
        for run_id, (zone, params) in enumerate(product(ZONES, run_params))
    ]


def _generate_flow_responses(random: Random) -> Iterator[dict]:
    response_ids = count(1)
    runs = [*_generate_load_runs(), {"run_id": 777, "zone_id": 1}]
    for run, (zone, neighbor), day in product(runs, BORDERS, DELIVERY_DAYS[1:3]):
        for direction, attempt in product(
            (f"HOME_to_Z{neighbor}", f"Z{neighbor}_to_HOME"), (1, 2)
        ):
            if zone != run["zone_id"] or random.random() < 0.5:
                continue
            quantities = random.choices(
                ("1.5", " 20 ", "0", "-4e1", "NaN", "x", ""), k=5
            )
            resolution = random.choice(("PT15M", "PT30M", "PT60M", "", "P1D"))
            start = day + random.choice((0, 22)) * HOUR
            payload = deliveries.document(
                deliveries.make_period_xml(start, quantities, resolution)
            )
            edge_case_payloads = (
                payload[:-9],
                None,
                deliveries.document(),
                deliveries.make_acknowledgement_xml("None"),
            )
            yield deliveries.response(
                next(response_ids),
                payload if random.random() < 0.6 else random.choice(edge_case_payloads),
                run_id=run["run_id"],
                zone_id=zone,
                neighbor_id=neighbor,
                direction=direction,
                request_day=day.date(),
                attempt=attempt,
                http_status=random.choice((200, 200, 200, 503, None)),
                fetched_at=at("2021-11-01") + random.randrange(6) * HOUR,
            )


def _generate_flow_readings(random: Random) -> Iterator[dict]:
    for (zone, neighbor), direction in product(
        [*BORDERS, (1, None)], ("HOME_to_Z", "home_to_Z")
    ):
        for _ in range(60):
            yield deliveries.make_flow_reading(
                random.choice(DELIVERY_DAYS)
                + timedelta(minutes=15 * random.randrange(-8, 24)),
                random.choice((*AMOUNTS, float("nan"))),
                delay_hours=random.choice((1, 1, 1, 30, 48, 48.01, -2)),
                zone_id=zone,
                neighbor_id=neighbor,
                direction=direction,
            )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    zones = [
        {
            "zone_id": zone,
            "zone_code": f"Z{zone}",
            "area_code": f"AREA-{zone}",
            "zone_name": f"Zöne {zone}/100% (Coast)",
            "latitude": None if zone == 4 else 50.0 + zone,
            "longitude": 10.0,
            "time_zone": time_zone,
        }
        for zone, time_zone in enumerate(TIME_ZONES, 1)
    ]
    generation_headers = [
        f"{name[:-4].replace('_', ' ').upper()} [MWh]" for name in GENERATION_MEASURES
    ]
    price_headers = [
        deliveries.HOME_PRICE_HEADER,
        "HOME ZONE [€/MWh]",
        "∅ Home neighbours [€/MWh]",
        "Zöne [€]",
    ]
    return {
        **_history(random),
        "market_zones": zones,
        "zone_borders": [
            {"zone_id": a, "neighbor_id": b} for a, b in (*BORDERS, (2, 5), (5, 4))
        ],
        "generation_files": list(_generate_export_files(random, generation_headers)),
        "price_files": list(_generate_export_files(random, price_headers)),
        "load_runs": _generate_load_runs(),
        "flow_responses": list(_generate_flow_responses(random)),
        "flow_readings": list(_generate_flow_readings(random)),
    }
