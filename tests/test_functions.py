"""Tests comparing shared column expressions with Python's decimal, date and time zone results."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import product
from random import Random
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pytest import approx

from tests.support import HOUR, at, create_df, collect_sorted_tuples
from wattmart.functions import clock, exact, labels, parsing, strings_sql
from wattmart.functions.student import slope_p_value


def assert_expression_results(
    spark, data_type: str, expression: Column | str, expected: dict
) -> None:
    """Assert that the expression maps each key of ``expected``, passed as column ``x``, to its value."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(df.select("x", column).collect()) == expected


def round_to_cents(value: Decimal, mode: str = ROUND_HALF_UP) -> float:
    return float(value.quantize(Decimal("0.01"), mode))


def test_string_literals_escape_quotes_and_backslashes(spark):
    texts = ["it's", "\\d+", "", "–"]
    assert spark.sql(f"SELECT array({strings_sql(*texts)})").first()[0] == texts


def test_round_half_up_rounds_decimal_ties_away_from_zero(spark):
    ties = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 999999999.995: 1e9}
    assert_expression_results(
        spark, "double", exact.round_half_up("x"), ties | {1.0049: 1.0, None: None}
    )
    assert_expression_results(
        spark, "double", exact.round_half_up("x").cast("string"), {-0.001: "0.0"}
    )


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_percentages_match_decimal_arithmetic(spark, mode):
    pairs = list(product(range(-401, 402), (800, -4000, 20_000, 7)))
    share = exact.percentage("part", "whole", half_even=mode == ROUND_HALF_EVEN)
    actual_df = create_df(
        spark, "part bigint, whole bigint", [*pairs, (999, 0)]
    ).withColumn("share", share)
    expected = [
        (part, whole, round_to_cents(Decimal(100 * part) / whole, mode))
        for part, whole in pairs
    ]
    assert collect_sorted_tuples(actual_df) == [*sorted(expected), (999, 0, None)]


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = Random(0)
    groups = [
        [Decimal(rng.randrange(-(10**digits), 10**digits)) / 100 for _ in range(size)]
        for digits, size, _ in product((2, 6, 11), (2, 4, 24), range(40))
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    aggregates = {"total": exact.exact_sum("x"), "mean": exact.rounded_mean("x")}
    grouped = create_df(spark, "key int, x double", rows).repartition(5).groupBy("key")
    assert collect_sorted_tuples(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    ) == [
        (key, float(sum(values)), round_to_cents(sum(values) / len(values)))
        for key, values in enumerate(groups)
    ]


def test_exact_sum_preserves_precision_beyond_three_decimals(spark):
    df = create_df(spark, "x double", [(1e-7,), (0.12345,), (None,)])
    assert df.agg(exact.exact_sum("x")).first()[0] == approx(0.1234501, rel=1e-14)


def test_stddev_rounds_half_up(spark):
    df = create_df(spark, "x double", [(73.1,), (73.1,), (73.1,), (73.11,)])
    assert df.agg(exact.rounded_stddev("x")).first()[0] == 0.01


@pytest.mark.parametrize(
    "bands", [labels.COARSE_PRICE_BANDS, labels.FINE_PRICE_BANDS, labels.SHARE_BUCKETS]
)
def test_band_lower_bounds_are_inclusive_and_null_maps_to_last_band(spark, bands):
    below_limit = {
        limit - 0.01: label for limit, label in zip(bands.limits, bands.labels)
    }
    at_limit = {
        float(limit): label for limit, label in zip(bands.limits, bands.labels[1:])
    }
    assert_expression_results(
        spark,
        "double",
        bands.label("x"),
        below_limit | at_limit | {None: bands.labels[-1]},
    )


def test_bands_reject_unsorted_limits():
    with pytest.raises(ValueError):
        labels.Bands((5, 1), ("a", "b", "c"))


def test_seasons_peak_hours_and_trade_positions(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    assert_expression_results(
        spark, "int", labels.season("x"), dict(enumerate(seasons, 1))
    )
    friday = at("2021-03-05")
    peak_flags = {friday + hour * HOUR: 8 <= hour <= 19 for hour in range(72)} | {
        None: False
    }
    assert_expression_results(
        spark, "timestamp_ntz", labels.is_peak_hour("x"), peak_flags
    )
    positions = {
        0.25: "Net Exporter",
        -0.25: "Net Importer",
        -0.0: "Balanced",
        None: "Unknown",
    }
    assert_expression_results(spark, "double", labels.trade_position("x"), positions)
    assert_expression_results(
        spark, "double", labels.is_valid_price("x"), {-499.99: True, -500.0: False}
    )


def test_headers_are_normalised_to_snake_case(spark):
    expected = {
        "Start date;Lignite [MWh] Calculated resolutions": [
            "start_date",
            "lignite_mwh",
        ],
        "∅ Home neighbours [€/MWh] CALCULATED RESOLUTIONS": [
            "avg_home_neighbours_eur_mwh"
        ],
        "Fjäll/Süd (Coast)[a]b": ["fj_ll_s_d_coast_ab"],
        "open [a;b]c": ["open_a", "b_c"],
        " ;(x); - ;": ["", "x", "", ""],
    }
    assert_expression_results(
        spark, "string", parsing.normalise_headers_sql("x"), expected
    )


def test_number_parser_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "1,234.50": 1234.5,
        " -12.3 ": -12.3,
        "+.5": 0.5,
        "7.": 7.0,
        "1E300": 1e300,
    }
    accepted_by_spark_cast = (
        "nan",
        "1d",
        "2f",
        "Infinity",
        "1e999",
        "0x1p3",
        "\t1",
        "1\n",
    )
    invalid = (
        *accepted_by_spark_cast,
        "-",
        "",
        ".",
        "1 2",
        "\N{ARABIC-INDIC DIGIT ONE}",
    )
    assert_expression_results(
        spark,
        "string",
        parsing.parse_export_number_sql("x"),
        valid | dict.fromkeys(invalid),
    )


def test_time_parser_accepts_only_valid_timestamps_in_export_format(spark):
    valid = {
        "Jun 6, 2024 12:00 AM": at("2024-06-06 00:00"),
        "jUN 06, 2024 12:59 pm": at("2024-06-06 12:59"),
        "Feb 29, 2020 01:05 PM": at("2020-02-29 13:05"),
        "Oct 3, 2021 2:15 AM": at("2021-10-03 02:15"),
    }
    bad_dates = [
        f"{day}, 2021" for day in ("Feb 29", "Jun 0", "Foo 6", "June 6", " Jun 6")
    ]
    bad_dates.append("Jun 6, 24")
    bad_times = (
        "0:00 AM",
        "13:00 PM",
        "1:60 AM",
        "1:5 AM",
        "1:00",
        "1:00 AM ",
        "1:00  AM",
    )
    invalid = [
        *(f"{day} 1:00 AM" for day in bad_dates),
        *(f"Jun 6, 2024 {time}" for time in bad_times),
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_export_time_sql("x"),
        valid | dict.fromkeys(invalid),
    )


def test_hour_functions_ignore_session_time_zone_dst_transitions(spark):
    starts = (at("2021-10-03"), at("2021-04-04"), at("1969-12-31 22:00"))
    timestamps = [
        start + timedelta(minutes=25 * step) for start in starts for step in range(10)
    ]
    truncated = {ts: ts.replace(minute=0) for ts in timestamps}
    assert_expression_results(
        spark, "timestamp_ntz", clock.floor_to_hour("x"), truncated
    )

    df = create_df(spark, "x timestamp_ntz", [(ts,) for ts in timestamps]).withColumns(
        {
            "number": clock.to_epoch_hour("x"),
            "moment": F.expr("to_timestamp_ltz(string(x) || 'Z')"),
        }
    )
    round_trip_df = df.select(
        "x", clock.from_epoch_hour("number"), clock.to_utc_ntz("moment")
    )
    assert round_trip_df.collect() == [(ts, truncated[ts], ts) for ts in timestamps]


def test_only_exact_iana_names_are_valid_time_zones(spark):
    invalid = (
        "europe/berlin",
        "Europe/Berlin ",
        "+01:00",
        "PST",
        "Mars/Olympus",
        "",
        None,
    )
    expected = {"Europe/Berlin": "Europe/Berlin", "UTC": "UTC"} | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "string", clock.valid_time_zone_or_null("x"), expected
    )


@pytest.mark.parametrize(
    "name", ["Europe/Berlin", "Australia/Lord_Howe", "America/Havana"]
)
def test_utc_conversion_around_dst_transitions_matches_zoneinfo(spark, name):
    time_zone = ZoneInfo(name)

    def get_utc_candidates(local_ts: datetime) -> list:
        candidates = [
            local_ts.replace(tzinfo=time_zone, fold=fold).astimezone(UTC)
            for fold in (0, 1)
        ]
        exists = candidates[0].astimezone(time_zone).replace(tzinfo=None) == local_ts
        return [ts.replace(tzinfo=None) if exists else None for ts in candidates]

    transition_days = ("03-14", "03-28", "04-04", "10-03", "10-31", "11-07")
    timestamps = [
        at(f"2021-{day}") + step * HOUR / 4
        for day in transition_days
        for step in range(-100, 20)
    ]
    earliest_sql = clock.earliest_utc_sql("x", f"'{name}'")
    latest_sql = clock.latest_utc_sql("x", f"'{name}'", earliest_sql)
    expected = {ts: get_utc_candidates(ts) for ts in timestamps}
    assert_expression_results(
        spark, "timestamp_ntz", f"array({earliest_sql}, {latest_sql})", expected
    )


def test_p_values_match_numerically_integrated_t_distribution(spark):
    def compute_p_value(r_squared: float, dof: int) -> float:
        def integrate_tail(angle: float) -> float:
            angles = np.linspace(
                angle, min(angle + 10 / math.sqrt(dof), math.pi / 2), 200_001
            )
            return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

        return integrate_tail(math.asin(math.sqrt(r_squared))) / integrate_tail(0)

    degrees_of_freedom = (1, 2, 5, 30, 17_000, 3_000_000)
    cases = [
        (t * t / (t * t + n), n)
        for n in degrees_of_freedom
        for t in (0.0, 0.3, 1.7, 1.8, 3.9, 8.0)
    ]
    df = create_df(spark, "r double, n bigint", [*cases, (1.0, 5), (0.5, 0), (None, 5)])
    actual = [row[0] for row in df.select(slope_p_value("r", "n")).collect()]
    assert actual == [
        *(approx(compute_p_value(*case), rel=1e-6, abs=0) for case in cases),
        0,
        None,
        None,
    ]
