"""Timestamp arithmetic that is independent of the session time zone.

All timestamps in this library are ``timestamp_ntz`` values in UTC. ``date_trunc``,
``date_format`` and ``timestampdiff`` would convert them through the session time zone and
shift values that fall in a DST gap, so the jobs use these expressions instead.
"""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_calendar_date(timestamp: str) -> Column:
    """Extract the date from a timestamp."""
    return expr(f"date({timestamp})")


def to_epoch_hour(timestamp: str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return expr(f"unix_date(date({timestamp})) * 24L + hour({timestamp})")


def from_epoch_hour(epoch_hour: str) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of ``to_epoch_hour``."""
    return expr(f"{_EPOCH} + ({epoch_hour}) * INTERVAL 1 HOUR")


def floor_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + hour({timestamp}) * INTERVAL 1 HOUR"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return expr(f"bigint(CAST({end} - {start} AS INTERVAL MINUTE))")


def to_utc_ntz(instant: str) -> Column:
    """Convert an instant (``timestamp``) to a ``timestamp_ntz`` in UTC."""
    return expr(f"{_EPOCH} + unix_micros({instant}) * INTERVAL 1 MICROSECOND")


@cache
def _get_iana_time_zones() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def valid_time_zone_or_null(time_zone: str) -> Column:
    """Return ``time_zone`` if it exactly matches an IANA name that Spark supports, else null.

    Spark alone would also accept offsets and abbreviations such as '+01:00' or 'PST'.
    """
    is_iana = f"array_contains(split('{_get_iana_time_zones()}', ','), {time_zone})"
    is_supported = (
        f"try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, {time_zone}) IS NOT NULL"
    )
    return expr(f"if({is_iana} AND {is_supported}, {time_zone}, NULL)")


def to_local_sql(utc_time: str, time_zone: str) -> str:
    """Return SQL that converts a UTC timestamp to local time in ``time_zone``."""
    return f"convert_timezone('UTC', {time_zone}, {utc_time})"


def earliest_utc_sql(local_time: str, time_zone: str) -> str:
    """Return SQL for the earliest UTC timestamp matching ``local_time``; null in a DST gap."""
    candidate = f"convert_timezone({time_zone}, 'UTC', {local_time})"
    return f"if({to_local_sql(candidate, time_zone)} = {local_time}, {candidate}, NULL)"


def latest_utc_sql(local_time: str, time_zone: str, earliest_utc: str) -> str:
    """Return SQL for the latest UTC timestamp matching ``local_time``, given the earliest.

    The two differ when a DST fall-back makes the local time ambiguous. The second occurrence
    then uses the UTC offset in effect a day later.
    """
    next_day = f"({earliest_utc} + INTERVAL 24 HOURS)"
    candidate = f"{local_time} - ({to_local_sql(next_day, time_zone)} - {next_day})"
    return f"if({to_local_sql(candidate, time_zone)} = {local_time}, {candidate}, {earliest_utc})"
