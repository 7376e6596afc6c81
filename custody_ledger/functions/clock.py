"""Date and time helpers for the site's time zone, independent of the session time zone and system clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
)

SITE_ZONE = "America/Chicago"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _local_seconds(instant: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(instant, zone))


def local_day(instant: Column | str, zone: str = SITE_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return date_from_unix_date(
        floor(_local_seconds(instant, zone) / (DAY // SECOND)).cast("int")
    )


def local_hour(instant: Column | str, zone: str = SITE_ZONE) -> Column:
    """Return the hour (0-23) of a timestamp in ``zone``."""
    return (pmod(_local_seconds(instant, zone), DAY // SECOND) / (HOUR // SECOND)).cast(
        "int"
    )


def local_midnight(day: Column | str, zone: str = SITE_ZONE) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * (DAY // SECOND)), zone
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(unix_date(start), unix_date(end)), lambda day: date_from_unix_date(day)
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed between two timestamps, unaffected by DST transitions."""
    return unix_micros(end) - unix_micros(start)


def whole_periods(start: Column | str, end: Column | str, period_micros: int) -> Column:
    """Return the number of complete periods of length ``period_micros`` between two timestamps."""
    return call_function("div", elapsed_micros(start, end), lit(period_micros))
