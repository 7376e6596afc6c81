"""Build and parse booking IDs: the booking date as ``yyyy-MMdd``, followed by a daily serial number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    regexp_extract,
    regexp_replace,
    substring,
    when,
    year,
)

_BOOKING_ID = r"\A(?!0000)([0-9]{4}-[0-9]{2})([0-9]{2})([0-9]{3,9})\z"


def booking_id(day: Column | str, serial: Column | str) -> Column:
    """Build an ID from a date and a serial number, which is zero-padded to three digits and never truncated."""
    return format_string(
        "%04d-%02d%02d%03d", year(day), F.month(day), F.day(day), serial
    )


def booking_day(inmate_id: Column | str) -> Column:
    """Extract the booking date. Return null unless the ID is a valid date followed by three to nine digits."""
    matched_id = regexp_extract(inmate_id, _BOOKING_ID, 0)
    return regexp_replace(matched_id, _BOOKING_ID, "$1-$2").try_cast("date")


def booking_month(inmate_id: Column | str) -> Column:
    """Return the ID's ``yyyy-MM`` prefix, or ``other`` if the prefix is invalid."""
    month = substring(inmate_id, 1, 7)
    return when(month.rlike(r"\A(19|20)[0-9]{2}-(0[1-9]|1[0-2])"), month).otherwise(
        "other"
    )


def booking_serial(inmate_id: Column | str) -> Column:
    """Extract the serial number, or return null if the ID does not match the expected format."""
    return regexp_extract(inmate_id, _BOOKING_ID, 3).try_cast("int")
