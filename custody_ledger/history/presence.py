"""Derive each booking's custody status from the poll log.

A booking is *active* as long as every check has found its page. A single absence makes it permanently inactive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from custody_ledger.functions.sql import named_exprs


def latest_check_time(poll: DataFrame) -> Column:
    """Return the latest check timestamp, used instead of the current time to keep results reproducible."""
    return poll.selectExpr("max(checked)").scalar()


def instant(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected to avoid assuming a time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp.isoformat()} needs a time zone")
    return expr(f"TIMESTAMP_LTZ '{timestamp.isoformat()}'")


def summarize_checks(poll: DataFrame) -> DataFrame:
    """Aggregate the poll log to one row per booking. ``left_at`` is the first absence, or null if still active.

    Every metric supports partial aggregation, and Spark prunes those that the caller does not use.
    """
    return poll.groupBy("inmate_id").agg(
        *named_exprs(
            checks="count(*)",
            first_poll_id="min(poll_id)",
            first_checked="min(checked)",
            last_checked="max(checked)",
            last_seen="max(checked) FILTER (WHERE status = 200)",
            left_at="min(checked) FILTER (WHERE status <> 200)",
        )
    )


def active_bookings(poll: DataFrame) -> DataFrame:
    """Return the bookings still in custody, with their check count and first and last check times."""
    return (
        summarize_checks(poll)
        .filter("left_at IS NULL")
        .select("inmate_id", "checks", "first_checked", "last_checked")
    )


def with_check_time(df: DataFrame, poll: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``checked`` timestamp to history rows, joining on ``poll_id`` regardless of the booking id polled."""
    return df.join(poll.select("poll_id", "checked"), "poll_id", how)
