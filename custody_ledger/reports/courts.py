"""Reports on court hearings: continuances, the upcoming docket and post-hearing departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from custody_ledger.functions.clock import local_day
from custody_ledger.functions.fields import NO_BOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.presence import (
    active_bookings,
    summarize_checks,
    latest_check_time,
)
from custody_ledger.history.state import get_latest_rows
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.operators.timeline import previous_non_null


def court_continuances(court: DataFrame) -> DataFrame:
    """Count how often each booking's hearing was postponed, moved earlier or moved to another courtroom."""
    hearings_df = court.groupBy("inmate_id", "date", "location").agg(
        *named_exprs(poll_id="min(poll_id)")
    )
    lagged_df = booking_timeline(court).annotate(
        hearings_df, before=previous_non_null("struct(date, location)")
    )
    change_conditions = {
        "continuances": "date > before.date",
        "moved_earlier": "date < before.date",
        "venue_changes": "location <> before.location",
    }
    changes_by_date_df = lagged_df.groupBy("inmate_id", "date").agg(
        *named_exprs(
            **{
                name: f"count_if({condition})"
                for name, condition in change_conditions.items()
            }
        )
    )
    # A plain window is safe from skew here: each booking has at most one row per calendar day.
    intervals_df = changes_by_date_df.selectExpr(
        "*",
        "datediff(date, lag(date) OVER (PARTITION BY inmate_id ORDER BY date)) AS wait",
    )
    return intervals_df.groupBy("inmate_id").agg(
        *named_exprs(
            hearings="count(*)", first_date="min(date)", last_date="max(date)"
        ),
        *named_exprs(
            **{name: f"sum({name})" for name in change_conditions},
            longest_wait_days="max(wait)",
        ),
    )


def get_next_hearings(court: DataFrame, poll: DataFrame) -> DataFrame:
    """Return each booking's earliest hearing on or after the day of the latest check, with its last recorded location."""
    upcoming_df = court.filter(col("date") >= local_day(latest_check_time(poll)))
    return upcoming_df.groupBy("inmate_id").agg(
        *named_exprs(
            hearing_date="min(date)",
            location="max_by(location, struct(-unix_date(date), poll_id))",
        )
    )


def upcoming_docket(poll: DataFrame, court: DataFrame, bond: DataFrame) -> DataFrame:
    """Aggregate the active bookings and their bonds by the date and courtroom of their next hearing."""
    next_hearings_df = get_next_hearings(court, poll).join(
        active_bookings(poll), "inmate_id", "semi"
    )
    return (
        next_hearings_df.join(get_latest_rows(bond), "inmate_id", "left")
        .groupBy("hearing_date", "location")
        .agg(
            *named_exprs(
                bookings="count(*)",
                no_bond=f"count_if(status = '{NO_BOND}')",
                total_bond="sum(CAST(coalesce(amount, 0) AS decimal(28,2)))",
            )
        )
    )


def departures_after_court(
    poll: DataFrame, court: DataFrame, within_days: int = 3
) -> DataFrame:
    """Compute each courtroom's share of hearings followed by a departure within ``within_days`` days.

    A hearing is included only if it fell within the stay and the poll log covers its follow-up period.
    """
    stays_df = summarize_checks(poll).select(
        "inmate_id",
        local_day("first_checked").alias("arrived"),
        local_day("left_at").alias("departed"),
    )
    eligible_hearings_df = (
        court.filter(
            datediff(local_day(latest_check_time(poll)), "date") >= within_days
        )
        .drop("poll_id")
        .distinct()
    )
    hearings_df = salted_join(
        eligible_hearings_df,
        stays_df,
        ["inmate_id"],
        hot=find_hot_keys(court, ["inmate_id"]),
    )
    counts_df = (
        hearings_df.filter("date >= arrived AND (date <= departed) IS NOT FALSE")
        .groupBy("location")
        .agg(
            *named_exprs(
                hearings="count(*)",
                departures=f"count_if(datediff(departed, date) <= {within_days})",
            )
        )
    )
    return counts_df.selectExpr("*", "departures / hearings AS rate")
