"""Reports on how well checks cover the bookings and how the request budget is spent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from custody_ledger.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    elapsed_micros,
    local_day,
    whole_periods,
)
from custody_ledger.functions.fields import NO_BOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.entries import BOND
from custody_ledger.history.presence import summarize_checks, latest_check_time
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.operators.skew import salted_join
from custody_ledger.operators.timeline import Timeline, overall, previous_non_null

# 2**14 registers give distinct counts with a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in an id's estimated count is below 0.1% of the day's checks.
TRACKED_IDS = 4_096


def false_departures(poll: DataFrame) -> DataFrame:
    """Return bookings that were marked inactive after an absence but whose page was later seen again."""
    checks = poll.selectExpr("inmate_id", "poll_id", "status = 200 AS present")
    annotated = booking_timeline(poll).annotate(
        checks,
        was_present=previous_non_null("present"),
        absent_poll_id=overall("min", "CASE WHEN NOT present THEN poll_id END"),
    )
    after_absence = (
        annotated.filter("poll_id > absent_poll_id")
        .groupBy("inmate_id", "absent_poll_id")
        .agg(
            *named_exprs(
                back_poll_id="min(poll_id) FILTER (WHERE present)",
                later_sightings="count_if(present)",
                comebacks="count_if(present AND NOT was_present)",
                present_now="max_by(present, poll_id)",
            )
        )
    )
    return after_absence.filter("later_sightings > 0")


def _with_gaps(poll: DataFrame) -> DataFrame:
    """Add ``gap``, the microseconds since the booking's previous check, ordered by check time."""
    lagged = Timeline(poll, ["inmate_id"], ["checked", "poll_id"]).annotate(
        poll, before=previous_non_null("checked")
    )
    return lagged.withColumn("gap", elapsed_micros("before", "checked"))


def overdue_checks(poll: DataFrame, hours: int = 72) -> DataFrame:
    """Return active bookings that have gone unchecked for more than ``hours``, now or in the past."""
    max_gap_micros = hours * HOUR
    bookings = (
        _with_gaps(poll)
        .groupBy("inmate_id")
        .agg(
            *named_exprs(
                active="every(status = 200)",
                last_checked="max(checked)",
                longest="max(gap)",
                long_gaps=f"count_if(gap > {max_gap_micros})",
            )
        )
    )
    active = bookings.filter("active").withColumn(
        "idle", elapsed_micros("last_checked", latest_check_time(poll))
    )
    return active.filter(f"idle > {max_gap_micros} OR long_gaps > 0").selectExpr(
        "inmate_id",
        f"idle div {SECOND} AS idle_seconds",
        f"longest div {SECOND} AS longest_gap_seconds",
        "long_gaps",
        f"idle > {max_gap_micros} AS overdue_now",
    )


def recheck_yield(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute how often a re-check detects a change, by booking age and whether bond was initially denied."""
    first_bonds = get_earliest_rows(
        BOND.rows(entries).selectExpr(
            "inmate_id", "poll_id", f"status = '{NO_BOND}' AS denied"
        )
    )
    bookings = (
        summarize_checks(poll)
        .join(first_bonds.drop("poll_id"), "inmate_id", "left")
        .selectExpr(
            "inmate_id",
            "first_poll_id",
            "first_checked",
            "denied IS TRUE AS no_bond_first",
        )
    )
    changes = entries.groupBy("poll_id").agg(
        *named_exprs(bond_changed=f"any(history = '{BOND.label}')")
    )
    age_days = (
        whole_periods("first_checked", "checked", DAY).cast("int").alias("age_days")
    )
    rechecks = salted_join(poll, bookings, ["inmate_id"]).filter(
        "poll_id > first_poll_id"
    )
    rechecks = rechecks.select("poll_id", "status", "no_bond_first", age_days)
    counts = (
        rechecks.join(changes, "poll_id", "left")
        .groupBy("no_bond_first", "age_days")
        .agg(
            *named_exprs(
                checks="count(*)",
                absences="count_if(status <> 200)",
                bond_changes="count_if(bond_changed)",
                any_changes="count(bond_changed)",
            )
        )
    )
    return counts.selectExpr("*", "any_changes / checks AS change_rate")


def discovery_lag(inmate: DataFrame, poll: DataFrame) -> DataFrame:
    """Summarize discovery lag per booking date and count the bookings absent at their second check."""
    # Spark applies a per-partition group limit to this ranking, so only each booking's first rows are shuffled.
    ranked = poll.selectExpr(
        "inmate_id",
        "status",
        "row_number() OVER (PARTITION BY inmate_id ORDER BY poll_id) AS turn",
    )
    bookings = inmate.withColumn(
        "lag", datediff(local_day("_created_at"), "booked_date")
    )
    return (
        bookings.join(ranked.filter("turn = 2"), "inmate_id", "left")
        .groupBy("booked_date")
        .agg(
            *named_exprs(
                bookings="count(*)",
                same_day="count_if(lag <= 0)",
                next_day="count_if(lag = 1)",
                later="count_if(lag > 1)",
                max_lag_days="max(lag)",
                gone_at_recheck="count_if(status <> 200)",
            )
        )
    )


def approx_bookings_seen(poll: DataFrame) -> DataFrame:
    """Estimate the distinct bookings seen per day and over trailing 7-day and 30-day windows.

    The poll log is scanned once to build one HyperLogLog sketch per day; longer windows merge those sketches.
    """
    daily = (
        poll.filter("status = 200")
        .groupBy(local_day("checked").alias("day"))
        .agg(
            *named_exprs(
                checks="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(inmate_id), {SKETCH_BITS})",
            )
        )
    )
    window_days = (1, 7, 30)
    estimates = {
        f"seen_{days}d": f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL)))"
        for days in window_days
    }
    exploded = daily.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    trailing = exploded.groupBy(*named_exprs(local_day="date_add(day, age)"))
    return trailing.agg(
        *named_exprs(checks="sum(checks) FILTER (WHERE age = 0)", **estimates)
    ).filter("checks IS NOT NULL")


def approx_revisit_quantiles(poll: DataFrame) -> DataFrame:
    """Return daily approximate percentiles and the maximum of the seconds between a booking's consecutive checks."""
    revisits = _with_gaps(poll).filter("gap IS NOT NULL")
    gaps = revisits.select(
        local_day("checked").alias("local_day"),
        *named_exprs(seconds=f"gap div {SECOND}"),
    )
    quantiles = (
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    daily = gaps.groupBy("local_day").agg(
        *named_exprs(gaps="count(*)", max_seconds="max(seconds)", quantiles=quantiles)
    )
    estimates = named_exprs(
        p50_seconds="quantiles[0]",
        p90_seconds="quantiles[1]",
        p99_seconds="quantiles[2]",
    )
    return daily.select("local_day", "gaps", "max_seconds", *estimates)


def approx_most_requested(poll: DataFrame) -> DataFrame:
    """Return each day's heavy hitters: every id with at least 2% of the checks and none with less than 1%.

    One frequent-items sketch per day avoids shuffling all ids. Its error is far smaller than the
    margin on either side of the 1.5% threshold, which at most 66 ids can reach.
    """
    daily = poll.groupBy(local_day("checked").alias("local_day")).agg(
        *named_exprs(
            day_checks="count(*)", top=f"approx_top_k(inmate_id, 100, {TRACKED_IDS})"
        )
    )
    top_ids = daily.selectExpr(
        "local_day", "inline(top) AS (inmate_id, checks)", "day_checks"
    )
    return top_ids.filter("checks >= 0.015 * day_checks")
