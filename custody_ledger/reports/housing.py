"""Reports on housing occupancy, moves between units and shared cells.

A location containing a hyphen is a cell, formatted as unit-tier-number. Any other location is a common area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, explode, lit

from custody_ledger.functions.clock import (
    HOUR,
    SECOND,
    days_between,
    elapsed_micros,
    local_day,
)
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.presence import (
    summarize_checks,
    latest_check_time,
    with_check_time,
)
from custody_ledger.operators.quantiles import exact_quantiles
from custody_ledger.operators.ranges import overlapping_pairs
from custody_ledger.operators.shares import with_share
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_max,
)
from custody_ledger.sources.scratch import materialize

_IS_CELL = "contains(location, '-')"


def _housing_unit_sql(location_col: str) -> str:
    return f"substring_index({location_col}, '-', 1)"


def daily_unit_occupancy(poll: DataFrame, housing: DataFrame) -> DataFrame:
    """Return end-of-day bookings, occupied locations and the largest location's headcount per local day and unit.

    Bookings are never exploded into days. Each placement contributes +1 to its location on its first day and
    -1 after its last, and only the running totals per location are exploded into calendar days.
    Every window partition here has at most one row per calendar day.
    """
    dated = with_check_time(housing.distinct(), poll).withColumn(
        "day", local_day("checked")
    )
    daily = dated.groupBy("inmate_id", "day").agg(
        *named_exprs(poll_id="max(poll_id)", location="max_by(location, poll_id)")
    )
    day_window = "OVER (PARTITION BY inmate_id ORDER BY day)"
    effective = daily.selectExpr("*", f"max(poll_id) {day_window} AS newest").filter(
        "poll_id = newest"
    )
    day_after_last_check = date_add(local_day(latest_check_time(poll)), 1)
    stays = summarize_checks(poll).select(
        "inmate_id",
        local_day("first_checked").alias("arrived"),
        coalesce(local_day("left_at"), day_after_last_check).alias("gone"),
    )
    placements = (
        effective.selectExpr("*", f"lead(day) {day_window} AS moved")
        .join(stays, "inmate_id")
        .selectExpr(
            "location",
            "greatest(day, arrived) AS first_day",
            "least(moved, gone) AS end_day",
        )
    )
    deltas = placements.filter("first_day < end_day").selectExpr(
        "location", "stack(2, first_day, 1, end_day, -1) AS (day, step)"
    )
    day_window = "OVER (PARTITION BY location ORDER BY day)"
    running_totals = (
        deltas.groupBy("location", "day")
        .agg(*named_exprs(step="sum(step)"))
        .select(
            "day",
            *named_exprs(
                unit=_housing_unit_sql("location"),
                people=f"sum(step) {day_window}",
                last_day=f"date_sub(lead(day) {day_window}, 1)",
            ),
        )
    )
    occupancy = running_totals.filter("people > 0").withColumn(
        "local_day", explode(days_between("day", "last_day"))
    )
    return occupancy.groupBy("local_day", "unit").agg(
        *named_exprs(bookings="sum(people)", places="count(*)", fullest="max(people)")
    )


def housing_transitions(housing: DataFrame, poll: DataFrame) -> DataFrame:
    """Count moves per pair of units, with their share of outbound moves and the median hours before moving."""
    timeline = booking_timeline(housing)
    lagged = timeline.annotate(
        with_check_time(housing.distinct(), poll, "left"),
        before=previous_non_null("location"),
    )
    arrivals = timeline.annotate(
        lagged.filter("location IS DISTINCT FROM before"),
        left=previous_non_null("struct(checked)"),
    )
    unit_cols = ["from_unit", "to_unit"]
    moves = materialize(
        arrivals.filter("before IS NOT NULL").select(
            "inmate_id",
            *named_exprs(
                from_unit=_housing_unit_sql("before"),
                to_unit=_housing_unit_sql("location"),
            ),
            (elapsed_micros("left.checked", "checked") / HOUR).alias("hours"),
        )
    )
    move_counts = moves.groupBy(*unit_cols).agg(
        *named_exprs(moves="count(*)", bookings="count(DISTINCT inmate_id)")
    )
    medians = exact_quantiles(moves, unit_cols, "hours", median_hours=0.5)
    return with_share(move_counts, ["from_unit"], "moves").join(
        medians, unit_cols, "left"
    )


def build_housing_intervals(housing: DataFrame, poll: DataFrame) -> DataFrame:
    """Build ``since``/``until`` intervals per booking and location, each ending at the next move or last sighting."""
    timeline = booking_timeline(housing)
    last_seen = summarize_checks(poll).select("inmate_id", "last_seen")
    dated = salted_join(
        with_check_time(housing.distinct(), poll),
        last_seen,
        ["inmate_id"],
        "left",
        timeline.hot,
    )
    intervals = timeline.annotate(dated, moved=next_non_null("checked")).selectExpr(
        "location",
        "inmate_id",
        "checked AS since",
        "coalesce(moved, last_seen) AS until",
    )
    return intervals.filter("since < until")


def cellmate_overlaps(housing: DataFrame, poll: DataFrame) -> DataFrame:
    """Return the pairs of bookings that shared each cell, with the start, end and total duration of their overlap."""
    cell_intervals = materialize(
        build_housing_intervals(housing, poll).filter(_IS_CELL)
    )
    pairs = overlapping_pairs(cell_intervals, ["location"], "since", "until")
    overlaps = pairs.filter("earlier.inmate_id <> later.inmate_id").select(
        "location",
        *named_exprs(
            id_a="least(earlier.inmate_id, later.inmate_id)",
            id_b="greatest(earlier.inmate_id, later.inmate_id)",
            since="later.since",
            until="least(earlier.until, later.until)",
        ),
    )
    return overlaps.groupBy("location", "id_a", "id_b").agg(
        *named_exprs(
            first_together="min(since)",
            last_together="max(until)",
            shared_seconds=f"sum(unix_micros(until) - unix_micros(since)) div {SECOND}",
        )
    )


def contact_reach(
    housing: DataFrame,
    poll: DataFrame,
    source_location: str = "INFIRMARY",
    max_hops: int = 3,
) -> DataFrame:
    """Trace possible exposure through shared cells, starting from every booking housed in ``source_location``.

    Exposure propagates through a shared cell only if the overlap ends after the carrier was exposed. ``hops`` is the
    shortest path length to a booking and ``exposed_at`` its earliest exposure, which may come from a different path.

    Cellmate pairs are never built. Each hop is one sweep-line pass per cell: an interval is exposed from its
    start if a carrier is already present, and otherwise when the next carrier appears before it ends.
    """
    intervals = materialize(build_housing_intervals(housing, poll))
    cell_intervals = intervals.filter(_IS_CELL).withColumn("is_visit", lit(True))
    cell_timeline = Timeline(
        cell_intervals, ["location"], ["since", "is_visit", "inmate_id"]
    )
    hot_keys = find_hot_keys(cell_intervals, ["inmate_id"])
    source_intervals = intervals.filter(col("location") == source_location)
    reached = source_intervals.groupBy("inmate_id").agg(
        *named_exprs(hops="0", exposed_at="min(since)")
    )
    for hop in range(1, max_hops + 1):
        carrier_intervals = salted_join(
            cell_intervals, reached, ["inmate_id"], hot=hot_keys
        ).filter("until > exposed_at")
        carriers = carrier_intervals.select(
            "location",
            "inmate_id",
            "until",
            *named_exprs(since="greatest(since, exposed_at)", is_visit="false"),
        )
        annotated = cell_timeline.annotate(
            cell_intervals.unionByName(carriers),
            carried_until=running_max("CASE WHEN NOT is_visit THEN until END"),
            next_carrier=next_non_null("CASE WHEN NOT is_visit THEN since END"),
        )
        exposed = annotated.filter(
            "is_visit AND (carried_until > since OR next_carrier < until)"
        ).select(
            "inmate_id",
            *named_exprs(
                hops=str(hop),
                exposed_at="if(carried_until > since, since, next_carrier)",
            ),
        )
        by_booking = reached.unionByName(exposed).groupBy("inmate_id")
        reached = materialize(
            by_booking.agg(*named_exprs(hops="min(hops)", exposed_at="min(exposed_at)"))
        )
    return reached
