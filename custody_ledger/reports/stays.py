"""Reports on custody population, demographics and length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    lit,
    posexplode,
    product,
)

from custody_ledger.functions.clock import (
    DAY,
    SECOND,
    days_between,
    local_day,
    whole_periods,
)
from custody_ledger.functions.fields import NO_BOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.presence import active_bookings, summarize_checks
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.operators.timeline import overall

DIMENSIONS = ("month", "race", "sex", "age_band")


def custody_stays(poll: DataFrame) -> DataFrame:
    """Return each booking's stay, with lower and upper bounds on its length since departures fall between checks."""
    checks = booking_timeline(poll).annotate(
        poll, ended=overall("min", "CASE WHEN status <> 200 THEN checked END")
    )
    stays = checks.groupBy("inmate_id").agg(
        *named_exprs(
            started="min(checked)",
            last_present="max(checked) FILTER (WHERE status = 200 AND (checked <= ended) IS NOT FALSE)",
            ended="min(ended)",
        )
    )
    return stays.withColumns(
        {
            "min_seconds": coalesce(
                whole_periods("started", "last_present", SECOND), lit(0)
            ),
            "max_seconds": whole_periods("started", "ended", SECOND),
        }
    )


def daily_population(poll: DataFrame) -> DataFrame:
    """Count checks, arrivals, departures and the population for every local day in the poll log's date range."""
    checks = poll.groupBy(local_day("checked").alias("local_day")).agg(
        *named_exprs(checks="count(*)")
    )
    stay_events = posexplode(
        array(local_day("first_checked"), local_day("left_at"))
    ).alias("leaves", "local_day")
    event_counts = (
        summarize_checks(poll)
        .select(stay_events)
        .groupBy("local_day")
        .agg(
            *named_exprs(
                arrivals="count_if(leaves = 0)", departures="count_if(leaves = 1)"
            )
        )
    )
    date_range = checks.selectExpr(
        "min(local_day) AS first_day", "max(local_day) AS last_day"
    )
    calendar = date_range.select(
        explode(days_between("first_day", "last_day")).alias("local_day")
    )
    daily = (
        calendar.join(checks, "local_day", "left")
        .join(event_counts, "local_day", "left")
        .fillna(0)
    )
    # The unpartitioned windows below see only one row per calendar day.
    population = daily.selectExpr(
        "*", "sum(arrivals - departures) OVER (ORDER BY local_day) AS population"
    )
    return population.selectExpr(
        "*",
        "avg(population) OVER (ORDER BY local_day ROWS 6 PRECEDING) AS population_7d",
    )


def stay_survival_curve(poll: DataFrame, bond: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share still held, by length of stay in days and first bond class.

    An open stay is at risk until its own latest check, where it is right-censored.
    """
    bond_classes = get_earliest_rows(bond).selectExpr(
        "inmate_id", f"if(status = '{NO_BOND}', 'no_bond', 'amount') AS bond_class"
    )
    stay_days = (
        whole_periods("first_checked", coalesce("left_at", "last_checked"), DAY)
        .cast("int")
        .alias("days")
    )
    stays = (
        summarize_checks(poll)
        .join(bond_classes, "inmate_id", "left")
        .fillna({"bond_class": "none"})
    )
    counts = stays.groupBy("bond_class", stay_days).agg(
        *named_exprs(departed="count(left_at)", censored="count_if(left_at IS NULL)")
    )
    # The windows below see only one row per bond class and length of stay in days.
    at_risk = named_exprs(
        at_risk="sum(departed + censored) OVER (PARTITION BY bond_class ORDER BY days DESC)"
    )
    survival = product(expr("1 - departed / at_risk")).over(
        Window.partitionBy("bond_class").orderBy("days")
    )
    return counts.select(
        "bond_class", "days", *at_risk, "departed", "censored"
    ).withColumn("survival", survival)


def get_booking_dimensions(inmate: DataFrame) -> DataFrame:
    """Return each booking's month, race, sex and ten-year age band, using ``unknown`` for missing demographics."""
    is_before_birthday = "100 * month(booked_date) + day(booked_date) < 100 * month(date_of_birth) + day(date_of_birth)"
    age = f"year(booked_date) - year(date_of_birth) - int({is_before_birthday})"
    dimensions = named_exprs(
        month="format_string('%04d-%02d', year(booked_date), month(booked_date))",
        race="if(race <> '', race, 'unknown')",
        sex="if(sex <> '', sex, 'unknown')",
        age_band=f"if(date_of_birth <= booked_date, string(({age}) div 10 * 10), 'unknown')",
    )
    return inmate.select("inmate_id", *dimensions)


def booking_demographics_cube(inmate: DataFrame, poll: DataFrame) -> DataFrame:
    """Count total and active bookings by month, race, sex and age band, including all subtotals."""
    bookings = get_booking_dimensions(inmate).join(
        active_bookings(poll), "inmate_id", "left"
    )
    # Pre-aggregate so that the cube's 16x row expansion applies to the counts rather than to individual bookings.
    base_counts = bookings.groupBy(*DIMENSIONS).agg(
        *named_exprs(bookings="count(*)", still_held="count(checks)")
    )
    cube = base_counts.cube(*DIMENSIONS).agg(
        *named_exprs(
            rolled_up="int(grouping_id())",
            bookings="sum(bookings)",
            still_held="sum(still_held)",
        )
    )
    return cube.fillna("all").select("rolled_up", *DIMENSIONS, "bookings", "still_held")
