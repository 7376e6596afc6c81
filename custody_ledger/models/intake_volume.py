"""Forecast new bookings per local hour from weekly seasonality, to size and schedule intake passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from custody_ledger.functions.clock import days_between, local_day, local_hour
from custody_ledger.functions.sql import named_exprs
from custody_ledger.models.evaluation import write_evaluation
from custody_ledger.schemas import Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

HOLDOUT_DAYS = 14

INTAKE_VOLUME = Table(
    "intake_volume",
    {
        "local_day": "date",
        "local_hour": "int",
        "bookings": "bigint",
        "predicted": "double",
    },
)

_HOUR_OF_WEEK_COLUMNS = ["weekday", "local_hour"]


def count_hourly_bookings(inmate: DataFrame) -> DataFrame:
    """Count bookings by the local day and hour they were first seen, filling empty hours with zero."""
    booking_times = inmate.select(
        local_day("_created_at").alias("local_day"),
        local_hour("_created_at").alias("local_hour"),
    )
    counts = booking_times.groupBy("local_day", "local_hour").agg(
        *named_exprs(bookings="count(*)")
    )
    date_range = counts.selectExpr(
        "min(local_day) AS first_day", "max(local_day) AS last_day"
    )
    hour_spine = date_range.select(
        "last_day", explode(days_between("first_day", "last_day")).alias("local_day")
    ).selectExpr(
        "local_day",
        "explode(sequence(0, 23)) AS local_hour",
        "weekday(local_day) AS weekday",
        "datediff(last_day, local_day) AS days_ago",
    )
    return hour_spine.join(counts, ["local_day", "local_hour"], "left").fillna(
        {"bookings": 0}
    )


def fit_weekly_seasonality(hourly_counts: DataFrame) -> DataFrame:
    """Return ``predicted`` bookings for each of the week's 168 hours, with the sample mean as ``baseline``.

    A weekday level times an hour-of-day factor has lower variance than the mean of a few counts. The mean
    is shrunk toward that product by the fraction of their difference that sampling noise explains (James-Stein).
    """
    week_spine = hourly_counts.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS local_hour"
    )
    hourly_stats = hourly_counts.groupBy(*_HOUR_OF_WEEK_COLUMNS).agg(
        *named_exprs(mean="avg(bookings)", noise="var_samp(bookings) / count(*)")
    )
    weekday_level = "coalesce(avg(mean) OVER (PARTITION BY weekday), avg(mean) OVER ())"
    hour_factor = (
        "try_divide(avg(mean) OVER (PARTITION BY local_hour), avg(mean) OVER ())"
    )
    smoothed = week_spine.join(hourly_stats, _HOUR_OF_WEEK_COLUMNS, "left").selectExpr(
        "*", f"coalesce({weekday_level} * {hour_factor}, 0) AS smooth"
    )
    residual_weight = "greatest(0, 1 - try_divide(sum(noise) OVER (), sum(pow(mean - smooth, 2)) OVER ()))"
    return smoothed.select(
        *_HOUR_OF_WEEK_COLUMNS,
        *named_exprs(
            predicted=f"smooth + coalesce({residual_weight} * (mean - smooth), 0)",
            baseline="coalesce(mean, 0)",
        ),
    )


def evaluate_intake_volume(store: Store, inmate: DataFrame) -> None:
    """Backtest the forecast on the last two weeks, fitting on all earlier days."""
    with staged(count_hourly_bookings(inmate)) as hourly_counts:
        seasonality = fit_weekly_seasonality(
            hourly_counts.filter(f"days_ago >= {HOLDOUT_DAYS}")
        )
        forecast = hourly_counts.filter(f"days_ago < {HOLDOUT_DAYS}").join(
            seasonality, _HOUR_OF_WEEK_COLUMNS
        )
        write_evaluation(store, INTAKE_VOLUME, forecast, "bookings", "predicted")
