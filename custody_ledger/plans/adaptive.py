"""Allocate the request budget to minimize change detection latency.

A booking that changes at rate ``r`` and is checked at interval ``t`` has a mean detection latency of
``t / 2``. Under a fixed budget, the total latency, the sum of ``r * t / 2``, is minimized by checking
each booking in proportion to the square root of its rate. No booking is ever starved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, sqrt

from custody_ledger.functions.clock import SECOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.presence import active_bookings, latest_check_time
from custody_ledger.models.change_likelihood import recheck_traits
from custody_ledger.operators.skew import HotKeys, find_hot_keys, partition_by_size
from custody_ledger.sources.scratch import materialize

CHECKS_PER_MINUTE = 120

# Each segment's rate is smoothed toward the global rate, with a prior worth this many observed hours.
PRIOR_HOURS = 240
# A booking's own history and its segment's rate have equal weight at this many expected changes.
PRIOR_CHANGES = 20

# Synthetic next checks use the highest ids so that they sort last. Checks are shuffled by id, so a single shared id
# would put all active bookings into one partition.
_NUM_RESERVED_IDS = 2**16
_FIRST_RESERVED_ID = 2**63 - _NUM_RESERVED_IDS
_SEGMENT_KEY_SQL = "concat_ws('/', greatest(age, 0), coalesce(string(hearing), 'none'), place <=> 'cell')"


def _aggregate_changes_and_hours(checks: DataFrame, hot: HotKeys) -> DataFrame:
    """Sum changes and hours per booking and segment. Hot bookings are salted and yield partial sums."""
    salt_expr = (
        {"part": f"if({hot.condition}, pmod(xxhash64(poll_id), {hot.most_slices}), 0)"}
        if hot
        else {}
    )
    keyed_df = checks.select(
        "*",
        *named_exprs(
            **salt_expr,
            situation=_SEGMENT_KEY_SQL,
            is_next=f"poll_id >= {_FIRST_RESERVED_ID}",
        ),
    )
    partition_keys = ["inmate_id", *salt_expr]
    return (
        partition_by_size(keyed_df, partition_keys, hot.table_rows)
        .groupBy(*partition_keys, "situation", "is_next")
        .agg(
            *named_exprs(
                changes="count_if(changed)",
                hours="sum(hours)",
                last_checked="max(last_checked)",
                hearing_date="max(hearing_date)",
            )
        )
    )


def estimate_change_rates(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Estimate the changes per hour of each active booking as of the latest check.

    Rates are estimated per segment (``situation``): booking age, days from the next hearing, and whether in
    a cell. Each booking's rate is then scaled by its smoothed ratio of observed to expected changes.
    """
    next_poll_id = expr(
        f"{_FIRST_RESERVED_ID} + pmod(xxhash64(inmate_id), {_NUM_RESERVED_IDS})"
    )
    next_checks_df = active_bookings(poll).select(
        next_poll_id, "inmate_id", latest_check_time(poll)
    )
    features_df = recheck_traits(
        poll.select("poll_id", "inmate_id", "checked").union(next_checks_df), entries
    )
    hot_keys = find_hot_keys(poll, ["inmate_id"])
    exposure_df = materialize(_aggregate_changes_and_hours(features_df, hot_keys))
    history_df = exposure_df.filter("NOT is_next")
    global_rate = history_df.selectExpr(
        f"(coalesce(sum(changes), 0) + 1) / (coalesce(sum(hours), 0) + {PRIOR_HOURS})"
    ).scalar()
    segment_totals_df = history_df.groupBy("situation").agg(
        *named_exprs(changes="sum(changes)", hours="sum(hours)")
    )
    smoothed_rate = (col("changes") + PRIOR_HOURS * global_rate) / (
        col("hours") + PRIOR_HOURS
    )
    # Safe to broadcast: at most 8 age buckets x 8 hearing distance buckets x 2 housing types.
    segment_rates_df = broadcast(
        segment_totals_df.select("situation", smoothed_rate.alias("rate"))
    )
    booking_history_df = partition_by_size(
        history_df, ["inmate_id"], hot_keys.table_rows
    )
    multipliers_df = (
        booking_history_df.join(segment_rates_df, "situation")
        .groupBy("inmate_id")
        .agg(
            *named_exprs(
                temper=f"(sum(changes) + {PRIOR_CHANGES}) / (sum(rate * hours) + {PRIOR_CHANGES})"
            )
        )
    )
    active_df = partition_by_size(
        exposure_df.filter("is_next"), ["inmate_id"], hot_keys.table_rows
    )
    bookings_df = active_df.join(segment_rates_df, "situation", "left").join(
        multipliers_df.hint("shuffle_hash"), "inmate_id", "left"
    )
    expected_rate = coalesce("rate", global_rate) * expr("coalesce(temper, 1)")
    return bookings_df.select(
        "inmate_id",
        "last_checked",
        "hearing_date",
        expected_rate.alias("changes_per_hour"),
    )


def adaptive_recheck_schedule(
    poll: DataFrame, entries: DataFrame, checks_per_minute: float = CHECKS_PER_MINUTE
) -> DataFrame:
    """Compute each active booking's share of the request budget, check interval and next due time."""
    rates_df = materialize(estimate_change_rates(poll, entries))
    budget_share = (
        sqrt("changes_per_hour")
        / rates_df.selectExpr("sum(sqrt(changes_per_hour))").scalar()
    )
    return rates_df.withColumn(
        "checks_per_minute", checks_per_minute * budget_share
    ).select(
        "inmate_id",
        "hearing_date",
        *named_exprs(changes_per_day="24 * changes_per_hour"),
        "checks_per_minute",
        *named_exprs(
            interval_seconds="60 / checks_per_minute",
            due_at=f"timestamp_micros(unix_micros(last_checked) + {SECOND} * ceil(60 / checks_per_minute))",
        ),
    )
