"""Plan the re-check sweep: which active bookings to request, and in what order.

A booking has *priority* for one day after its first check, as long as all of its bond records have a
no-bond status, because that is when a first bond is most likely to be set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    explode,
    expr,
    least,
    when,
)

from custody_ledger.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    local_day,
    local_midnight,
    whole_periods,
)
from custody_ledger.functions.fields import NO_BOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.presence import (
    active_bookings,
    summarize_checks,
    instant,
    latest_check_time,
    with_check_time,
)
from custody_ledger.operators.skew import MAX_BROADCAST_ROWS
from custody_ledger.operators.timeline import Timeline, position
from custody_ledger.schemas import Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

PRIORITY_PERIOD = DAY
IS_NO_BOND = f"status <=> '{NO_BOND}'"

TIERS = Table("tiers", {"inmate_id": "string", "tier": "string"})
WORKLIST = Table("worklist", {"slot": "bigint", **TIERS.columns})


def poll_bond_summary(poll: DataFrame, bond: DataFrame) -> DataFrame:
    """Summarize each booking's checks and bond rows. Both sides are pre-aggregated to avoid join fan-out."""
    bond_summary_df = (
        bond.distinct()
        .groupBy("inmate_id")
        .agg(*named_exprs(bond_rows="count(*)", all_no_bond=f"every({IS_NO_BOND})"))
    )
    return (
        summarize_checks(poll)
        .join(bond_summary_df, "inmate_id")
        .selectExpr(
            "inmate_id",
            "checks",
            "bond_rows",
            "first_checked",
            "left_at IS NULL AS all_present",
            "all_no_bond",
        )
    )


def assign_sweep_tiers(
    poll: DataFrame, bond: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Classify each active booking as ``priority`` or ``routine`` at ``as_of`` (default: the latest check)."""
    cutoff_time = latest_check_time(poll)
    if as_of is not None:
        cutoff_time = instant(as_of)
        bond = bond.distinct().join(
            poll.filter(col("checked") > cutoff_time), "poll_id", "anti"
        )
        poll = poll.filter(col("checked") <= cutoff_time)
    bond_summary_df = bond.groupBy("inmate_id").agg(
        *named_exprs(all_no_bond=f"every({IS_NO_BOND})")
    )
    is_priority = col("all_no_bond") & (
        elapsed_micros("first_checked", cutoff_time) < PRIORITY_PERIOD
    )
    tier = when(is_priority, "priority").otherwise("routine").alias("tier")
    return (
        active_bookings(poll)
        .join(bond_summary_df, "inmate_id", "left")
        .select("inmate_id", tier)
    )


def worklist(tiers_df: DataFrame) -> DataFrame:
    """Assign each routine id one odd slot, and fill the even slots with priority ids round-robin.

    Both tiers are ordered by id. With no priority ids, the routine ids fill every slot. With no
    routine ids, the sweep contains only the first priority id.
    """
    tier_counts = dict(tiers_df.groupBy("tier").count().collect())
    num_priority = tier_counts.get("priority", 0)
    num_routine = tier_counts.get("routine", 0)
    ranked_df = Timeline(tiers_df, ["tier"], ["inmate_id"]).annotate(
        tiers_df, rank=position()
    )
    if not num_priority:
        return ranked_df.selectExpr("rank - 1 AS slot", *TIERS.columns)
    routine_df = ranked_df.filter("tier = 'routine'").selectExpr(
        "2 * rank - 1 AS slot", *TIERS.columns
    )
    priority_df = ranked_df.filter("tier = 'priority'")
    even_slots_df = tiers_df.sparkSession.range(max(num_routine, 1)).selectExpr(
        "2 * id AS slot", f"id % {num_priority} + 1 AS rank"
    )
    # A small set of priority ids would skew a shuffle join but is cheap to broadcast; a large set shuffles evenly.
    priority_slots_df = even_slots_df.join(
        broadcast(priority_df) if num_priority <= MAX_BROADCAST_ROWS else priority_df,
        "rank",
    )
    return routine_df.union(priority_slots_df.select(*WORKLIST.columns))


def write_worklist(
    store: Store, poll: DataFrame, bond: DataFrame, as_of: datetime | None = None
) -> None:
    """Overwrite the stored worklist and the tiers it was built from."""
    with staged(assign_sweep_tiers(poll, bond, as_of)) as tiers_df:
        store.commit(replace={TIERS: tiers_df, WORKLIST: worklist(tiers_df)})


def _get_bond_timestamps(poll: DataFrame, bond: DataFrame) -> DataFrame:
    """Return each booking's check summary and when no bond (``denied_at``) and any other status (``set_at``) were first seen."""
    bond_times_df = (
        with_check_time(bond.distinct(), poll)
        .groupBy("inmate_id")
        .agg(
            *named_exprs(
                denied_at=f"min(checked) FILTER (WHERE {IS_NO_BOND})",
                set_at=f"min(checked) FILTER (WHERE NOT {IS_NO_BOND})",
            )
        )
    )
    return summarize_checks(poll).join(bond_times_df, "inmate_id")


def get_priority_snapshots(poll: DataFrame, bond: DataFrame) -> DataFrame:
    """Return point-in-time snapshots of the priority bookings at each local midnight in the poll log.

    Priority lasts at most a day, so each booking is evaluated only at the few midnights after its first
    check instead of cross joining all bookings with all midnights.
    """
    first_day = local_day("first_checked")
    midnights = explode(
        array(
            *(
                local_midnight(date_add(first_day, day_offset))
                for day_offset in range(3)
            )
        )
    )
    candidates_df = _get_bond_timestamps(poll, bond).withColumn("as_of", midnights)
    is_held_without_bond = expr(
        "as_of >= denied_at AND (as_of < least(set_at, left_at)) IS NOT FALSE"
    )
    in_priority_period = elapsed_micros("first_checked", "as_of").between(
        0, PRIORITY_PERIOD - 1
    )
    in_log_range = col("as_of") <= latest_check_time(poll)
    return candidates_df.filter(
        is_held_without_bond & in_priority_period & in_log_range
    ).select("as_of", "inmate_id", "first_checked")


def priority_period_tradeoff(
    poll: DataFrame, bond: DataFrame, step_hours: int = 6, num_steps: int = 28
) -> DataFrame:
    """Compute the first bonds detected and the polling cost for each candidate priority period length.

    Among bookings first seen without bond, ``bonds_caught`` counts those whose bond was seen set within
    the period and before any absence, and ``bonds_missed`` those where it was seen after the period. The cost
    is ``priority_hours``: their time in the priority tier, up to a bond, an absence or their last check.
    """
    initially_denied_df = _get_bond_timestamps(poll, bond).filter(
        "denied_at IS NOT NULL AND (denied_at < set_at) IS NOT FALSE"
    )
    durations_df = initially_denied_df.select(
        whole_periods(
            "first_checked", least("set_at", "left_at", "last_checked"), MINUTE
        ).alias("minutes"),
        *named_exprs(bonded="set_at <= coalesce(left_at, last_checked)"),
    )
    histogram_df = (
        durations_df.filter("minutes >= 0")
        .groupBy("minutes")
        .agg(*named_exprs(bookings="count(*)", bonds="count_if(bonded)"))
    )
    periods_df = histogram_df.selectExpr(
        "*",
        f"explode(sequence({step_hours}, {step_hours * num_steps}, {step_hours})) AS period_hours",
    )
    return periods_df.groupBy("period_hours").agg(
        *named_exprs(
            bonds_caught="sum(if(minutes < 60 * period_hours, bonds, 0))",
            bonds_missed="sum(if(minutes < 60 * period_hours, 0, bonds))",
            priority_hours="sum(bookings * least(minutes, 60 * period_hours)) / 60",
        )
    )
