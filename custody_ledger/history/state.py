"""Reconstruct booking state from the change-only histories: latest, point-in-time or at every check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from custody_ledger.functions.clock import elapsed_micros
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.entries import HISTORIES, History, table_name
from custody_ledger.history.presence import (
    active_bookings,
    instant,
    latest_check_time,
    with_check_time,
)
from custody_ledger.operators.timeline import (
    Timeline,
    next_non_null,
    forward_fill,
    position,
)

# Maps each booking state column to its source field in the per-history structs.
STATE_COLUMNS = {
    "bond_amount": "bond.amount",
    "bond_status": "bond.value",
    "statute": "charges.value",
    "description": "charges.description",
    "hearing_date": "court.date",
    "hearing_location": "court.value",
    "housing": "housing.value",
    "visiting": "visitation.value",
}


def get_earliest_rows(history: DataFrame) -> DataFrame:
    """Return the row with the lowest ``poll_id`` for each booking."""
    return _pick_row_per_booking(history, "min_by")


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the row with the highest ``poll_id`` for each booking."""
    return _pick_row_per_booking(history, "max_by")


def _pick_row_per_booking(history: DataFrame, agg_func: str) -> DataFrame:
    non_key_cols = ", ".join(name for name in history.columns if name != "inmate_id")
    selected_rows = history.groupBy("inmate_id").agg(
        *named_exprs(row=f"{agg_func}(struct({non_key_cols}), poll_id)")
    )
    return selected_rows.select("inmate_id", "row.*")


def _values_struct_sql(history: History) -> str:
    """Build SQL that wraps an entry's values in a struct, so that a null field still overrides an older value."""
    return f"CASE history WHEN '{history.label}' THEN struct({', '.join(history.from_table)}) END"


def latest_state(entries: DataFrame) -> DataFrame:
    """Return one row per booking with the values of its latest entry in each history."""
    latest_aggs = {
        h.label: f"max_by({_values_struct_sql(h)}, poll_id) FILTER (WHERE history = '{h.label}')"
        for h in HISTORIES
    }
    bookings = entries.groupBy("inmate_id").agg(
        *named_exprs(**latest_aggs, last_poll_id="max(poll_id)")
    )
    return bookings.select("inmate_id", *named_exprs(**STATE_COLUMNS), "last_poll_id")


def state_at_checks(checks: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the values in effect at each check. A change takes effect at the check that observed it.

    This is an as-of join against all histories at once: entries and checks are unioned into one timeline
    per booking, and each history's values are forward-filled.
    """
    new_value_cols = named_exprs(
        **{f"new_{history.label}": _values_struct_sql(history) for history in HISTORIES}
    )
    changes = entries.select(
        "inmate_id", "poll_id", lit(False).alias("is_check"), *new_value_cols
    )
    events = changes.unionByName(
        checks.selectExpr("*", "true AS is_check"), allowMissingColumns=True
    )
    forward_fills = {
        history.label: forward_fill(f"new_{history.label}") for history in HISTORIES
    }
    filled = booking_timeline(events).annotate(
        events, distinct=True, ties=["is_check"], **forward_fills
    )
    return filled.filter("is_check").select(
        *checks.columns, *named_exprs(**STATE_COLUMNS)
    )


def state_at_each_check(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a snapshot of the booking's state for every check that found the page."""
    snapshots = state_at_checks(
        poll.filter("status = 200").select("poll_id", "inmate_id"), entries
    )
    return snapshots.drop("description", "hearing_location")


def history_intervals(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Convert entries to numbered SCD Type 2 versions, each valid from its own check until the next version's."""
    timeline = Timeline(entries, ["history", "inmate_id"], ["poll_id"])
    timestamped = with_check_time(
        entries.drop("description", "date").distinct(), poll, "left"
    )
    versions = timeline.annotate(
        timestamped, version=position(), next=next_non_null("struct(poll_id, checked)")
    )
    return versions.select(
        table_name(),
        "poll_id",
        "inmate_id",
        *named_exprs(version="int(version)"),
        "value",
        "amount",
        *named_exprs(
            next_poll_id="next.poll_id", valid_from="checked", valid_to="next.checked"
        ),
    )


def roster_as_of(
    poll: DataFrame, inmate: DataFrame, entries: DataFrame, as_of: datetime | timedelta
) -> DataFrame:
    """Return the bookings active at a point in time, with the housing, charge and bond known at that time.

    ``as_of`` is either a timestamp or a lookback from the latest check in the poll log.
    """
    if isinstance(as_of, timedelta):
        checks_as_of = poll.filter(
            elapsed_micros("checked", latest_check_time(poll))
            >= as_of // timedelta(microseconds=1)
        )
    else:
        checks_as_of = poll.filter(col("checked") <= instant(as_of))
    state = latest_state(entries.distinct().join(checks_as_of, "poll_id", "semi"))
    roster = (
        active_bookings(checks_as_of)
        .join(inmate, "inmate_id", "left")
        .join(state, "inmate_id", "left")
    )
    return roster.select(
        "inmate_id",
        "name",
        "first_checked",
        "housing",
        "statute",
        "bond_amount",
        "bond_status",
    )
