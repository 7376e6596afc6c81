"""Change data capture: detect the typed records that change a booking's attributes.

Records are processed per booking in ``poll_id`` order, regardless of origin, delivery or timestamp. Each
history first filters out records that fail its ``gate`` condition. After any record that passes, the latest
history value equals that record's, so comparing with the previous record is equivalent to comparing with
the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_ledger.functions.clock import SECOND, local_day, whole_periods
from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.history.entries import (
    BOND,
    CHARGES,
    COURT,
    ENTRY_COLUMNS,
    ENTRY_VALUES,
    HISTORIES,
    HOUSING,
    VISITATION,
    History,
    table_name,
)
from custody_ledger.operators.timeline import Timeline, overall, previous_non_null


def booking_timeline(*dfs: DataFrame) -> Timeline:
    """Build a timeline keyed by booking and ordered by ``poll_id``, sized for the union of ``dfs``."""
    return Timeline(
        union_all(df.select("inmate_id", "poll_id") for df in dfs),
        ["inmate_id"],
        ["poll_id"],
    )


def _is_change(current: str, previous: str) -> str:
    """Return a SQL predicate for a changed observation. A new description for the same statute is not a change."""
    is_unchanged = " AND ".join(
        f"{current}.{name} <=> {previous}.{name}"
        for name in ("value", "amount", "date")
    )
    return f"{current} IS NOT NULL AND NOT ({is_unchanged})"


def _dedup_key() -> Column:
    """Return a grouping key that deduplicates identical court observations and keeps other changes distinct."""
    return F.expr(f"CASE WHEN history <> '{COURT.label}' THEN poll_id END")


def compute_new_entries(
    records_df: DataFrame,
    stored_df: DataFrame | None = None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return the entries that ``records_df`` adds to the five histories, given the existing entries in ``stored_df``.

    Four histories record every change, so A, B, A produces three entries. The court history records only the
    first observation of each appointment. Per history and booking, records at or below the highest stored
    ``poll_id`` are ignored, which makes replays idempotent. All five histories are computed with a single sort.
    """
    labels = [history.label for history in HISTORIES]
    observation_exprs = (
        f"{history.observation} AS {history.label}" for history in HISTORIES
    )
    observations_df = records_df.selectExpr(
        "inmate_id", "poll_id", "false AS stored", *observation_exprs
    )
    measures = {f"{label}_before": previous_non_null(label) for label in labels}
    conditions = {label: _is_change(label, f"{label}_before") for label in labels}
    if stored_df is not None:
        value_exprs = (
            f"CASE history WHEN '{label}' THEN struct({', '.join(ENTRY_VALUES)}) END"
            for label in labels
        )
        observations_df = observations_df.union(
            stored_df.selectExpr("inmate_id", "poll_id", "true", *value_exprs)
        )
        for label in labels:
            measures[f"{label}_end"] = overall(
                "max", f"CASE WHEN stored AND {label} IS NOT NULL THEN poll_id END"
            )
            conditions[label] += f" AND (poll_id > {label}_end) IS NOT FALSE"
        conditions[COURT.label] += f" OR stored AND {COURT.label} IS NOT NULL"

    annotated_df = (timeline or booking_timeline(observations_df)).annotate(
        observations_df, distinct=True, ties=["stored"], **measures
    )
    stack_args = ", ".join(
        f"'{label}', CASE WHEN {conditions[label]} THEN {label} END" for label in labels
    )
    changes_df = annotated_df.selectExpr(
        "inmate_id",
        "poll_id",
        "stored",
        f"stack({len(labels)}, {stack_args}) AS (history, seen)",
    )
    grouped = changes_df.filter("seen IS NOT NULL").groupBy(
        "history", "inmate_id", "seen", _dedup_key()
    )
    new_entries_df = grouped.agg(
        *named_exprs(poll_id="min(poll_id)", stored="max(stored)")
    ).filter("NOT stored")
    return new_entries_df.select("*", "seen.*").select(*ENTRY_COLUMNS)


def _detect_changes(records_df: DataFrame, history: History) -> DataFrame:
    """Return the records that change one attribute, with the new value in ``seen`` and the old one in ``before``."""
    observations_df = records_df.filter(history.gate).selectExpr(
        "poll_id", "inmate_id", "checked", f"{history.observation} AS seen"
    )
    annotated_df = booking_timeline(observations_df).annotate(
        observations_df, distinct=True, before=previous_non_null("seen")
    )
    return annotated_df.filter(_is_change("seen", "before"))


def charge_changes(records_df: DataFrame) -> DataFrame:
    """Return each change to a booking's first statute, along with the previous statute."""
    value_cols = named_exprs(
        statute="seen.value",
        description="seen.description",
        previous_statute="before.value",
    )
    return _detect_changes(records_df, CHARGES).select(
        "poll_id", "inmate_id", "checked", *value_cols
    )


def bond_changes(records_df: DataFrame) -> DataFrame:
    """Return each change to a booking's bond, tracking amounts and the no-bond status as one attribute."""
    value_cols = named_exprs(
        amount="seen.amount",
        status="seen.value",
        previous_amount="before.amount",
        previous_status="before.value",
    )
    return _detect_changes(records_df, BOND).select(
        "poll_id", "inmate_id", "checked", *value_cols
    )


def visitation_changes(records_df: DataFrame) -> DataFrame:
    """Return each change to a booking's visitation text. Empty strings count as values; the placeholder is ignored."""
    value_cols = named_exprs(
        visitation="seen.value", previous_visitation="before.value"
    )
    return _detect_changes(records_df, VISITATION).select(
        "poll_id", "inmate_id", "checked", *value_cols
    )


def housing_changes(records_df: DataFrame) -> DataFrame:
    """Return each housing change, with the observation count and last ``poll_id`` at the new location."""
    locations_df = records_df.filter(HOUSING.gate).selectExpr(
        "poll_id", "inmate_id", "checked", "housing_location AS location"
    )
    runs_df = booking_timeline(locations_df).runs(
        locations_df, "location", distinct=True
    )
    stays_df = runs_df.groupBy("inmate_id", "run", "location").agg(
        *named_exprs(
            first="min(struct(poll_id, checked, before))",
            sightings="count(*)",
            last_poll_id="max(poll_id)",
        )
    )
    return stays_df.selectExpr(
        "first.poll_id",
        "inmate_id",
        "first.checked",
        "location",
        "first.before AS previous_location",
        "sightings",
        "last_poll_id",
    )


def court_dates(records_df: DataFrame) -> DataFrame:
    """Return each distinct court appointment per booking, with its first and last observation."""
    observations_df = records_df.filter(COURT.gate).selectExpr(
        "inmate_id",
        "next_court_date AS date",
        "courthouse_location AS location",
        "poll_id",
        "checked",
    )
    return (
        observations_df.distinct()
        .groupBy("inmate_id", "date", "location")
        .agg(
            *named_exprs(
                poll_id="min(poll_id)",
                checked="min_by(checked, poll_id)",
                last_poll_id="max(poll_id)",
                sightings="count(*)",
            )
        )
    )


def change_windows(records_df: DataFrame) -> DataFrame:
    """Return the interval in which the change occurred for each history entry derived from ``records_df``.

    A history dates a change by the check that detected it, ``seen_at``. The change occurred some time after
    ``unseen_at``, the time of the last earlier record with a value for the attribute. Blank values do not
    narrow the interval, and an initial value has no lower bound.
    """
    labels = [history.label for history in HISTORIES]
    observations_df = records_df.select(
        "inmate_id",
        "poll_id",
        "checked",
        *named_exprs(**{h.label: h.observation for h in HISTORIES}),
    )
    observation_exprs = {
        label: f"CASE WHEN {label} IS NOT NULL THEN struct({label} AS seen, checked) END"
        for label in labels
    }
    measures = {
        f"{label}_before": previous_non_null(expr)
        for label, expr in observation_exprs.items()
    }
    stack_args = ", ".join(f"'{label}', {label}, {label}_before" for label in labels)
    unpivoted_df = (
        booking_timeline(records_df)
        .annotate(observations_df, distinct=True, **measures)
        .selectExpr(
            "inmate_id",
            "poll_id",
            "checked",
            f"stack({len(labels)}, {stack_args}) AS (history, seen, before)",
        )
    )
    grouped = unpivoted_df.filter(_is_change("seen", "before.seen")).groupBy(
        "history", "inmate_id", "seen", _dedup_key()
    )
    first_seen_df = grouped.agg(
        *named_exprs(
            first="min(struct(poll_id, before.checked AS unseen_at, checked AS seen_at))"
        )
    )
    window_seconds = whole_periods("first.unseen_at", "first.seen_at", SECOND).alias(
        "window_seconds"
    )
    return first_seen_df.select(
        table_name(),
        "first.poll_id",
        "inmate_id",
        "first.unseen_at",
        "first.seen_at",
        window_seconds,
    )


def recordable_coverage(records_df: DataFrame) -> DataFrame:
    """Count, per day and history, the records that satisfy ``gate`` and the bookings with no such record."""
    flag_cols = named_exprs(**{history.label: history.gate for history in HISTORIES})
    flags_df = records_df.select(
        "poll_id", "inmate_id", local_day("checked").alias("local_day"), *flag_cols
    ).distinct()
    booking_counts_df = flags_df.groupBy("local_day", "inmate_id").agg(
        *named_exprs(
            records="count(*)",
            **{history.label: f"count_if({history.label})" for history in HISTORIES},
        )
    )
    unpivoted_df = booking_counts_df.unpivot(
        ["local_day", "records"],
        [history.label for history in HISTORIES],
        "history",
        "passed",
    )
    return unpivoted_df.groupBy("local_day", "history").agg(
        *named_exprs(
            records="sum(records)",
            recordable="sum(passed)",
            silent_bookings="count_if(passed = 0)",
        )
    )
