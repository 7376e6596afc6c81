"""Audit, repair and compact the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline, compute_new_entries
from custody_ledger.history.entries import (
    BOND,
    COURT,
    ENTRY_COLUMNS,
    split_entries,
    read_history_entries,
    table_name,
)
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.operators.timeline import Timeline
from custody_ledger.schemas import IDENTITY_COLUMNS, POLL, Table
from custody_ledger.sources.scratch import materialize, staged
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

COMPACTION_LOG = Table(
    "compaction_log", {"history": "string", "poll_id": "bigint", "stands_for": "bigint"}
)


def flag_late_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated records of bookings with late-arriving data, with an ``is_late`` flag.

    A record is late if an earlier batch contained a higher ``poll_id`` for the same booking, whether or
    not that record changed anything.
    """
    batch_ranges = records.groupBy("inmate_id", "batch_no").agg(
        *named_exprs(lowest="min(poll_id)", highest="max(poll_id)")
    )
    # These windows run over one row per booking and batch, not over individual records.
    prior_batches_window = "PARTITION BY inmate_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    watermarks = batch_ranges.selectExpr(
        "*", f"max(highest) OVER ({prior_batches_window}) AS reached"
    )
    watermarks = watermarks.selectExpr(
        "*", "max(lowest < reached) OVER (PARTITION BY inmate_id) AS touched"
    ).filter("touched")
    join_keys = ["inmate_id", "batch_no"]
    affected_records = salted_join(
        records.distinct(),
        watermarks.select(*join_keys, "reached"),
        join_keys,
        hot=find_hot_keys(records, join_keys),
    )
    return affected_records.selectExpr(
        *records.columns, "(poll_id < reached) IS TRUE AS is_late"
    )


def late_record_repair(records: DataFrame) -> DataFrame:
    """Return the inserts and deletes needed to correct histories built without the late-arriving records."""
    affected_records = materialize(
        flag_late_records(records.drop("origin", "checked", *IDENTITY_COLUMNS))
    )
    timeline = booking_timeline(affected_records)
    full_entries = compute_new_entries(affected_records, timeline=timeline).withColumn(
        "action", lit("insert")
    )
    on_time_entries = compute_new_entries(
        affected_records.filter("NOT is_late"), timeline=timeline
    ).withColumn("action", lit("delete"))
    combined = full_entries.union(on_time_entries)
    entry_counts = combined.groupBy("history", "poll_id", "inmate_id").agg(
        *named_exprs(loads="count(*)", action="min(action)")
    )
    repairs = entry_counts.filter("loads = 1").join(
        affected_records.select("poll_id", "is_late"), "poll_id"
    )
    return repairs.select("history", "poll_id", "inmate_id", "action", "is_late")


def compact_entries(entries: DataFrame) -> DataFrame:
    """Drop duplicate and unchanged entries. ``stands_for`` counts the input entries that each row represents."""
    entry_counts = entries.groupBy(*ENTRY_COLUMNS).count()
    timeline = Timeline(entries, ["history", "inmate_id"], ["poll_id"])
    runs = timeline.runs(entry_counts, "struct(value, amount, date)")
    # Court dates are deduplicated across the whole history; other values keep one row per consecutive run.
    run_key = expr(f"CASE WHEN history <> '{COURT.label}' THEN run END")
    compacted = runs.groupBy(
        "history", "inmate_id", "value", "amount", "date", run_key
    ).agg(
        *named_exprs(
            poll_id="min(poll_id)",
            description="min_by(description, poll_id)",
            stands_for="sum(count)",
        )
    )
    return compacted.select(*ENTRY_COLUMNS, "stands_for")


def compact_histories(source: TableSource, target: Store) -> None:
    """Compact the histories in ``source`` into ``target``, logging how many input rows each row represents."""
    with staged(compact_entries(read_history_entries(source))) as compacted:
        target.commit(replace={**split_entries(compacted), COMPACTION_LOG: compacted})


def store_integrity_audit(
    inmate: DataFrame, poll: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per stored row and violated rule. The result is empty for a consistent store.

    ``unregistered``: the id is missing from ``inmate``. ``repeated``: the ``poll_id`` is duplicated within
    a history. ``no_check``, ``absent_check``, ``other_id``: the referenced check is missing from the log,
    found no page, or polled a different id. ``bond_shape``: amount and status are both set or both null.
    """
    invalid_bond_sql = (
        f"history = '{BOND.label}' AND (amount IS NULL) = (value IS NULL)"
    )
    entry_flags = entries.groupBy(table_name(), "poll_id", "inmate_id").agg(
        *named_exprs(repeated="count(*) > 1", bond_shape=f"max({invalid_bond_sql})")
    )
    with_poll_flags = entry_flags.join(
        poll.selectExpr("poll_id", "inmate_id AS checked_id", "status"),
        "poll_id",
        "left",
    ).select(
        *entry_flags.columns,
        *named_exprs(
            no_check="status IS NULL",
            absent_check="status <> 200",
            other_id="checked_id <> inmate_id",
        ),
    )
    checks = poll.selectExpr(f"'{POLL.name}' AS table_name", "poll_id", "inmate_id")
    hot_keys = find_hot_keys(
        entries.select("inmate_id").union(poll.select("inmate_id")), ["inmate_id"]
    )
    registered = inmate.selectExpr("inmate_id", "true AS registered")
    audited = salted_join(
        with_poll_flags.unionByName(checks, allowMissingColumns=True),
        registered,
        ["inmate_id"],
        "left",
        hot_keys,
    )
    finding_cols = [
        "unregistered",
        "repeated",
        "no_check",
        "absent_check",
        "other_id",
        "bond_shape",
    ]
    flags = audited.withColumn("unregistered", isnull("registered")).unpivot(
        ["table_name", "poll_id", "inmate_id"], finding_cols, "finding", "applies"
    )
    return flags.filter("applies").select(
        "table_name", "poll_id", "finding", "inmate_id"
    )


def identity_drift(records: DataFrame, inmate: DataFrame) -> DataFrame:
    """Return the identity fields where a booking's latest record differs from the originally stored value."""
    string_casts = [f"string({name}) AS {name}" for name in IDENTITY_COLUMNS]
    poll_range_aggs = named_exprs(
        first_poll_id="min(first_poll_id)", last_poll_id="max(last_poll_id)"
    )
    identities = records.groupBy("inmate_id", *IDENTITY_COLUMNS).agg(
        *named_exprs(first_poll_id="min(poll_id)", last_poll_id="max(poll_id)")
    )
    id_cols = ["inmate_id", "first_poll_id", "last_poll_id"]
    observed_values = identities.selectExpr(*id_cols, *string_casts).unpivot(
        id_cols, list(IDENTITY_COLUMNS), "field", "latest_value"
    )
    value_ranges = observed_values.groupBy("inmate_id", "field", "latest_value").agg(
        *poll_range_aggs
    )
    latest_values = value_ranges.groupBy("inmate_id", "field").agg(
        *named_exprs(row="max_by(struct(latest_value, first_poll_id), last_poll_id)")
    )
    stored_values = inmate.selectExpr("inmate_id", *string_casts).unpivot(
        "inmate_id", list(IDENTITY_COLUMNS), "field", "stored_value"
    )
    compared = stored_values.join(latest_values, ["inmate_id", "field"]).select(
        "inmate_id", "field", "stored_value", "row.*"
    )
    return compared.filter(
        "latest_value IS NOT NULL AND latest_value IS DISTINCT FROM stored_value"
    )
