"""Named queries over the typed records and history tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.history import changes, export, presence, state, upkeep
from custody_ledger.history.entries import (
    BOND,
    CHARGES,
    HOUSING,
    STATE_HISTORIES,
    read_history_entries,
    table_name,
)
from custody_ledger.schemas import BOOKING_RECORDS, INMATE, POLL
from custody_ledger.sources.tables import create_scratch_store, open_tables, read_tables


def charge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each booking's lead statute.

    One row for the initial statute and for each change, with the previous value. Records without a
    statute are skipped, and description-only updates do not count as changes.
    """
    return changes.charge_changes(*read_tables(spark, data_dir, BOOKING_RECORDS))


def bond_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each booking's bond.

    One row for the initial bond and for each change in amount or to or from no bond, with the previous
    value. Zero bail is treated as missing and skipped.
    """
    return changes.bond_changes(*read_tables(spark, data_dir, BOOKING_RECORDS))


def housing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each booking's housing location.

    One row per run of consecutive records in the same location, with the previous location, the
    observation count and the last observation. Blank locations are skipped.
    """
    return changes.housing_changes(*read_tables(spark, data_dir, BOOKING_RECORDS))


def visitation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each booking's visiting hours.

    One row for the initial text and for each change, with the previous value. The site's placeholder is
    skipped, but an empty string counts as a value.
    """
    return changes.visitation_changes(*read_tables(spark, data_dir, BOOKING_RECORDS))


def court_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct court dates observed for each booking.

    One row per booking, date and courthouse, even if it disappeared and reappeared, with its first and
    last check and its observation count.
    """
    return changes.court_dates(*read_tables(spark, data_dir, BOOKING_RECORDS))


def recordable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily field completeness to detect fields that the site has stopped populating.

    One row per local day and history, with counts of all records, records with a usable value for the
    attribute, and bookings with no such record.
    """
    return changes.recordable_coverage(*read_tables(spark, data_dir, BOOKING_RECORDS))


def active_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookings in custody according to the poll log.

    One row per booking that no check has found absent, with its check count and first and last check
    times. Bookings that are simply no longer polled are still included.
    """
    return presence.active_bookings(*read_tables(spark, data_dir, POLL))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of every booking, active or not.

    One row per booking in any history, with the values at its highest ``poll_id`` in each. Nulls in that
    row are never filled from older rows.
    """
    return state.latest_state(read_history_entries(open_tables(spark, data_dir)))


def history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add SCD Type 2 validity intervals to the bond, charge, housing and visitation rows for temporal joins.

    One row per distinct history row, versioned per booking and valid from its own check until the next
    row's check. The current version is open-ended.
    """
    tables = open_tables(spark, data_dir)
    return state.history_intervals(
        tables.read(POLL), read_history_entries(tables, STATE_HISTORIES)
    )


def change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time window in which each recorded change occurred.

    One row per history entry derived from the typed records, with the last check showing a different value,
    the check that observed the new one and the seconds between them. Initial values have no lower bound.
    """
    return changes.change_windows(*read_tables(spark, data_dir, BOOKING_RECORDS))


def roster_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | timedelta = timedelta(days=30)
) -> DataFrame:
    """Return a point-in-time custody roster, by default as of 30 days before the latest check.

    One row per booking active at that time, with its name, housing, statute and bond. Later checks and
    their history entries are ignored.
    """
    tables = open_tables(spark, data_dir)
    entries = read_history_entries(tables, (BOND, CHARGES, HOUSING))
    return state.roster_as_of(tables.read(POLL), tables.read(INMATE), entries, as_of)


def state_at_each_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the change-only histories into a full snapshot for every check that found the page.

    Each row has the booking's latest bond, statute, hearing, housing and visiting text at or before its
    ``poll_id``.
    """
    tables = open_tables(spark, data_dir)
    return state.state_at_each_check(tables.read(POLL), read_history_entries(tables))


def late_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrections needed for histories built without late-arriving records.

    One row per history entry to insert or delete. A record is late if an earlier batch contained a later
    check of the same booking; it can also cause an on-time record's entry to be inserted or deleted.
    """
    return upkeep.late_record_repair(*read_tables(spark, data_dir, BOOKING_RECORDS))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate integrity constraints.

    One row per table, check and finding: unregistered, repeated, no_check, absent_check, other_id or
    bond_shape. The result is empty for a consistent store.
    """
    tables = open_tables(spark, data_dir)
    return upkeep.store_integrity_audit(
        tables.read(INMATE), tables.read(POLL), read_history_entries(tables)
    )


def compact_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the histories that contains only actual changes.

    One row per retained row, with the number of input rows it represents in ``stands_for``. Exact
    duplicates and unchanged values recorded under a new check are dropped.
    """
    store = create_scratch_store(spark, "compacted-histories")
    upkeep.compact_histories(open_tables(spark, data_dir), store)
    compacted = read_history_entries(store).join(
        store.read(upkeep.COMPACTION_LOG), ["history", "poll_id"]
    )
    return compacted.select(table_name(), "poll_id", "inmate_id", "stands_for")


def identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corrections to identity fields that were not stored because the first write wins.

    One row per booking and field where the latest record differs from the stored value, with both values
    as strings and the check that first observed the new one.
    """
    return upkeep.identity_drift(*read_tables(spark, data_dir, BOOKING_RECORDS, INMATE))


def booking_timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bookings as JSON documents for use outside Spark.

    Each document contains a registered booking's identity and, in order, its arrival, history rows and
    departure. The result has one summary row per document, read back from the export.
    """
    tables = open_tables(spark, data_dir)
    target = create_scratch_store(spark, "timelines")
    export.export_timelines(
        target, tables.read(INMATE), tables.read(POLL), read_history_entries(tables)
    )
    return export.summarize_timelines(target)
