"""Named queries that run the load jobs against a data directory.

Each creates a scratch store in the cluster's shared directory, leaves the data directory unchanged and
returns a report of what it wrote. To load your own store, call the job directly or use the CLI.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.capture.pages import EXTRA_CELL_LAYOUT, ONE_ROW_LAYOUT
from custody_ledger.capture.relearning import (
    parse_responses_with_cells,
    relearn_from_checks,
)
from custody_ledger.history.entries import read_history_entries
from custody_ledger.loading import (
    creation,
    current_state,
    cycle,
    ingest,
    landing,
    receipts,
    records,
)
from custody_ledger.schemas import (
    BOOKING_RECORDS,
    HISTORY_TABLES,
    INMATE,
    RESPONSES,
    STORE_TABLES,
    Table,
)
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import (
    ParquetFolder,
    create_scratch_store,
    open_tables,
    read_validated_parquet,
    read_tables,
)


def _copy_to_new_store(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = STORE_TABLES
) -> tuple[Store, int]:
    """Copy the data directory's tables into a new store and return it with its version before any load."""
    store = create_scratch_store(spark, "store")
    creation.create_store(store, open_tables(spark, data_dir), tables)
    return store, store.version


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven source tables into a new store, validating their keys and dropping exact duplicates.

    Returns one row per table, read back from the store, with its columns, row count, booking count and
    highest ``poll_id``.
    """
    store, _ = _copy_to_new_store(spark, data_dir)
    return receipts.summarize_tables(store)


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw responses to a day-partitioned archive from which the store can be rebuilt.

    Returns one row per check with its outcome and number of copies. Checks with an invalid origin, id or
    body are quarantined, with the reason in ``problem``.
    """
    store = create_scratch_store(spark, "archive")
    landing.land_responses(
        store,
        read_validated_parquet(
            spark, ParquetFolder(spark, data_dir).path(RESPONSES), RESPONSES
        ),
    )
    landed = landing.landed_responses(store)
    return landed.select(
        "poll_id", "inmate_id", "origin", "outcome", "local_day", "problem", "copies"
    )


def intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly discovered bookings to a copy of the store.

    Returns one row per logged check, i.e. per parseable intake page after the store's load horizon, showing
    whether it registered the booking and which histories it appended to.
    """
    store, start_version = _copy_to_new_store(spark, data_dir)
    ingest.load_intake(store, *read_tables(spark, data_dir, RESPONSES))
    return receipts.get_added_intakes(store, start_version)


def recheck_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add re-check results to a copy of the store.

    Returns one row per present or absent result after the store's load horizon, with the histories its page
    appended to and the booking id used for those entries.
    """
    store, start_version = _copy_to_new_store(spark, data_dir)
    ingest.load_rechecks(store, *read_tables(spark, data_dir, RESPONSES))
    return receipts.get_added_checks(store, start_version)


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entire store from the captured responses, e.g. after a parser fix.

    Writes all seven tables and the quarantine. Returns one row per entry in the five
    histories.
    """
    store = create_scratch_store(spark, "store")
    ingest.rebuild_store(store, *read_tables(spark, data_dir, RESPONSES))
    return read_history_entries(store)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries incrementally into a copy of the store, with the same result as a single load.

    Returns one row per row added to any of the seven tables; a booking is listed under the check that
    registered it. Late-arriving pages can supersede rows added by earlier deliveries.
    """
    store, start_version = _copy_to_new_store(spark, data_dir)
    ingest.load_deliveries(store, *read_tables(spark, data_dir, RESPONSES))
    return receipts.get_added_rows(store, start_version)


def recovered_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added to a rebuilt store by pages that only parse with a relearned layout.

    Returns one row per row added to any of the seven tables when the recovered records are merged in; a
    booking is listed under the check that registered it.
    """
    store = create_scratch_store(spark, "store")
    responses = open_tables(spark, data_dir).read(RESPONSES)
    with staged(parse_responses_with_cells(responses)) as checks:
        ingest.rebuild_from_checks(store, checks)
        relearn_from_checks(store, checks)
    start_version = store.version
    ingest.load_recovered(store)
    return receipts.get_added_rows(store, start_version)


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a rebuilt store before and after reprocessing its quarantine with two alternative layouts.

    Returns one row per inserted or deleted row in the seven tables, with its values and whether its source
    page was ``recovered``; a booking is listed under the check that registered it.
    """
    store = create_scratch_store(spark, "store")
    ingest.rebuild_store(store, *read_tables(spark, data_dir, RESPONSES))
    before = Store(spark, store.root)
    ingest.reload_quarantine(store, ONE_ROW_LAYOUT, EXTRA_CELL_LAYOUT)
    return receipts.diff_store_rows(before, store)


def load_and_plan_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load intake and re-check responses into a copy of the store, then plan the next sweep.

    Returns one row per logged booking with its previous state (new, active or gone), current tier (priority,
    routine or gone), number of new checks and first worklist slot.
    """
    store, start_version = _copy_to_new_store(spark, data_dir)
    cycle.load_and_plan(store, *read_tables(spark, data_dir, RESPONSES))
    return cycle.summarize_cycle(store, start_version)


def first_seen_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new bookings from typed records into a copy of the ``inmate`` table.

    Returns one row per booking. Existing rows are unchanged; each new id is inserted from its intake record
    with the lowest ``poll_id`` and flagged ``is_new``.
    """
    store, _ = _copy_to_new_store(spark, data_dir, [INMATE])
    records.register_bookings(store, *read_tables(spark, data_dir, BOOKING_RECORDS))
    bookings = store.read(INMATE).join(
        store.read(records.REGISTRATIONS), "inmate_id", "left"
    )
    return bookings.selectExpr(*INMATE.columns, "poll_id IS NOT NULL AS is_new")


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five histories from typed records in an empty store.

    Returns one row per entry written: each change of bond, statute, housing or visiting text, and the first
    occurrence of each court appointment.
    """
    store = create_scratch_store(spark, "histories")
    records.append_histories(store, *read_tables(spark, data_dir, BOOKING_RECORDS))
    return read_history_entries(store)


def changes_since_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append changes from newer typed records to a copy of the stored histories.

    Returns one row per appended entry. Records are compared with each booking's latest stored value, or with
    all of its court appointments. Records that are not newer are ignored.
    """
    store, start_version = _copy_to_new_store(spark, data_dir, HISTORY_TABLES)
    records.append_histories(store, *read_tables(spark, data_dir, BOOKING_RECORDS))
    return read_history_entries(store.since(start_version))


def current_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a one-row-per-booking table from the histories, then upsert each delivery of records.

    Each attribute takes its value from the observation with the highest ``poll_id``, so blank, duplicate and
    late-arriving records never overwrite a newer value.
    """
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(spark, "current-state")
    current_state.init_current_state(store, tables)
    current_state.merge_deliveries(store, tables.read(BOOKING_RECORDS))
    return store.read(current_state.CURRENT_STATE).select(*current_state.CURRENT_VALUES)
