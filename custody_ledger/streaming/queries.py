"""Named queries that replay a data directory's tables through a streaming job and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.loading.creation import create_store
from custody_ledger.loading.receipts import summarize_bookings
from custody_ledger.schemas import (
    BOND,
    BOOKING_RECORDS,
    INMATE,
    POLL,
    RESPONSES,
    SCAN_CURSOR,
)
from custody_ledger.sources.tables import create_scratch_store, open_tables, read_tables
from custody_ledger.streaming import health, loads, monitors
from custody_ledger.streaming.replay import (
    IN_ORDER_BATCH_EXPR,
    SHUFFLED_BATCH_EXPR,
    replay,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty store from a stream of responses, one micro-batch per delivery.

    The final state matches a full rebuild. Returns one row per ID in the store: its registration time,
    check and absence counts, row count per history table and last change.
    """
    store = create_scratch_store(spark, "store")
    replay(
        loads.ingest_stream,
        *read_tables(spark, data_dir, RESPONSES),
        delivery=IN_ORDER_BATCH_EXPR,
        store=store,
    )
    return summarize_bookings(store)


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only change feed from a stream of typed records.

    Returns one row per history entry emitted. Late-arriving records are routed to a separate table,
    so no entry is ever retracted.
    """
    store = create_scratch_store(spark, "change-feed")
    replay(
        loads.change_stream,
        *read_tables(spark, data_dir, BOOKING_RECORDS),
        delivery=IN_ORDER_BATCH_EXPR,
        store=store,
    )
    return store.read(loads.CHANGE_FEED)


def stream_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the scan cursors with each delivery in a stream of responses.

    Returns one row per scan pass and requested day: its start and end positions, the hits reached and the
    hits behind the start position.
    """
    source = open_tables(spark, data_dir)
    store = create_scratch_store(spark, "scan")
    create_store(store, source, [SCAN_CURSOR])
    replay(
        loads.cursor_stream,
        source.read(RESPONSES).drop("html"),
        delivery=IN_ORDER_BATCH_EXPR,
        store=store,
    )
    return store.read(loads.SCAN_PASSES)


def stream_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an announcement when an unregistered booking first appears in a stream of records.

    Returns one row per booking, from its earliest intake record in that delivery, enriched with the stored
    bookings that match exactly on name and date of birth.
    """
    records, inmate = read_tables(spark, data_dir, BOOKING_RECORDS, INMATE)
    store = create_scratch_store(spark, "announcements")
    replay(
        partial(loads.new_booking_stream, inmate=inmate),
        records,
        delivery=IN_ORDER_BATCH_EXPR,
        store=store,
    )
    return store.read(loads.ANNOUNCEMENTS)


def stream_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active bookings from a stream of checks that may arrive out of order.

    Returns one row per booking, including inactive ones: its active flag, check count, latest check and
    first absence.
    """
    store = create_scratch_store(spark, "active-set")
    replay(
        monitors.active_stream,
        *read_tables(spark, data_dir, POLL),
        delivery=SHUFFLED_BATCH_EXPR,
        store=store,
    )
    return store.read(monitors.ACTIVE_SET)


def stream_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the priority set from separate streams of checks and bond rows.

    Returns one row per checked booking ever held without bond, with the end of its one-day priority period
    and its ``state``: gone, bond_set, expired or priority.
    """
    store = create_scratch_store(spark, "priority-set")
    replay(
        monitors.priority_stream,
        *read_tables(spark, data_dir, POLL, BOND),
        delivery=SHUFFLED_BATCH_EXPR,
        store=store,
    )
    return store.read(monitors.PRIORITY_SET)


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request metrics per origin from a stream of responses.

    Returns one row per origin and one-hour window, sliding every 15 minutes: total, present, absent and
    failed request counts. Late responses are counted in their event-time windows.
    """
    (responses,), store = read_tables(spark, data_dir, RESPONSES), create_scratch_store(
        spark, "capture-health"
    )
    replay(
        health.capture_health_stream,
        responses.drop("html"),
        delivery=IN_ORDER_BATCH_EXPR,
        store=store,
    )
    return store.read(health.CAPTURE_HEALTH)
