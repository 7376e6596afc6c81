"""Streaming jobs that keep their state in the store's tables.

Each micro-batch runs the batch operators against the stored data. A per-key stateful operator would send
all rows of a hot key to one task. This approach partitions them like any other rows, never expires state,
and lets the state be queried as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout
from custody_ledger.capture.responses import INTAKE
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.entries import ENTRY_COLUMNS
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.loading.ingest import load_responses
from custody_ledger.loading.records import get_incremental_entries
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.plans.discovery import MISS_LIMIT, scan_days
from custody_ledger.schemas import BOOKING_RECORDS, RESPONSES, SCAN_CURSOR, Table
from custody_ledger.sources.scratch import materialize, staged
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import read_stream
from custody_ledger.streaming.sink import create_store_writer, for_each_delivery

CHANGE_FEED = Table("change_feed", ENTRY_COLUMNS, by_booking=True)
FEED_POSITIONS = Table(
    "feed_positions",
    {"inmate_id": "string", "reached": "bigint"},
    key=("inmate_id",),
    by_booking=True,
)
LATE_RECORDS = Table("late_records", BOOKING_RECORDS.columns)

SCAN_PASSES = Table(
    "scan_passes",
    {
        "batch_no": "int",
        "day": "date",
        "from_seq": "int",
        "to_seq": "int",
        "reached": "bigint",
        "behind": "bigint",
    },
)

ANNOUNCEMENTS = Table(
    "announcements",
    {
        "inmate_id": "string",
        "poll_id": "bigint",
        "batch_no": "int",
        "name": "string",
        "statute": "string",
        "earlier_bookings": "bigint",
        "last_booked": "date",
    },
    by_booking=True,
)


def ingest_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataStreamWriter:
    """Incrementally load responses into all seven tables, merging late arrivals in ``poll_id`` order."""

    def process_batch(store: Store, responses: DataFrame, marks: dict) -> None:
        load_responses(store, responses, layout, marks)

    return create_store_writer(
        read_stream(spark, source, RESPONSES), store_root, checkpoint, process_batch
    )


def change_stream(
    spark: SparkSession, source: str, store_root: str, checkpoint: str
) -> DataStreamWriter:
    """Append every change detected in incoming records to the change feed.

    The feed is append-only. A record older than one already processed for its booking would require
    a retraction, so it is routed to ``LATE_RECORDS`` instead.
    """

    def process_delivery(store: Store, records: DataFrame, marks: dict) -> None:
        hot_keys = find_hot_keys(records, ["inmate_id"])
        pruned_store = store.about(records)
        with_positions = salted_join(
            records.distinct(),
            pruned_store.read(FEED_POSITIONS),
            ["inmate_id"],
            "left",
            hot_keys,
        )
        with staged(with_positions) as with_positions:
            new_records = with_positions.filter("(poll_id > reached) IS NOT FALSE")
            store.commit(
                append={
                    CHANGE_FEED: get_incremental_entries(
                        new_records, pruned_store.read(CHANGE_FEED)
                    ),
                    LATE_RECORDS: with_positions.filter("poll_id < reached"),
                },
                upsert={
                    FEED_POSITIONS: new_records.groupBy("inmate_id").agg(
                        *named_exprs(reached="max(poll_id)")
                    )
                },
                marks=marks,
            )

    return create_store_writer(
        read_stream(spark, source, BOOKING_RECORDS),
        store_root,
        checkpoint,
        for_each_delivery(process_delivery),
    )


def cursor_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    miss_limit: int = MISS_LIMIT,
) -> DataStreamWriter:
    """Advance each day's scan cursor. Each delivery is one scan pass, even if several share a micro-batch."""

    def process_delivery(store: Store, responses: DataFrame, marks: dict) -> None:
        daily_scans = scan_days(responses, store.read(SCAN_CURSOR), miss_limit)
        passes = daily_scans.withColumn(
            "batch_no", responses.agg(F.max("batch_no")).scalar()
        )
        with staged(
            passes.withColumnsRenamed({"old_seq": "from_seq", "new_seq": "to_seq"})
        ) as passes:
            cursors = passes.selectExpr("day", "to_seq AS seq")
            store.commit(
                append={SCAN_PASSES: passes}, upsert={SCAN_CURSOR: cursors}, marks=marks
            )

    return create_store_writer(
        read_stream(spark, source, RESPONSES).drop("html"),
        store_root,
        checkpoint,
        for_each_delivery(process_delivery),
    )


def new_booking_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    *,
    inmate: DataFrame,
) -> DataStreamWriter:
    """Emit one announcement per booking missing from ``inmate``, enriched with the person's prior bookings."""
    person_keys = ["name", "date_of_birth"]

    def process_delivery(store: Store, intakes: DataFrame, marks: dict) -> None:
        # Materialize the batch side so Spark knows its size and, if it is small, filters `inmate` without a shuffle.
        first_intakes = materialize(
            get_earliest_rows(intakes).join(
                store.about(intakes).read(ANNOUNCEMENTS), "inmate_id", "anti"
            )
        )
        new_bookings = materialize(
            first_intakes.join(
                inmate.join(first_intakes, "inmate_id", "semi"), "inmate_id", "anti"
            )
        )
        matches_by_person = inmate.join(new_bookings, person_keys, "semi").groupBy(
            *person_keys
        )
        prior_bookings = matches_by_person.agg(
            *named_exprs(earlier_bookings="count(*)", last_booked="max(booked_date)")
        )
        announcements = salted_join(new_bookings, prior_bookings, person_keys, "left")
        store.commit(
            append={ANNOUNCEMENTS: announcements.fillna({"earlier_bookings": 0})},
            marks=marks,
        )

    intakes = read_stream(spark, source, BOOKING_RECORDS).filter(f"origin = '{INTAKE}'")
    intakes = intakes.select(
        "inmate_id", "poll_id", "batch_no", "statute", *person_keys
    )
    return create_store_writer(
        intakes, store_root, checkpoint, for_each_delivery(process_delivery)
    )
