"""Loading of typed records: registering bookings and appending to the history tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from custody_ledger.capture.responses import INTAKE
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline, compute_new_entries
from custody_ledger.history.entries import (
    ENTRY_COLUMNS,
    split_entries,
    read_history_entries,
)
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.operators.skew import salted_join
from custody_ledger.schemas import (
    BOOKING_RECORDS,
    HISTORY_TABLES,
    IDENTITY_COLUMNS,
    INMATE,
    Table,
)
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

# Maps each ``inmate`` row to the check that created it. Rows seeded at store creation have no entry.
REGISTRATIONS = Table(
    "registrations",
    {"inmate_id": "string", "poll_id": "bigint"},
    key=("inmate_id",),
    by_booking=True,
)


@contextmanager
def registrations(store: Store, records: DataFrame) -> Iterator[dict[Table, DataFrame]]:
    """Stage the upserts that register each booking from its intake record with the lowest ``poll_id``.

    Newer values never overwrite a booking. It is replaced only by a late-arriving intake record with a lower
    ``poll_id`` than the one that registered it. If there are no intake records, the existing ``inmate`` table
    is not read.
    """
    if store.has(INMATE) and records.filter(f"origin = '{INTAKE}'").isEmpty():
        yield {}
        return
    existing_ids = store.read(INMATE).selectExpr("inmate_id", "true AS known")
    registered = store.read(REGISTRATIONS).withColumnRenamed("poll_id", "registered_by")
    candidates = (
        get_first_intakes(records)
        .join(existing_ids, "inmate_id", "left")
        .join(registered, "inmate_id", "left")
    )
    with staged(
        candidates.filter("known IS NULL OR poll_id < registered_by")
    ) as upserts:
        yield dict.fromkeys((INMATE, REGISTRATIONS), upserts)


def get_first_intakes(records: DataFrame) -> DataFrame:
    """Return each booking's intake record with the lowest ``poll_id``, with the ``inmate`` columns."""
    intakes = records.filter(f"origin = '{INTAKE}'")
    return get_earliest_rows(
        intakes.selectExpr(
            "inmate_id", "poll_id", *IDENTITY_COLUMNS, "checked AS _created_at"
        )
    )


def register_bookings(store: Store, records: DataFrame) -> None:
    """Insert the bookings missing from ``inmate``. Replaying the same records is a no-op."""
    with registrations(store.about(records), records) as upserts:
        store.commit(upsert=upserts)


def get_incremental_entries(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Run ``compute_new_entries`` against only the stored entries of the bookings in ``records``."""
    timeline = booking_timeline(records, stored)
    affected_entries = salted_join(
        stored,
        records.select("inmate_id").distinct(),
        ["inmate_id"],
        "semi",
        timeline.hot,
    )
    return compute_new_entries(records, affected_entries, timeline)


def append_histories(store: Store, records: DataFrame) -> None:
    """Append the changes in ``records`` to the five histories. Replaying the same records is a no-op."""
    if store.has(BOOKING_RECORDS):
        raise ValueError(
            f"{store.root} is loaded from responses, and a late page would withdraw these entries"
        )
    has_history = any(store.has(table) for table in HISTORY_TABLES)
    new_entries = (
        get_incremental_entries(records, read_history_entries(store.about(records)))
        if has_history
        else compute_new_entries(records)
    )
    with staged(new_entries) as entries:
        store.commit(append=split_entries(entries))


@contextmanager
def corrected_entries(
    records: DataFrame, loaded: DataFrame, stored: DataFrame
) -> Iterator[DataFrame]:
    """Stage the history entries to insert and to retract (``withdrawn``) in order to merge in ``records``.

    A late-arriving record can turn a previously discarded record into a change, or a stored change into a
    duplicate. Each booking is therefore rewound to its lowest new ``poll_id``, and the ``loaded`` records
    after that point are replayed together with the new ones. Bookings without late records need no replay.
    The stored histories, which mostly belong to other bookings, are scanned once.
    """
    timeline = booking_timeline(records, loaded, stored)
    rewind_points = records.groupBy("inmate_id").agg(
        *named_exprs(rewind_to="min(poll_id)")
    )
    later_records = salted_join(
        loaded, rewind_points, ["inmate_id"], hot=timeline.hot
    ).filter("poll_id > rewind_to")
    replay_records = records.unionByName(later_records.drop("rewind_to"))
    with staged(
        salted_join(stored, rewind_points, ["inmate_id"], hot=timeline.hot)
    ) as affected_entries:
        recomputed = compute_new_entries(
            replay_records, affected_entries.filter("poll_id < rewind_to"), timeline
        )
        existing = affected_entries.filter("poll_id > rewind_to")
        combined = recomputed.selectExpr(*ENTRY_COLUMNS, "1 AS balance").union(
            existing.selectExpr(*ENTRY_COLUMNS, "-1")
        )
        differences = (
            combined.groupBy(*ENTRY_COLUMNS)
            .agg(*named_exprs(balance="sum(balance)"))
            .filter("balance <> 0")
        )
        with staged(
            differences.selectExpr(*ENTRY_COLUMNS, "balance < 0 AS withdrawn")
        ) as entries:
            yield entries
