"""Streaming aggregations whose updated rows are upserted into a store.

Each uses built-in aggregates with map-side partial aggregation, so a hot key shuffles only one row per
task. Results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.presence import summarize_checks
from custody_ledger.plans.sweep import IS_NO_BOND, PRIORITY_PERIOD
from custody_ledger.schemas import BOND, POLL, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import read_stream
from custody_ledger.streaming.sink import create_store_writer

ACTIVE_SET = Table(
    "active_set",
    {
        "inmate_id": "string",
        "active": "boolean",
        "checks": "bigint",
        "last_checked": "timestamp",
        "left_at": "timestamp",
    },
    key=("inmate_id",),
)
PRIORITY_SET = Table(
    "priority_set",
    {"inmate_id": "string", "expires_at": "timestamp", "state": "string"},
    key=("inmate_id",),
)

_PRIORITY_CLOCK_KEY = "priority_clock"


def active_stream(
    spark: SparkSession, source: str, store_root: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain one row per booking with an ``active`` flag. Inactive rows are retained so departures are visible."""
    bookings = summarize_checks(read_stream(spark, source, POLL)).selectExpr(
        "*", "left_at IS NULL AS active"
    )

    def process_batch(store: Store, updates: DataFrame, marks: dict) -> None:
        store.commit(upsert={ACTIVE_SET: updates}, marks=marks)

    return create_store_writer(
        bookings.select(*ACTIVE_SET.columns),
        store_root,
        checkpoint,
        process_batch,
        "update",
    )


def priority_stream(
    spark: SparkSession,
    poll_source: str,
    bond_source: str,
    store_root: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain the state of each booking ever held without bond: gone, bond_set, expired or priority.

    The two streams are unioned and aggregated rather than joined, so either may run ahead and the state
    is one row per booking. The event-time clock is the latest check timestamp seen. As it advances, it also
    expires stored bookings that are not in the current micro-batch.
    """
    checks = read_stream(spark, poll_source, POLL).selectExpr(
        "inmate_id", "checked", "status <> 200 AS absent"
    )
    bonds = read_stream(spark, bond_source, BOND).selectExpr(
        "inmate_id", f"{IS_NO_BOND} AS no_bond"
    )
    bookings = (
        checks.unionByName(bonds, allowMissingColumns=True)
        .groupBy("inmate_id")
        .agg(
            *named_exprs(
                expires_at=f"timestamp_micros(unix_micros(min(checked)) + {PRIORITY_PERIOD})",
                clock="unix_micros(max(checked))",
                denied="any(no_bond)",
                state="CASE WHEN any(absent) THEN 'gone' WHEN any(NOT no_bond) THEN 'bond_set' ELSE 'priority' END",
            )
        )
    )

    def process_batch(store: Store, updates: DataFrame, marks: dict) -> None:
        with staged(updates) as updates:
            max_event_time = updates.agg(
                greatest(F.max("clock"), lit(store.mark(_PRIORITY_CLOCK_KEY)))
            ).first()[0]
            is_expired = expr("state = 'priority'") & (
                unix_micros("expires_at") <= lit(max_event_time)
            )
            stored_expired = (
                store.read(PRIORITY_SET)
                .filter(is_expired)
                .join(updates, "inmate_id", "anti")
            )
            to_upsert = (
                updates.filter("denied AND expires_at IS NOT NULL")
                .select(*PRIORITY_SET.columns)
                .union(stored_expired)
            )
            states = to_upsert.withColumn(
                "state", when(is_expired, "expired").otherwise(col("state"))
            )
            store.commit(
                upsert={PRIORITY_SET: states},
                marks={**marks, _PRIORITY_CLOCK_KEY: max_event_time},
            )

    return create_store_writer(
        bookings, store_root, checkpoint, process_batch, "update"
    )
