"""Named queries that plan requests from the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.history.entries import read_history_entries
from custody_ledger.loading.creation import create_store
from custody_ledger.plans import adaptive, backfill, discovery, sweep
from custody_ledger.schemas import BOND, INMATE, POLL, RESPONSES, SCAN_CURSOR
from custody_ledger.sources.tables import create_scratch_store, open_tables, read_tables


def poll_bond_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inputs that determine a booking's priority.

    One row per booking with both checks and bond rows: the count of each, the first check time, whether it
    was always present and whether its status was always no bond.
    """
    return sweep.poll_bond_summary(*read_tables(spark, data_dir, POLL, BOND))


def priority_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the priority rule at each local midnight, using only the data available at that time.

    One row per midnight and booking that was active, first checked less than 24 hours earlier and only
    ever recorded as no bond.
    """
    return sweep.get_priority_snapshots(*read_tables(spark, data_dir, POLL, BOND))


def priority_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alternative lengths for the 24-hour priority period.

    One row per length up to a week, in six-hour steps: the first bonds set within and after the period,
    and its cost in booking-hours of priority polling.
    """
    return sweep.priority_period_tradeoff(*read_tables(spark, data_dir, POLL, BOND))


def sweep_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Assign each active booking to a polling tier.

    One row per active booking, whose ``tier`` is priority or routine at ``as_of``, which defaults to the
    latest check time.
    """
    return sweep.assign_sweep_tiers(*read_tables(spark, data_dir, POLL, BOND), as_of)


def recheck_worklist(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the order in which the fetcher should re-check the active bookings.

    One row per slot. Each routine booking appears once, in id order, and the priority bookings fill every
    second slot round-robin.
    """
    store = create_scratch_store(spark, "worklist")
    sweep.write_worklist(store, *read_tables(spark, data_dir, POLL, BOND), as_of)
    return store.read(sweep.WORKLIST)


def gap_bounded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a scan from the stored cursor would reach each captured serial.

    One row per day and serial found, whose ``state`` is behind, reached, past_gap or past_failure. A scan
    stops after twenty consecutive misses or one failure.
    """
    return discovery.gap_bounded_scan(
        *read_tables(spark, data_dir, RESPONSES, SCAN_CURSOR)
    )


def discovery_scan(
    spark: SparkSession, data_dir: str, miss_limit: int = discovery.MISS_LIMIT
) -> DataFrame:
    """Advance a copy of the scan cursors by one pass over the intake responses.

    One row per day: the old and new position, the reached and stranded hits, and the next id to request.
    """
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(spark, "scan")
    create_store(store, tables, [SCAN_CURSOR])
    discovery.run_discovery_scan(store, tables.read(RESPONSES), miss_limit)
    return store.read(discovery.LAST_SCAN)


def backfill_probe_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URLs of bookings that may exist but were never registered.

    One row per serial missing below a day's maximum (``hole``) or among the twenty above it (``tail``),
    with the length of its run of missing serials.
    """
    store = create_scratch_store(spark, "probe-list")
    backfill.write_probe_list(store, *read_tables(spark, data_dir, INMATE))
    return store.read(backfill.PROBE_LIST)


def miss_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alternatives to the limit of twenty misses that ends a scan.

    One row per limit from 1 to 50: the registered serials reached and stranded, the wasted requests and
    the days whose scan stopped early.
    """
    return backfill.miss_limit_tradeoff(*read_tables(spark, data_dir, INMATE))


def adaptive_recheck_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 120 checks per minute among the active bookings to minimize change detection latency.

    One row per active booking: its expected changes per day, estimated from age, hearing date and housing,
    its share of the budget and its next due time.
    """
    tables = open_tables(spark, data_dir)
    return adaptive.adaptive_recheck_schedule(
        tables.read(POLL), read_history_entries(tables)
    )
