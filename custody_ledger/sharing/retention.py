"""Purge departed bookings that are past the retention period.

A store never deletes files, so a purge writes a new store that has never contained the erased rows. Point the jobs
at the new store, then delete the old one. Only the seven stored tables are copied: typed records and quarantined
pages also contain personal data and are omitted entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from custody_ledger.functions.clock import HOUR, elapsed_micros
from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.history.entries import read_history_entries
from custody_ledger.history.presence import latest_check_time
from custody_ledger.linkage.aliases import id_alias_groups
from custody_ledger.operators.skew import salted_join
from custody_ledger.schemas import POLL, STORE_TABLES
from custody_ledger.sources.scratch import materialize
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

RETENTION_HOURS = 720

_PURGED_KEY = "purged"


def find_expired_bookings(
    source: TableSource, hours: int = RETENTION_HOURS
) -> DataFrame:
    """Return ids that were absent at their latest check and unchecked for at least ``hours``, with their ``outcome``.

    An id is ``deferred`` instead of ``erased`` if it is an alias of an unexpired id, whose history rows
    may reference its checks.
    """
    poll = source.read(POLL)
    last_checks = poll.groupBy("inmate_id").agg(
        *named_exprs(gone="max_by(status, poll_id) <> 200", last_checked="max(checked)")
    )
    is_past_retention = (
        elapsed_micros("last_checked", latest_check_time(poll)) >= hours * HOUR
    )
    expired = materialize(
        last_checks.filter(col("gone") & is_past_retention).select("inmate_id")
    )
    aliases = materialize(
        id_alias_groups(poll, read_history_entries(source)).select(
            "inmate_id", "group_id"
        )
    )
    unexpired_groups = (
        aliases.join(expired, "inmate_id", "anti").select("group_id").distinct()
    )
    retained_aliases = salted_join(aliases, unexpired_groups, ["group_id"], "semi")
    outcome_expr = "if(group_id IS NULL, 'erased', 'deferred') AS outcome"
    return expired.join(retained_aliases, "inmate_id", "left").selectExpr(
        "inmate_id", outcome_expr
    )


def purge_expired(
    source: TableSource, target: Store, hours: int = RETENTION_HOURS
) -> DataFrame:
    """Write the deduplicated rows of non-erased bookings to a new store and return the expired ids with outcomes.

    The purge is idempotent: a rerun detects its own commit and skips the write. Any other existing store is
    rejected as the target, since its old files could contain erased rows.
    """
    purge_marker = [
        source.root,
        source.version if isinstance(source, Store) else None,
        hours,
    ]
    if target.version and target.mark(_PURGED_KEY) != purge_marker:
        raise ValueError(f"{target.root} is not a new store")
    expired = materialize(find_expired_bookings(source, hours))
    if not target.version:
        erased = expired.filter("outcome = 'erased'")
        deduplicated = {table: source.read(table).distinct() for table in STORE_TABLES}
        retained = {
            table: salted_join(df, erased, ["inmate_id"], "anti")
            for table, df in deduplicated.items()
        }
        target.commit(replace=retained, marks={_PURGED_KEY: purge_marker})
    return expired


def summarize_purge(
    source: TableSource, purged_store: Store, expired: DataFrame
) -> DataFrame:
    """Return the purge outcome and the distinct row counts before and after for every id in the source tables."""

    def count_rows_per_id(tables: TableSource, count_col: str) -> DataFrame:
        ids = union_all(
            tables.read(table).distinct().select("inmate_id") for table in STORE_TABLES
        )
        return ids.groupBy("inmate_id").agg(count("*").alias(count_col))

    counts = count_rows_per_id(source, "rows_before").join(
        count_rows_per_id(purged_store, "rows_after"), "inmate_id", "left"
    )
    outcomes = counts.join(expired, "inmate_id", "left").fillna(
        {"outcome": "kept", "rows_after": 0}
    )
    return outcomes.select("inmate_id", "outcome", "rows_before", "rows_after")
