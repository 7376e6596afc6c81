"""Store initialization, either empty or seeded from existing tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from custody_ledger.schemas import INMATE, POLL, SCAN_CURSOR, STORE_TABLES, Table
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

_WITH_PRIMARY_KEY = (INMATE, POLL, SCAN_CURSOR)


class DuplicateKeyError(ValueError):
    """Raised when distinct rows share a primary key."""


def create_store(
    store: Store,
    source: TableSource | None = None,
    tables: Iterable[Table] = STORE_TABLES,
) -> None:
    """Create each missing table and seed it with the deduplicated rows of ``source``, if given.

    Existing tables are left unchanged, so a rerun is a no-op.
    """
    missing_tables = [table for table in tables if not store.has(table)]
    if missing_tables:
        seed_dfs = {
            table: _distinct_rows(source, table) if source else store.read(table)
            for table in missing_tables
        }
        store.commit(append=seed_dfs)


def _distinct_rows(source: TableSource, table: Table) -> DataFrame:
    df = source.read(table)
    if table not in _WITH_PRIMARY_KEY:
        return df.distinct()
    # The uniqueness check scans only the key columns. If it passes, the table is copied without a shuffle.
    if not _find_duplicate_keys(df, table):
        return df
    if conflicts := _find_duplicate_keys(df.distinct(), table):
        raise DuplicateKeyError(
            f"{table.name} has different rows with the same {', '.join(table.key)}: {conflicts}"
        )
    return df.distinct()


def _find_duplicate_keys(df: DataFrame, table: Table) -> list[tuple]:
    """Return up to three duplicate keys, or an empty list if all keys are unique."""
    return [
        tuple(key)
        for key in df.groupBy(*table.key)
        .count()
        .filter("count > 1")
        .drop("count")
        .take(3)
    ]
