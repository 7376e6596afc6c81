"""Named queries for the exports and the purge. Each writes to new stores and leaves the data directory unchanged."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.sharing import database, release, retention
from custody_ledger.sources.tables import create_scratch_store, open_tables


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven tables as CSV bulk-load files, with poll ids renumbered consecutively from 1.

    One row per exported row, read back from the files, with its new ``poll_id`` (0 for ``inmate`` rows) and its
    main text, amount, date and timestamp values.
    """
    export_store = create_scratch_store(spark, "database-export")
    database.export_database(open_tables(spark, data_dir), export_store)
    return database.read_exported_rows(export_store)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store, excluding departed bookings that have not been checked for 30 days.

    One row per id: its outcome (kept, erased, or deferred because of an alias) and its row counts before and after.
    """
    source = open_tables(spark, data_dir)
    purged_store = create_scratch_store(spark, "purged")
    return retention.summarize_purge(
        source, purged_store, retention.purge_expired(source, purged_store)
    )


def research_release(
    spark: SparkSession, data_dir: str, secret: bytes | None = None
) -> DataFrame:
    """Write each booking's first charge, first bond and stay under a pseudonym, using a random secret by default.

    One row per released row, read back and joined to its ``inmate_id`` through the private key table.
    """
    release_store = create_scratch_store(spark, "release")
    key_store = create_scratch_store(spark, "release-keys")
    release.write_release(
        open_tables(spark, data_dir),
        release_store,
        key_store,
        secret or secrets.token_bytes(32),
    )
    joined = release_store.read(release.RELEASE).join(
        key_store.read(release.RELEASE_KEYS), "pseudonym"
    )
    return joined.select("inmate_id", *release.RELEASE.columns)
