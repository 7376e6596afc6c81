"""Audit reports on a store's contents and the rows added by loads, always read back from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.history.entries import (
    ENTRY_VALUES,
    HISTORIES,
    read_history_entries,
    table_name,
)
from custody_ledger.loading.ingest import QUARANTINE
from custody_ledger.loading.records import REGISTRATIONS
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.schemas import INMATE, POLL, STORE_TABLES, Table
from custody_ledger.sources.store import Store


def summarize_tables(store: Store) -> DataFrame:
    """Return one row per store table with its columns, row count, booking count and highest ``poll_id``."""

    def summarize_table(table: Table) -> DataFrame:
        df = store.read(table)
        return df.select(
            *named_exprs(
                table_name=f"'{table.name}'",
                column_names=f"'{','.join(df.columns)}'",
                row_count="count(*)",
                bookings="count(DISTINCT inmate_id)",
                max_poll_id=(
                    "max(poll_id)" if "poll_id" in df.columns else "bigint(NULL)"
                ),
            )
        )

    return union_all(summarize_table(table) for table in STORE_TABLES)


def get_added_rows(store: Store, since_version: int) -> DataFrame:
    """Return the rows added after ``since_version``, listing each booking under the check that registered it."""
    added = store.since(since_version)
    tables = {
        table.name: added.read(REGISTRATIONS if table is INMATE else table)
        for table in STORE_TABLES
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "poll_id", "inmate_id")
        for name, df in tables.items()
    )


def diff_store_rows(before: Store, after: Store) -> DataFrame:
    """Return the rows inserted or deleted between two store versions, flagging checks recovered from quarantine."""

    def read_tagged_rows(store: Store, action: str) -> DataFrame:
        df = read_history_entries(store).select(
            table_name(), "poll_id", "inmate_id", *ENTRY_VALUES
        )
        for name, table in ((INMATE.name, REGISTRATIONS), (POLL.name, POLL)):
            keys = store.read(table).selectExpr(
                f"'{name}' AS table_name", "poll_id", "inmate_id"
            )
            df = df.unionByName(keys, allowMissingColumns=True)
        row_sql = (
            f"struct('{action}' AS action, inmate_id, {', '.join(ENTRY_VALUES)}) AS row"
        )
        return df.selectExpr("table_name", "poll_id", row_sql)

    grouped = (
        read_tagged_rows(before, "delete")
        .union(read_tagged_rows(after, "insert"))
        .groupBy("table_name", "poll_id")
    )
    changed = grouped.agg(*named_exprs(versions="count(*)", row="first(row)")).filter(
        "versions = 1"
    )
    recovered = before.read(QUARANTINE).join(after.read(QUARANTINE), "poll_id", "anti")
    recovered = recovered.selectExpr("poll_id", "true AS recovered")
    return (
        changed.join(recovered, "poll_id", "left")
        .fillna(False)
        .select("table_name", "poll_id", "row.*", "recovered")
    )


def get_added_checks(store: Store, since_version: int) -> DataFrame:
    """Return each check logged after ``since_version``, with the histories it appended to and the booking id used."""
    added = store.since(since_version)
    labels_sql = ", ".join(
        f"CASE WHEN max(history = '{h.label}') THEN '{h.label}' END" for h in HISTORIES
    )
    updated_histories = (
        read_history_entries(added)
        .groupBy("poll_id", *named_exprs(history_id="inmate_id"))
        .agg(*named_exprs(histories=f"concat_ws(',', {labels_sql})"))
    )
    return (
        added.read(POLL)
        .join(updated_histories, "poll_id", "left")
        .fillna({"histories": ""})
    )


def get_added_intakes(store: Store, since_version: int) -> DataFrame:
    """Enrich ``get_added_checks`` with ``inmate`` attributes and whether each check registered its booking."""
    hot_keys = find_hot_keys(store.since(since_version).read(POLL), ["inmate_id"])
    registered = store.read(REGISTRATIONS).withColumnRenamed("poll_id", "registered_by")
    bookings = (
        store.read(INMATE)
        .select("inmate_id", "name", "weight")
        .join(registered, "inmate_id", "left")
    )
    return salted_join(
        get_added_checks(store, since_version),
        bookings,
        ["inmate_id"],
        "left",
        hot_keys,
    ).selectExpr(
        "poll_id",
        "inmate_id",
        "checked",
        "poll_id <=> registered_by AS registered",
        "name",
        "weight",
        "histories",
    )


def summarize_bookings(store: Store) -> DataFrame:
    """Return one row per booking id found in any store table, with its row count in each."""
    df = read_history_entries(store).select("inmate_id", "history", "poll_id")
    for other_df in (
        store.read(POLL).select("inmate_id", "status"),
        store.read(INMATE).select("inmate_id", "_created_at"),
    ):
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df.groupBy("inmate_id").agg(
        *named_exprs(
            registered_at="min(_created_at)",
            checks="count(status)",
            absences="count_if(status = 500)",
            bond_rows="count_if(history = 'bond')",
            charge_rows="count_if(history = 'charges')",
            court_rows="count_if(history = 'court')",
            housing_rows="count_if(history = 'housing')",
            visitation_rows="count_if(history = 'visitation')",
            last_change="max(poll_id)",
        )
    )
