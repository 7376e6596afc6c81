"""Export bulk-load files for restoring the database used by the intake and re-check programs.

The files are CSV with a header, in the format PostgreSQL's ``COPY`` expects: null is an empty field and an empty
string is two double quotes. No database connection is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.operators.timeline import Timeline, position
from custody_ledger.schemas import (
    HISTORY_TABLES,
    INMATE,
    MONEY_TYPE,
    POLL,
    STORE_TABLES,
    Table,
)
from custody_ledger.sources.scratch import materialize, scratch_scope
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

# Maximum value of the database's serial and integer columns.
MAX_SERIAL = 2**31 - 1

EXPORT_TABLES = {
    table: Table(table.name, table.columns, format="csv") for table in STORE_TABLES
}
POLL_ID_MAPPING = Table(
    "check_numbers", {"old_poll_id": "bigint", "poll_id": "bigint"}, format="csv"
)
MANIFEST = Table(
    "manifest",
    {
        "table_name": "string",
        "row_count": "bigint",
        "next_poll_id": "bigint",
        "fits_32_bits": "boolean",
    },
    format="json",
)

# Value columns returned by read_exported_rows, each mapped to its SQL type and candidate source columns.
_EXPORT_VALUE_COLUMNS = {
    "value": ("string", "name", "status", "statute", "location", "visitation"),
    "amount": (MONEY_TYPE, "amount"),
    "date": ("date", "date", "date_of_birth"),
    "instant": ("timestamp", "checked", "_created_at"),
}


def renumber_poll_ids(source: TableSource) -> DataFrame:
    """Map every ``old_poll_id`` in the poll log or a history table to a consecutive ``poll_id`` starting at 1."""
    poll_ids = union_all(
        source.read(table).select("poll_id") for table in (POLL, *HISTORY_TABLES)
    )
    # Use a constant key for a global ordering; Timeline splits it into as many slices as the row count requires.
    poll_ids = poll_ids.selectExpr("true AS everything", "poll_id AS old_poll_id")
    return Timeline(poll_ids, ["everything"], ["old_poll_id"]).annotate(
        poll_ids, distinct=True, poll_id=position()
    )


def export_database(source: TableSource, target: Store) -> bool:
    """Overwrite the exported tables, poll id mapping and manifest. Return whether the new ids fit in 32 bits."""
    with scratch_scope():
        id_mapping = materialize(
            renumber_poll_ids(source).select(*POLL_ID_MAPPING.columns)
        )
        max_poll_id = id_mapping.count()

        def remap_poll_ids(table: Table) -> DataFrame:
            df = (
                source.read(table)
                .distinct()
                .withColumnRenamed("poll_id", "old_poll_id")
            )
            return materialize(
                df if table is INMATE else df.join(id_mapping, "old_poll_id")
            )

        exports = {
            export_table: remap_poll_ids(table)
            for table, export_table in EXPORT_TABLES.items()
        }
        stats = named_exprs(
            row_count="count(*)",
            next_poll_id=f"{max_poll_id + 1}",
            fits_32_bits=f"{max_poll_id <= MAX_SERIAL}",
        )
        manifest = union_all(
            df.select(*named_exprs(table_name=f"'{table.name}'"), *stats)
            for table, df in exports.items()
        )
        target.commit(
            replace={
                **exports,
                POLL_ID_MAPPING: id_mapping,
                MANIFEST: manifest.repartition(1),
            }
        )
    return max_poll_id <= MAX_SERIAL


def read_exported_rows(export_store: Store) -> DataFrame:
    """Read back all rows of the seven exported tables, projecting their main values onto a common schema."""

    def read_normalized(table: Table) -> DataFrame:
        value_exprs = {
            column: f"CAST({next((name for name in source_cols if name in table.columns), 'NULL')} AS {sql_type})"
            for column, (sql_type, *source_cols) in _EXPORT_VALUE_COLUMNS.items()
        }
        poll_id_expr = "poll_id" if "poll_id" in table.columns else "0L"
        key_cols = named_exprs(table_name=f"'{table.name}'", poll_id=poll_id_expr)
        return export_store.read(table).select(
            *key_cols, "inmate_id", *named_exprs(**value_exprs)
        )

    return union_all(map(read_normalized, EXPORT_TABLES.values()))
