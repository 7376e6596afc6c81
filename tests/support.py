"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from custody_ledger.schemas import (
    BOOKING_RECORDS,
    PAGE_CELLS,
    RESPONSES,
    SCAN_CURSOR,
    STORE_TABLES,
    Table,
)

INPUT_TABLES = (RESPONSES, PAGE_CELLS, BOOKING_RECORDS, SCAN_CURSOR, *STORE_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def to_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from mappings, which may omit columns."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    mappings = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(mappings, schema)


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_tables(
    data_dir: Path, tables: Mapping[Table, Iterable[Mapping | tuple]]
) -> str:
    """Write every input table as Parquet, empty unless rows are given, and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting all timestamps to UTC."""
    rows = (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()
    return [
        {
            name: v.astimezone(UTC) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in rows
    ]


def to_sorted_tuples(
    rows: DataFrame | pa.Table | Iterable[Mapping | tuple],
) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    rows = collect_dicts(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    tuples = (tuple(row.values() if isinstance(row, Mapping) else row) for row in rows)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order. Floats are compared with a small tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        column_matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(column_matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Override Spark session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
