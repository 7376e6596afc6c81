"""A file-based table store with atomic multi-table commits.

Every write goes to a new directory, ``<table>/commit=<n>/attempt=<id>``, and becomes visible only once the
manifest ``_commits/<n>.json`` lists it. A failed job therefore leaves no visible output, readers never
see a partial load, and a load writes only what it changes. Files are never deleted or overwritten.
A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from custody_ledger.functions.ids import booking_month
from custody_ledger.schemas import Table
from custody_ledger.sources.files import Folder

COMMITS_DIR = "_commits"
MONTH_COLUMN = "booking_month"

# By default, text formats truncate timestamps to milliseconds and write them in the session time zone.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
}
# Set nullValue to a sentinel that never occurs; otherwise the CSV reader parses quoted empty strings as null.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "csv": _TIMESTAMP_OPTIONS
    | _CSV_OPTIONS
    | {"multiLine": True, "nullValue": uuid.uuid4().hex}
}

TableWrites = Mapping[Table, DataFrame]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_override_folders(table_state: Mapping[str, list[str]]) -> list[str]:
    """Return the directories whose keys supersede earlier rows. A table's first directory has none to supersede."""
    return [
        folder
        for folder in table_state["overrides"]
        if [folder] != table_state["rows"][:1]
    ]


class Store:
    """A snapshot of the tables under ``root`` as of the last commit this instance read or wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{COMMITS_DIR}")
        self._state = {"version": 0, "tables": {}, "marks": {}}
        self._since = 0
        self._bookings: Column | None = None
        self._written: set[Table] = set()
        self.refresh()

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        latest_version, step = self.version, 1
        while step:
            if self._commits.exists(_commit_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self.version:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(latest_version))
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def has_mark(self, name: str) -> bool:
        return name in self._state["marks"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its data, such as its completed deliveries."""
        return self._state["marks"].get(name, default)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        table_state = self._state["tables"].get(table.name)
        if not table_state or not table_state["rows"]:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        df = self._scan(table, table_state["rows"])
        if overrides := _get_override_folders(table_state):
            key_condition = " AND ".join(
                f"later.{name} = earlier.{name}" for name in table.key
            )
            is_overridden = expr(f"{key_condition} AND later.commit > earlier.commit")
            df = df.alias("earlier").join(
                self._scan(table, overrides).alias("later"), is_overridden, "anti"
            )
        if self._since:
            df = df.filter(f"commit > {self._since}")
        return df.selectExpr(*table.columns)

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain exactly the table's current rows, for external readers."""
        table_state = self._state["tables"].get(name)
        if table_state is None:
            raise LookupError(f"{self.root} has no table called {name}")
        if _get_override_folders(table_state):
            raise ValueError(
                f"some rows of {name} are hidden by later ones; consolidate the store first"
            )
        return [f"{self.root}/{name}/{folder}" for folder in table_state["rows"]]

    def since(self, version: int) -> Store:
        """Return a view for incremental reads of the current rows committed after ``version``."""
        view = copy.copy(self)
        view._since = version
        return view

    def about(self, df: DataFrame) -> Store:
        """Return a view that prunes reads to the bookings in ``df``. It may still include other bookings.

        Tables partitioned by booking month are filtered to those bookings' partitions (at most 2,401) and
        to their ID range.
        """
        id_ranges = (
            df.groupBy(booking_month("inmate_id"))
            .agg(F.min("inmate_id"), F.max("inmate_id"))
            .dropna()
            .collect()
        )
        view = copy.copy(self)
        view._bookings = col(MONTH_COLUMN).isin([month for month, _, _ in id_ranges])
        if id_ranges:
            view._bookings &= col("inmate_id").between(
                min(row[1] for row in id_ranges), max(row[2] for row in id_ranges)
            )
        return view

    def commit(
        self,
        *,
        replace: TableWrites | None = None,
        append: TableWrites | None = None,
        upsert: TableWrites | None = None,
        withdraw: TableWrites | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Write to any number of tables in parallel, then commit all the writes atomically.

        ``replace`` supersedes all existing rows and ``append`` adds to them. ``upsert`` adds rows and supersedes
        existing ones with the same key; ``withdraw`` logically deletes by key. Missing tables are created.
        """
        state = copy.deepcopy(self._state)
        state["version"] += 1
        state["marks"].update(marks or {})
        writes = []
        writes_by_mode = {
            "replace": replace,
            "append": append,
            "upsert": upsert,
            "withdraw": withdraw,
        }
        for mode, table_writes in writes_by_mode.items():
            for table, df in (table_writes or {}).items():
                folder = f"commit={state['version']}/attempt={mode}-{uuid.uuid4().hex}"
                if mode == "replace":
                    state["tables"].pop(table.name, None)
                table_state = state["tables"].setdefault(
                    table.name,
                    {"rows": [], "overrides": [], MONTH_COLUMN: table.by_booking},
                )
                if mode != "withdraw":
                    table_state["rows"].append(folder)
                if mode in ("upsert", "withdraw"):
                    table_state["overrides"].append(folder)
                writes.append((table, df, folder, table_state.get(MONTH_COLUMN)))
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), *args)
                for args in writes
            ]
        for future in futures:
            future.result()
        self._commits.create_text(
            _commit_file_name(state["version"]), json.dumps(state, indent=1)
        )
        self._state = state
        self._written.update(table for table, *_ in writes)

    def patched(self, threshold: int) -> list[Table]:
        """Return the tables written by this instance that have more than ``threshold`` upserts or deletes."""
        return [
            table
            for table in self._written
            if len(_get_override_folders(self._state["tables"][table.name])) > threshold
        ]

    def consolidate(self, *tables: Table) -> None:
        """Compact tables built from many small commits, so that each can be read with a single scan.

        Log tables are range-partitioned by ``poll_id``, so that loads can still skip all but the newest files.
        """

        def compact(table: Table) -> DataFrame:
            df = self.read(table)
            if table.by_booking:
                return df
            return (
                df.repartitionByRange("poll_id")
                if "poll_id" in table.columns
                else df.hint("rebalance")
            )

        self.commit(
            replace={table: compact(table) for table in tables if self.has(table)}
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        by_month = self._state["tables"][table.name].get(MONTH_COLUMN)
        schema = f"{table.ddl}, commit bigint, attempt string" + (
            f", {MONTH_COLUMN} string" if by_month else ""
        )
        paths = [f"{base_path}/{folder}" for folder in folders]
        df = self.spark.read.load(
            paths,
            table.format,
            schema,
            basePath=base_path,
            **_READ_OPTIONS[table.format],
        )
        return (
            df.filter(self._bookings) if by_month and self._bookings is not None else df
        )

    def _write(self, table: Table, df: DataFrame, folder: str, by_month: bool) -> None:
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )
        if by_month:
            # Rebalance to avoid small files; Spark still splits a large month across tasks according to its size.
            df = df.withColumn(MONTH_COLUMN, booking_month("inmate_id")).hint(
                "rebalance", MONTH_COLUMN
            )
            df = df.sortWithinPartitions(MONTH_COLUMN, "inmate_id")
        path = f"{self.root}/{table.name}/{folder}"
        partition_cols = [MONTH_COLUMN] if by_month else list(table.partition_by)
        df.write.save(
            path,
            table.format,
            partitionBy=partition_cols,
            **_WRITE_OPTIONS[table.format],
        )
