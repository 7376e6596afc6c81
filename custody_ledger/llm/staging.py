"""Staging of intermediate tables for the corpus operators in the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.sources.scratch import create_temporary_folder

_WRITE_SETTINGS = {
    # A materialized table survives executor loss, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile methods above this size; the limit makes Spark generate smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class Workspace:
    """A temporary directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.folder = create_temporary_folder(spark)
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        self.folder.__exit__(*error)

    def table(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder.location}/{next(self._numbers)}"
        with _override_write_settings(df.sparkSession):
            df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_for_app(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` for the lifetime of the application, so DataFrames returned to callers can depend on it."""
    workspace = Workspace(df.sparkSession)
    workspace.folder.remove_when_application_ends()
    return workspace.table(df, compression)


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
