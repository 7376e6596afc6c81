"""Batch and streaming readers that apply each table's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.schemas import Table
from custody_ledger.sources.files import Folder
from custody_ledger.sources.scratch import new_scratch_path
from custody_ledger.sources.store import COMMITS_DIR, Store


class SchemaMismatchError(ValueError):
    """Raised when the input's columns or types do not match the declared schema."""


class ParquetFolder:
    """A directory that stores each table as a ``<name>.parquet`` file or subdirectory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))


TableSource = ParquetFolder | Store


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open ``location`` as a store if it has a commit log, otherwise as a directory of Parquet tables."""
    return (
        Store(spark, location)
        if Folder(spark, location).exists(COMMITS_DIR)
        else ParquetFolder(spark, location)
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``location`` and return them in argument order."""
    source = open_tables(spark, location)
    if isinstance(source, Store) and (
        missing := [table.name for table in tables if not source.has(table)]
    ):
        raise LookupError(f"the store {location} has no table {', '.join(missing)}")
    return [source.read(table) for table in tables]


def create_scratch_store(spark: SparkSession, prefix: str) -> Store:
    """Create an empty store in the cluster's shared directory, for a run with no output path."""
    return Store(spark, new_scratch_path(spark, prefix))


def read_validated_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read external Parquet files, raising ``SchemaMismatchError`` unless they match the declared schema."""
    actual_types = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
    if actual_types != table.columns:
        differences = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {table.columns.get(name, 'no such column')}"
            for name in {**table.columns, **actual_types}
            if actual_types.get(name) != table.columns.get(name)
        ]
        raise SchemaMismatchError(
            f"{path} is not a {table.name} table: {'; '.join(differences)}"
        )
    return spark.read.schema(table.ddl).parquet(path)


def read_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    return (
        spark.readStream.schema(table.ddl)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
