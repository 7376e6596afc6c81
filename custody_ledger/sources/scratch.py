"""Materialization of intermediate results in the cluster's shared directory.

A result used by several steps is written once as Parquet. It survives executor loss, downstream steps
benefit from column pruning, and Spark has accurate size statistics when choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="custody-ledger-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no configured destination."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory, owned by the caller, under the shared directory."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until the ``scratch_scope`` or application exits."""
    folder = create_temporary_folder(rows.sparkSession)
    if scope := _SCOPE.get():
        scope.enter_context(folder)
    else:
        folder.remove_when_application_ends()
    return _materialize_to_parquet(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all files that ``materialize`` wrote inside the block."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits, so long-running jobs do not leak storage."""
    with create_temporary_folder(rows.sparkSession) as folder:
        yield _materialize_to_parquet(rows, folder)


def _materialize_to_parquet(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.location}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
