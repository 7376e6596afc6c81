"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.sources.files import Folder
from custody_ledger.sources.scratch import new_scratch_path, create_temporary_folder
from custody_ledger.sources.store import Store
from custody_ledger.streaming.sink import drain

# Expressions that split a table into deliveries: by original batch, or into three hash buckets regardless of time.
IN_ORDER_BATCH_EXPR = "batch_no"
SHUFFLED_BATCH_EXPR = "pmod(xxhash64(poll_id), 3)"


class ReplaySource:
    """A file stream source directory that receives a table's rows unchanged, one delivery at a time."""

    def __init__(self, folder: Folder, rows: DataFrame, delivery: str):
        self._folder = folder
        self.path = f"{folder.location}/arrived"
        staging_folder = Folder(rows.sparkSession, f"{folder.location}/waiting")
        rows.withColumn("delivery", expr(delivery)).write.partitionBy(
            "delivery"
        ).parquet(staging_folder.location)
        folder.make("arrived")
        self.deliveries = sorted(
            int(name.partition("=")[2]) for name in staging_folder.names()
        )

    def receive(self, delivery: int) -> None:
        self._folder.rename(
            f"waiting/delivery={delivery}", f"arrived/delivery-{delivery}"
        )


def replay(
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    delivery: str,
    store: Store,
) -> None:
    """Run ``job(spark, *sources, store_root, checkpoint)`` with one micro-batch per delivery.

    A delivery may contain any number of files. The job stops after each delivery and resumes from its
    checkpoint, as it would if a scheduler triggered it for every new delivery.
    """
    spark = store.spark
    with ExitStack() as stack:
        sources = [
            ReplaySource(
                stack.enter_context(create_temporary_folder(spark)), df, delivery
            )
            for df in tables
        ]
        writer = job(
            spark,
            *(source.path for source in sources),
            store.root,
            new_scratch_path(spark, "checkpoint"),
        )
        for delivery_ids in zip_longest(*(source.deliveries for source in sources)):
            for source, delivery_id in zip(sources, delivery_ids):
                if delivery_id is not None:
                    source.receive(delivery_id)
            drain(writer)
    store.refresh()
