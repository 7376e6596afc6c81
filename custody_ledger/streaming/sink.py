"""An idempotent ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.capture.responses import list_batch_numbers
from custody_ledger.sources.files import Folder
from custody_ledger.sources.scratch import scratch_scope
from custody_ledger.sources.store import Store

# Each upsert adds merge-on-read overhead, so a table is compacted once it exceeds this many.
MAX_PATCHES = 100

_STREAM_ID_FILE = "stream-id"

# Takes the store, a micro-batch and the progress metadata (marks) that it must commit atomically with its data.
BatchHandler = Callable[[Store, DataFrame, dict], None]


def create_store_writer(
    stream: DataFrame,
    store_root: str,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that runs ``handler`` on every micro-batch. The caller sets the trigger and starts it.

    Spark retries a micro-batch if it stops between the store commit and its own checkpoint commit. The
    batch ID is recorded in the store commit, so the retry is detected and skipped.
    """
    progress_key = (
        f"stream {_get_or_create_stream_id(Folder(stream.sparkSession, checkpoint))}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_root)
        if batch_id != store.mark(progress_key):
            with scratch_scope():
                handler(store, batch_df, {progress_key: batch_id})
            if tables_to_compact := store.patched(MAX_PATCHES):
                store.consolidate(*tables_to_compact)
        else:
            # Stateful operators commit their state only after their output has been fully consumed.
            batch_df.write.save(format="noop", mode="append")

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def for_each_delivery(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to run once per delivery, in order, so a backlog gives the same result as on-time arrival.

    Each commit records the micro-batch and delivery it completed, so a retry resumes from the next delivery.
    """

    def process_deliveries(store: Store, batch_df: DataFrame, marks: dict) -> None:
        ((progress_key, batch_id),) = marks.items()
        delivery_key = f"{progress_key} delivery"
        batch_numbers = list_batch_numbers(batch_df)
        for batch_no in batch_numbers:
            if [batch_id, batch_no] > store.mark(delivery_key, default=[]):
                delivery_marks = {
                    delivery_key: [batch_id, batch_no],
                    **(marks if batch_no == batch_numbers[-1] else {}),
                }
                handler(
                    store, batch_df.filter(f"batch_no = {batch_no}"), delivery_marks
                )

    return process_deliveries


def _get_or_create_stream_id(checkpoint: Folder) -> str:
    """Return the stream ID, which is stored in the checkpoint because batch IDs reset with a new checkpoint."""
    if not checkpoint.exists(_STREAM_ID_FILE):
        checkpoint.create_text(_STREAM_ID_FILE, uuid.uuid4().hex)
    return checkpoint.read_text(_STREAM_ID_FILE)


def drain(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
