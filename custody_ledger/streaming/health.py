"""Request, absence and failure counts per origin over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.capture.responses import min_poll_id_predicate, outcome
from custody_ledger.functions.sql import named_exprs
from custody_ledger.schemas import RESPONSES, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import read_stream
from custody_ledger.streaming.sink import create_store_writer

_COUNT_EXPRESSIONS = {
    "requests": "count(*)",
    "present": "count_if(outcome = 'present')",
    "absent": "count_if(outcome = 'absent')",
    "failures": "count_if(outcome = 'error')",
}
_WINDOW_KEYS = ("window_start", "origin")

CAPTURE_HEALTH = Table(
    "capture_health",
    {
        "window_start": "timestamp",
        "origin": "string",
        **dict.fromkeys(_COUNT_EXPRESSIONS, "bigint"),
    },
    key=_WINDOW_KEYS,
)
COUNTED_CHECKS = Table("counted_checks", {"poll_id": "bigint"})


def count_requests_by_window(requests: DataFrame) -> DataFrame:
    """Count requests by outcome in one-hour windows that slide every 15 minutes."""
    window_counts = requests.groupBy(
        window("checked", "1 hour", "15 minutes"), "origin"
    ).agg(*named_exprs(**_COUNT_EXPRESSIONS))
    return window_counts.selectExpr(
        "window.start AS window_start", "origin", *_COUNT_EXPRESSIONS
    )


def capture_health_stream(
    spark: SparkSession, source: str, store_root: str, checkpoint: str
) -> DataStreamWriter:
    """Update the window counts. Each check is counted once in its event-time windows, however late it arrives.

    With unbounded lateness, no watermark could evict a ``poll_id`` from Spark's streaming deduplication
    state, and that operator also shuffles all duplicates of a row to one task. Processed IDs are therefore
    tracked in a table, of which each micro-batch reads only the newest files.
    """

    def process_batch(store: Store, requests: DataFrame, marks: dict) -> None:
        processed_ids = store.read(COUNTED_CHECKS).filter(
            min_poll_id_predicate(requests)
        )
        with staged(
            requests.dropDuplicates(["poll_id"]).join(processed_ids, "poll_id", "anti")
        ) as new_requests:
            new_counts = count_requests_by_window(new_requests)
            existing_counts = store.read(CAPTURE_HEALTH).join(
                new_counts, list(_WINDOW_KEYS), "semi"
            )
            totals = (
                new_counts.unionByName(existing_counts)
                .groupBy(*_WINDOW_KEYS)
                .agg(*(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS))
            )
            store.commit(
                append={COUNTED_CHECKS: new_requests},
                upsert={CAPTURE_HEALTH: totals},
                marks=marks,
            )

    requests = read_stream(spark, source, RESPONSES).select(
        "poll_id", "origin", "checked", outcome().alias("outcome")
    )
    return create_store_writer(requests, store_root, checkpoint, process_batch)
