"""Archival of raw captured responses, so that the store can always be rebuilt from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.capture.responses import classify_responses, min_poll_id_predicate
from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import find_hot_keys
from custody_ledger.schemas import RESPONSES, Table
from custody_ledger.sources.store import Store

RESPONSES_PER_FILE = 200_000

# The archive and quarantine are ``shelf`` partitions of one table, so a single pass over the bodies writes both.
LANDED_RESPONSES = Table(
    "landed_responses",
    {
        **RESPONSES.columns,
        "outcome": "string",
        "problem": "string",
        "copies": "bigint",
        "shelf": "string",
        "local_day": "date",
    },
    partition_by=("shelf", "local_day"),
)

_FILE_KEY_COLUMNS = [*LANDED_RESPONSES.partition_by, "part"]


def landed_responses(store: Store) -> DataFrame:
    """Return all landed checks, both valid and invalid."""
    return store.read(LANDED_RESPONSES)


def land_responses(store: Store, responses: DataFrame) -> None:
    """Archive each new check once, partitioned by local day with its body unchanged, and quarantine invalid ones."""
    overlap_predicate = (
        min_poll_id_predicate(responses) if store.has(LANDED_RESPONSES) else "false"
    )
    store.commit(
        append={
            LANDED_RESPONSES: get_new_responses(
                responses, landed_responses(store).filter(overlap_predicate)
            )
        }
    )


def get_new_responses(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the deduplicated checks that are not already in ``landed``.

    Response bodies are shuffled only once, by output file. Duplicates of a check map to the same file, so
    that shuffle is reused to deduplicate and to exclude previously landed checks.
    """
    df = classify_responses(responses)
    max_daily_count = (
        df.groupBy("local_day").count().selectExpr("max(count)").first()[0] or 0
    )
    bucket_sql = (
        f"pmod(xxhash64(poll_id), {max_daily_count // RESPONSES_PER_FILE + 1}) AS part"
    )
    df = df.selectExpr(
        "*",
        "if(problem IS NULL, 'archive', 'quarantine') AS shelf",
        bucket_sql,
        "1L AS copies",
    )
    # Pre-aggregate heavily duplicated responses map-side so they do not skew the task that writes their file.
    if hot_keys := find_hot_keys(responses, ["poll_id"]):
        df = df.filter(f"NOT {hot_keys.condition}").unionByName(
            _deduplicate_checks(df.filter(hot_keys.condition))
        )
    landed_keys = landed.selectExpr(
        *LANDED_RESPONSES.partition_by, bucket_sql, "poll_id", "0L AS copies"
    )
    return _deduplicate_checks(
        df.unionByName(landed_keys, allowMissingColumns=True).repartition(
            *_FILE_KEY_COLUMNS
        )
    )


def _deduplicate_checks(df: DataFrame) -> DataFrame:
    """Return one row per check with ``copies`` summed, dropping checks marked as landed by a ``copies = 0`` row."""
    value_cols = ", ".join(
        name
        for name in df.columns
        if name not in (*_FILE_KEY_COLUMNS, "poll_id", "copies")
    )
    checks = df.groupBy(*_FILE_KEY_COLUMNS, "poll_id").agg(
        *named_exprs(
            row=f"first(struct({value_cols}))",
            copies="sum(copies)",
            is_new="min(copies) > 0",
        )
    )
    return checks.filter("is_new").select(
        *_FILE_KEY_COLUMNS, "poll_id", "row.*", "copies"
    )
