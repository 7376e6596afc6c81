"""Discover new bookings by computing how far a sequential scan of each day's serials gets.

A scan starts just above the day's cursor and stops at a failed request or after ``miss_limit``
consecutive missing serials. Hits beyond that point are *stranded*. These jobs compute the gaps between
hits instead of iterating over the serials, so all days are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from custody_ledger.capture.responses import INTAKE, outcome
from custody_ledger.functions.ids import booking_day, booking_id, booking_serial
from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.timeline import Timeline, overall, previous_non_null
from custody_ledger.schemas import SCAN_CURSOR, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

MISS_LIMIT = 20

LAST_SCAN = Table(
    "last_scan",
    {
        "day": "date",
        "old_seq": "int",
        "new_seq": "int",
        "reached": "bigint",
        "stranded": "bigint",
        "next_id": "string",
    },
)
MALFORMED_PROBES = Table(
    "malformed_probes",
    {"poll_id": "bigint", "inmate_id": "string", "checked": "timestamp"},
)


def with_serial(df: DataFrame) -> DataFrame:
    """Add ``day`` and the serial ``seq``, parsed from ``inmate_id``. ``day`` is null for a malformed id."""
    return df.withColumns(
        {"day": booking_day("inmate_id"), "seq": booking_serial("inmate_id")}
    )


def _get_intake_probes(responses: DataFrame) -> DataFrame:
    return with_serial(responses.filter(f"origin = '{INTAKE}'"))


def scan_serials(
    responses: DataFrame, cursor: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Return one row per requested serial, with the day's ``start`` and, for hits, the scan ``state``.

    A serial is a hit if any request found it, and a failure if none did and at least one failed. The
    state is ``behind`` (at or before the start), ``reached``, ``past_gap`` or ``past_failure``.
    """
    if miss_limit < 1:
        raise ValueError("the miss limit must be at least 1")
    probes_df = (
        _get_intake_probes(responses)
        .filter("day IS NOT NULL")
        .withColumn("outcome", outcome())
    )
    serials_df = probes_df.groupBy("day", "seq").agg(
        *named_exprs(
            poll_id="min(poll_id) FILTER (WHERE outcome = 'present')",
            failed="any(outcome = 'error')",
        )
    )
    # Safe to broadcast: the cursor table has one row per calendar day.
    start_positions_df = broadcast(cursor.withColumnRenamed("seq", "start"))
    serials_df = serials_df.join(start_positions_df, "day", "left").fillna({"start": 0})
    stop_sql = f"""CASE
        WHEN bigint(seq) - greatest(last_hit, start) > {miss_limit} THEN struct(seq, 'past_gap' AS state)
        WHEN seq > start AND failed AND poll_id IS NULL THEN struct(seq, 'past_failure' AS state)
    END"""
    timeline = Timeline(probes_df, ["day"], ["seq"])
    lagged_df = timeline.annotate(
        serials_df,
        last_hit=previous_non_null("CASE WHEN poll_id IS NOT NULL THEN seq END"),
    )
    state_sql = """CASE
        WHEN poll_id IS NULL THEN NULL
        WHEN seq <= start THEN 'behind'
        WHEN seq >= stop.seq THEN stop.state
        ELSE 'reached'
    END"""
    return timeline.annotate(lagged_df, stop=overall("min", stop_sql)).select(
        "day", "seq", "start", *named_exprs(state=state_sql), "poll_id"
    )


def gap_bounded_scan(
    responses: DataFrame, cursor: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Return each hit with a ``state`` that says whether the scan reaches it and, if not, why."""
    return (
        scan_serials(responses, cursor, miss_limit)
        .filter("state IS NOT NULL")
        .drop("start")
    )


def scan_days(
    responses: DataFrame, cursor: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Summarize one scan per requested day: its start and end, and the hits before, within and after that range."""
    return (
        scan_serials(responses, cursor, miss_limit)
        .groupBy("day")
        .agg(
            *named_exprs(
                old_seq="min(start)",
                new_seq="max(if(state = 'reached', seq, start))",
                behind="count_if(state = 'behind')",
                reached="count_if(state = 'reached')",
                stranded="count_if(state IN ('past_gap', 'past_failure'))",
            )
        )
    )


def run_discovery_scan(
    store: Store, responses: DataFrame, miss_limit: int = MISS_LIMIT
) -> None:
    """Run one scan from the stored cursors and upsert the new positions. A cursor never moves backward.

    Also writes a scan summary with the next id to request for each day, and quarantines probes with a
    malformed id.
    """
    cursor = store.read(SCAN_CURSOR)
    summary_df = (
        scan_days(responses, cursor, miss_limit)
        .join(cursor, "day", "full")
        .fillna(0, ["reached", "stranded"])
    )
    summary_df = summary_df.withColumns(
        {name: coalesce(name, "seq") for name in ("old_seq", "new_seq")}
    )
    malformed_df = (
        _get_intake_probes(responses)
        .filter("day IS NULL")
        .select(*MALFORMED_PROBES.columns)
        .distinct()
    )
    with staged(
        summary_df.withColumn("next_id", booking_id("day", expr("new_seq + 1L")))
    ) as staged_df:
        store.commit(
            replace={LAST_SCAN: staged_df},
            upsert={
                SCAN_CURSOR: staged_df.filter(
                    "new_seq IS DISTINCT FROM seq"
                ).selectExpr("day", "new_seq AS seq")
            },
            append={
                MALFORMED_PROBES: malformed_df.join(
                    store.read(MALFORMED_PROBES), "poll_id", "anti"
                )
            },
        )
