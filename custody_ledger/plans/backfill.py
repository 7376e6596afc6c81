"""Gap analysis of registered serials: which ids to backfill, and the cost of each miss limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from custody_ledger.functions.ids import booking_id
from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.ranges import explode_range
from custody_ledger.operators.timeline import Timeline, next_non_null, overall, position
from custody_ledger.plans.discovery import MISS_LIMIT, with_serial
from custody_ledger.schemas import Table
from custody_ledger.sources.store import Store

PAGE_URL_PREFIX = "https://bookings.example/details?id="

PROBE_LIST = Table(
    "probe_list",
    {
        "day": "date",
        "seq": "int",
        "inmate_id": "string",
        "address": "string",
        "kind": "string",
        "run_length": "int",
    },
)


def _get_serial_ranges(inmate: DataFrame) -> DataFrame:
    """Return each day's serials plus a sentinel 0, with the ``next`` serial and the running and total counts."""
    valid_df = with_serial(inmate).filter("day IS NOT NULL")
    serials_df = valid_df.selectExpr("day", "explode(array(0, seq)) AS seq").distinct()
    ranges_df = Timeline(valid_df, ["day"], ["seq"]).annotate(
        serials_df,
        next=next_non_null("seq"),
        number=position(),
        serials=overall("sum", "int(seq > 0)"),
    )
    return ranges_df.selectExpr("day", "seq", "next", "number - 1 AS found", "serials")


def backfill_probe_list(
    inmate: DataFrame, tail_length: int = MISS_LIMIT, url_prefix: str = PAGE_URL_PREFIX
) -> DataFrame:
    """List the missing serials below each day's maximum, plus the ``tail_length`` serials above it.

    The discovery scan never revisits a gap, but ids are sometimes assigned late.
    """
    gaps_df = _get_serial_ranges(inmate).selectExpr(
        "day",
        "seq AS after",
        f"coalesce(next - seq - 1, {tail_length}) AS run_length",
        "if(next IS NULL, 'tail', 'hole') AS kind",
    )
    missing_serials_df = explode_range(
        gaps_df, "after + 1", "after + run_length", "seq"
    )
    probes_df = missing_serials_df.withColumn("inmate_id", booking_id("day", "seq"))
    probes_df = probes_df.withColumns(
        {"seq": expr("int(seq)"), "address": concat(lit(url_prefix), "inmate_id")}
    )
    return probes_df.select(*PROBE_LIST.columns)


def write_probe_list(
    store: Store,
    inmate: DataFrame,
    tail_length: int = MISS_LIMIT,
    url_prefix: str = PAGE_URL_PREFIX,
) -> None:
    """Overwrite the stored list of ids for the fetcher to request. Makes no requests itself."""
    store.commit(
        replace={PROBE_LIST: backfill_probe_list(inmate, tail_length, url_prefix)}
    )


def miss_limit_tradeoff(inmate: DataFrame, max_limit: int = 50) -> DataFrame:
    """For each miss limit, count the reached and stranded bookings and wasted requests of scans from serial 1.

    Only a day's first gap of each length can end a scan, so each day is reduced to at most
    ``max_limit`` rows before the limits are evaluated. Days whose only serial is 0 are excluded.
    """
    ranges_df = _get_serial_ranges(inmate).filter("serials > 0")
    gaps_df = ranges_df.selectExpr(
        "*", f"least(next - seq - 1, {max_limit}) AS gap"
    ).filter("gap > 0")
    first_gaps_df = gaps_df.groupBy("day", "serials", "gap").agg(
        *named_exprs(seq="min(seq)", found="min(found)")
    )
    grouped_stops = first_gaps_df.selectExpr(
        "*", "explode(sequence(1, gap)) AS miss_limit"
    ).groupBy("day", "serials", "miss_limit")
    totals_df = (
        grouped_stops.agg(*named_exprs(seq="min(seq)", found="min(found)"))
        .groupBy("miss_limit")
        .agg(
            *named_exprs(
                reached="sum(found)",
                stranded="sum(serials - found)",
                misses="sum(seq - found + miss_limit)",
                days_cut="count_if(found < serials)",
            )
        )
    )
    limits_df = inmate.sparkSession.range(1, max_limit + 1, numPartitions=1).selectExpr(
        "int(id) AS miss_limit"
    )
    return limits_df.join(totals_df, "miss_limit", "left").fillna(0)
