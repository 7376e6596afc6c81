"""Explode ranges into rows and find overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from custody_ledger.operators.timeline import Timeline, running_sum
from custody_ledger.sources.scratch import materialize

BLOCK = 65_536


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Emit one row per integer from SQL expression ``first`` to ``last`` inclusive; empty ranges emit none.

    Ranges are split into blocks and repartitioned before exploding, so a long range is spread across tasks.
    """
    blocks = rows.filter(f"({first}) <= ({last})").withColumn(
        "_block", expr(f"explode(sequence(bigint({first}), bigint({last}), {BLOCK}L))")
    )
    block_values = expr(
        f"explode(sequence(_block, least(_block + {BLOCK - 1}, {last})))"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn(name, block_values)
        .drop("_block")
    )


def overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return one row per pair of intervals that share a key and overlap by a positive length.

    Intervals must have ``start < end``. The result has ``keys`` and two structs of the other columns:
    ``earlier``, the interval that starts first, and ``later``.

    Uses a sweep-line algorithm instead of a range self-join. With a key's intervals numbered in start order,
    each one pairs with exactly the following intervals up to the last that starts before it ends. The cost
    scales with the number of pairs found, regardless of how many intervals a key has.
    """
    payload_sql = ", ".join(name for name in intervals.columns if name not in keys)
    timeline = Timeline(intervals.selectExpr(*keys, f"{start} AS _at"), keys, ["_at"])
    start_events = intervals.selectExpr(
        *keys, f"{start} AS _at", "1 AS _opens", f"struct({payload_sql}) AS _interval"
    )
    numbered = materialize(
        timeline.annotate(
            start_events, ties=["_interval"], _number=running_sum("_opens")
        )
    )

    end_events = numbered.selectExpr(
        *keys, f"_interval.{end} AS _at", "0 AS _opens", "_interval", "_number"
    )
    events = end_events.unionByName(
        numbered.select(*keys, "_at", "_opens"), allowMissingColumns=True
    )
    overlap_bounds = timeline.annotate(
        events, ties=["_opens"], _started=running_sum("_opens")
    ).filter("_opens = 0")
    overlaps = explode_range(overlap_bounds, "_number + 1", "_started", "_partner")
    earlier = overlaps.selectExpr(*keys, "_partner AS _number", "_interval AS earlier")
    later = numbered.selectExpr(*keys, "_number", "_interval AS later")
    return earlier.join(later, [*keys, "_number"]).drop("_number")
