"""Skew-resistant window functions over each key's ordered rows.

A plain ``OVER (PARTITION BY key ORDER BY ...)`` sorts all rows of a key in a single task. A
``Timeline`` range-partitions the few hot keys into slices of roughly equal size, evaluates the window
within each slice, and merges in carry-over values from a table with one row per slice. The result is
exact regardless of the slice boundaries. The sliced rows are read twice, for the windows and for the
carry-over values, so they are materialized first to avoid recomputation. Without hot keys the plan is a
plain window and nothing is materialized. The task count scales with the input, so rows per task stay bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    when,
)

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import find_hot_keys, partition_by_size
from custody_ledger.sources.scratch import materialize

_OVER_PRECEDING_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_CUMULATIVE_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_OVER_ALL_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_RANK_IF_NOT_NULL = "CASE WHEN {value} IS NOT NULL THEN {rank} END"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over the SQL expression ``value``, decomposed into SQL templates.

    ``within`` is evaluated over the rows of a slice. ``summary`` aggregates a slice to one value,
    ``across`` is evaluated over those aggregates, and ``merge`` combines the two results.
    """

    value: str
    within: str
    summary: str
    across: str
    merge: str = "coalesce({within}, {across})"

    @property
    def counts_repeats(self) -> bool:
        return self.summary.startswith("sum")


def previous_non_null(value: str) -> WindowMeasure:
    """Build a measure for the last non-null value among the key's preceding rows."""
    previous_sql = "last({value}, true) " + _OVER_PRECEDING_ROWS
    return WindowMeasure(
        value, previous_sql, f"max_by({{value}}, {_RANK_IF_NOT_NULL})", previous_sql
    )


def forward_fill(value: str) -> WindowMeasure:
    """Build a measure that fills nulls with the key's last preceding non-null value."""
    previous = previous_non_null(value)
    return WindowMeasure(
        value,
        "last({value}, true) " + _OVER_CUMULATIVE_ROWS,
        previous.summary,
        previous.across,
    )


def next_non_null(value: str) -> WindowMeasure:
    """Build a measure for the first non-null value among the key's following rows."""
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowMeasure(
        value, lead_sql, f"min_by({{value}}, {_RANK_IF_NOT_NULL})", lead_sql
    )


def running_sum(value: str) -> WindowMeasure:
    """Build a measure for the key's cumulative sum through the current row, treating nulls as 0."""
    sum_sql = "sum({value})"
    merge_sql = "{within} + coalesce({across}, 0)"
    return WindowMeasure(
        f"coalesce({value}, 0)",
        f"{sum_sql} {_OVER_CUMULATIVE_ROWS}",
        sum_sql,
        f"{sum_sql} {_OVER_PRECEDING_ROWS}",
        merge_sql,
    )


def running_max(value: str) -> WindowMeasure:
    """Build a measure for the key's cumulative maximum through the current row."""
    max_sql = "max({value})"
    return WindowMeasure(
        value,
        f"{max_sql} {_OVER_CUMULATIVE_ROWS}",
        max_sql,
        f"{max_sql} {_OVER_PRECEDING_ROWS}",
        "greatest({within}, {across})",
    )


def position() -> WindowMeasure:
    """Build a measure for the 1-based row number within the key."""
    return running_sum("1")


def overall(function: str, value: str) -> WindowMeasure:
    """Build a measure for the ``sum``, ``min`` or ``max`` over all of the key's rows."""
    agg_sql = f"{function}({{value}})"
    return WindowMeasure(
        value,
        f"{agg_sql} {_OVER_ALL_ROWS}",
        agg_sql,
        f"{agg_sql} {_OVER_ALL_ROWS}",
        "coalesce({across}, {within})",
    )


class _SliceBoundaries(NamedTuple):
    """A sorted literal array of slice boundaries, its size, and whether it contains duplicates."""

    points: Column
    size: int
    heavy_ties: bool


class Timeline:
    """A window partitioned by ``keys`` and sorted ascending by the non-null columns ``order``.

    ``rows`` is only sampled, to choose the slice boundaries. The timeline works on any DataFrame with
    those columns, so it can be built once from a stored table and reused for everything derived from it.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self.hot = find_hot_keys(rows, keys)
        self._groups = [*keys, "_slice"] if self.hot else self.keys
        self._point = f"struct({self.hot.key_hash} AS _key, {', '.join(order)})"
        self._cuts = self._place_cuts(rows) if self.hot else None

    def annotate(
        self,
        rows: DataFrame,
        *,
        distinct: bool = False,
        ties: Sequence[str] = (),
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure.

        ``distinct`` drops duplicate rows first. ``ties`` lists tie-breaker columns for rows that are
        equal on the timeline's ordering columns.
        """
        return self._measure(self._sliced(rows), measures, distinct, ties).drop(
            "_slice"
        )

    def runs(self, rows: DataFrame, value: str, *, distinct: bool = False) -> DataFrame:
        """Label runs of consecutive rows with the same non-null ``value`` (gaps and islands).

        Adds ``run``, the run number within the key, and ``before``, the value of the preceding row.
        """
        lagged_df = self._measure(
            self._sliced(rows), {"before": previous_non_null(value)}, distinct
        )
        run_number = running_sum(f"int(({value}) IS DISTINCT FROM before)")
        return self._measure(
            lagged_df, {"run": run_number}, partitioned=not self.hot
        ).drop("_slice")

    def partition(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition a DataFrame no larger than the timeline by ``keys``, into partitions of bounded size."""
        return partition_by_size(rows, keys, self.hot.table_rows)

    def _place_cuts(self, rows: DataFrame) -> _SliceBoundaries:
        """Choose evenly spaced slice boundaries from a sorted sample of the hot keys' rows."""
        sample_df, samples_per_slice = self.hot.sample(rows)
        boundaries_sql = f"filter(sort_array(collect_list({self._point})), (_, i) -> (i + 1) % {samples_per_slice} = 0)"
        boundaries_df = sample_df.selectExpr(f"{boundaries_sql} AS cuts")
        has_ties_sql = "array_contains(transform(cuts, (cut, i) -> cut <=> get(cuts, i + 1)), true)"
        boundaries_json, size, heavy_ties = boundaries_df.selectExpr(
            "to_json(cuts)", "size(cuts)", has_ties_sql
        ).first()
        points = sort_array(
            from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
        )
        return _SliceBoundaries(points, size, heavy_ties)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: for a hot key, the number of boundaries before the row, found by binary search."""
        if not self.hot:
            return rows
        sort_key = expr(f"CASE WHEN {self.hot.condition} THEN {self._point} END")
        rows = rows.withColumns({"_point": sort_key, "_slice": lit(0)})
        # Use one projection per search step to stay in codegen, which a higher-order function would not.
        for bit in reversed(range(self._cuts.size.bit_length())):
            is_past_boundary = get(
                self._cuts.points, expr(f"_slice + {(1 << bit) - 1}")
            ) < col("_point")
            rows = rows.withColumn(
                "_slice",
                coalesce(
                    when(is_past_boundary, expr(f"_slice + {1 << bit}")), "_slice"
                ),
            )
        return rows.drop("_point")

    def _without_repeats(self, rows: DataFrame) -> DataFrame:
        # Deduplication normally reuses the window's shuffle. Duplicates of one row cannot be split across
        # slices, so if there are enough to fill a slice, deduplicate first to combine them map-side.
        if self.hot and self._cuts.heavy_ties:
            return self.partition(rows.distinct(), *self._groups)
        return self.partition(rows, *self._groups).distinct()

    def _measure(
        self,
        rows: DataFrame,
        measures: Mapping[str, WindowMeasure],
        distinct: bool = False,
        ties: Sequence[str] = (),
        partitioned: bool = False,
    ) -> DataFrame:
        if self.hot:
            rows = materialize(rows)
        if distinct:
            partitioned_df = self._without_repeats(rows)
        else:
            partitioned_df = (
                rows if partitioned else self.partition(rows, *self._groups)
            )
        order_by = ", ".join([*self.order, *ties])
        window = f"PARTITION BY {', '.join(self._groups)} ORDER BY {order_by}"
        within_exprs = {
            name: m.within.format(value=f"({m.value})", window=window)
            for name, m in measures.items()
        }
        windowed_df = partitioned_df.select("*", *named_exprs(**within_exprs))
        if not self.hot:
            return windowed_df
        summary_input_df = (
            partitioned_df if any(m.counts_repeats for m in measures.values()) else rows
        )
        # Safe to broadcast: one row per hot-key slice, so fewer than 2 * MAX_SLICES rows at any table size.
        carryover_df = broadcast(self._carried(summary_input_df, measures, order_by))
        join_condition = " AND ".join(
            f"{name} <=> _carried_{name}" for name in self._groups
        )
        merge_exprs = {
            name: m.merge.format(within=name, across=f"_carried_{name}")
            for name, m in measures.items()
        }
        return windowed_df.join(carryover_df, expr(join_condition), "left").select(
            *rows.columns, *named_exprs(**merge_exprs)
        )

    def _carried(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure], order_by: str
    ) -> DataFrame:
        """Compute, for each hot-key slice, each measure's carry-over value from the key's other slices."""
        sort_key = f"struct({order_by})"
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"
        summary_exprs = {
            name: m.summary.format(value=f"({m.value})", rank=sort_key)
            for name, m in measures.items()
        }
        across_exprs = {
            name: m.across.format(value=name, window=window)
            for name, m in measures.items()
        }
        slice_summary_df = (
            rows.filter(self.hot.condition)
            .groupBy(*self._groups)
            .agg(*named_exprs(**summary_exprs))
        )
        carryover_df = slice_summary_df.select(
            *self._groups, *named_exprs(**across_exprs)
        )
        return carryover_df.toDF(*(f"_carried_{name}" for name in carryover_df.columns))
