"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.timeline import Timeline, overall, running_sum


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute one quantile column per keyword argument, interpolated at zero-based position ``q * (n - 1)``.

    Spark's ``percentile`` holds a group's values in one buffer. This instead counts each distinct value and
    uses cumulative counts to find the two values on either side of each position. Nulls are ignored.
    """
    values = rows.filter(f"{value} IS NOT NULL").selectExpr(*keys, f"{value} AS _value")
    cumulative_counts = Timeline(values, keys, ["_value"]).annotate(
        values.groupBy(*keys, "_value").count(),
        _through=running_sum("count"),
        _n=overall("sum", "count"),
    )

    def quantile_sql(fraction: float) -> str:
        position = f"{fraction}D * (_n - 1)"
        lower = f"double(min(_value) FILTER (WHERE _through > floor({position})))"
        upper = f"double(min(_value) FILTER (WHERE _through > ceil({position})))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return cumulative_counts.groupBy(*keys).agg(
        *named_exprs(**{name: quantile_sql(q) for name, q in fractions.items()})
    )
