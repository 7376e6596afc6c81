"""Compute each row's share of its group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import salted_join
from custody_ledger.sources.scratch import materialize


def with_share(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add ``share``, ``count_col`` divided by its sum per ``keys``, without a window over the whole group."""
    counts = materialize(counts)
    totals = counts.groupBy(*keys).agg(*named_exprs(_total=f"sum({count_col})"))
    return salted_join(counts, totals, keys).selectExpr(
        *counts.columns, f"{count_col} / _total AS share"
    )
