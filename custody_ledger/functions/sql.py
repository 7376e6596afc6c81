"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword, e.g. ``grouped.agg(*named_exprs(checks="count(*)"))``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
