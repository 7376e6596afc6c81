"""Column expressions and DataFrame helpers shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Tokenize the text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if lambdas in the body read it repeatedly."""
    return transform(array(value), body)[0]


def row_key() -> Column:
    """Return a key that identifies a row by ID and text hash, and sorts by ID with nulls last."""
    # Nullable fields make the type match a materialized copy, so joining with one preserves the partitioning.
    key = F.struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is passed through a generator to stop the optimizer from inlining its expensive expression
    into every downstream filter and projection that reads a field.
    """
    temp_col = unique_column_name(df, "record")
    df = df.select("*", explode_outer(array(struct)).alias(temp_col))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def first_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row for each key. Each task deduplicates before the shuffle, so hot keys cause no skew."""
    row_number_col = unique_column_name(df, "place")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def metadata_sort_key(docs: DataFrame) -> Column:
    """Hash the non-text columns into a deterministic tiebreaker for rows with the same ID and text."""
    metadata_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    return xxhash64(F.struct(*metadata_cols).cast("string"))
