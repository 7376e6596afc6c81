"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS_SETTING = "spark.custodyLedger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Target rows per task when sorting or hashing a large table, even if the session has few shuffle partitions.
TASK_ROWS_SETTING = "spark.custodyLedger.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Maximum slices per table, which bounds the slice metadata that is collected or broadcast.
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
_SEED = 1

# Maximum number of narrow rows that a job may broadcast, checked against an actual count.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table with more than ``2 * slice_rows`` rows, identified by hash.

    They are estimated from a sample and only affect partitioning, so sampling error never changes results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    slice_rows: float
    most_slices: int
    table_rows: float

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> str:
        """SQL expression for the hash of a row's key."""
        return f"xxhash64({', '.join(self.keys)})"

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return f"{self.key_hash} IN ({', '.join(map(str, self.hashes))})"

    def sample(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return a bounded sample of the hot keys' rows and the number of sampled rows per slice."""
        samples_per_slice = int(min(SAMPLES_PER_SLICE, self.slice_rows))
        return (
            df.filter(self.condition).sample(
                samples_per_slice / self.slice_rows, _SEED
            ),
            samples_per_slice,
        )


def _estimate_task_count(spark: SparkSession, row_count: float) -> int:
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def partition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions that rows per task do not grow with ``row_count``.

    Spark never exceeds the session's shuffle partition count, and coalesces by compressed size down to one per
    core. Sorting sparse rows takes dozens of times that size. Small tables use Spark's default partition count.
    """
    spark = df.sparkSession
    num_tasks = _estimate_task_count(spark, row_count)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate row counts per key from a small sample and return the keys that span more than two slices."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    sample_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, _SEED)
        .rollup("key")
        .count()
    )
    top_counts = (
        sample_counts.filter(f"count > {min_rows * fraction}")
        .orderBy(desc("count"))
        .take(MAX_SLICES + 1)
    )
    estimated_sizes = {key: count / fraction for key, count in top_counts}
    # The rollup's null-key row is the grand total for the table.
    table_rows = estimated_sizes.pop(None, 0)
    num_tasks = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        _estimate_task_count(df.sparkSession, table_rows),
    )
    slice_rows = max(
        min_rows, table_rows / min(MAX_SLICES, SLICES_PER_PARTITION * num_tasks)
    )
    hashes = tuple(
        key for key, size in estimated_sizes.items() if size > 2 * slice_rows
    )
    return HotKeys(
        tuple(keys),
        hashes,
        slice_rows,
        math.ceil(max(estimated_sizes.values(), default=0) / slice_rows),
        table_rows,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    A hot key's rows are salted across many tasks and its lookup rows are replicated for each salt value.
    Spark's AQE skew join optimization does not apply when the lookup is an aggregate on the join key, which is
    the usual case here. ``how`` is inner, left, semi or anti. Pass ``hot`` when ``facts`` is expensive to
    compute and its hot keys can be detected in its source table.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Exact duplicates
    therefore get the same salt: deduplicate them first.
    """
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(lookup, list(keys), how)
    fact_salt_sql = f"if({hot.condition}, pmod(hash(*), {hot.most_slices}), 0) AS _salt"
    lookup_salt_sql = (
        f"explode(sequence(0, if({hot.condition}, {hot.most_slices - 1}, 0))) AS _salt"
    )
    return (
        facts.selectExpr("*", fact_salt_sql)
        .join(lookup.selectExpr("*", lookup_salt_sql), [*keys, "_salt"], how)
        .drop("_salt")
    )
