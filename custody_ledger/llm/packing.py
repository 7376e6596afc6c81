"""Pack token pieces into training sequences using minimum bin slack bin packing.

Implements Gupta and Ho (1999), seeding each bin with the longest remaining piece as in Fleszar and
Hindi (2002). Pieces of equal length are interchangeable, so the bins for the whole corpus are planned from the
length histogram, which has at most ``capacity`` entries. Spark then indexes the pieces of each length,
and a piece's index determines its bin and its slot in that bin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from custody_ledger.llm.staging import materialize_for_app

# A run assigns ``pieces`` pieces of one length, from index ``first``, to consecutive bins from ``bin``, ``per_bin`` each.
_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(["length", "first", "pieces", "per_bin", "bin", "offset"], pa.int64())
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Sequences have no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length, including
    null, raises ``ValueError``. Other columns pass through, and existing output columns are overwritten.
    Duplicate rows and rows with null ids each get their own slot. Pieces of equal length are assigned in an order
    determined by their ids. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize_for_app(
        pieces.drop("sequence_id", "offset"), compression="zstd"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    # Each bin pattern exhausts a length or halves its count, so the number of runs depends only on the capacity.
    runs = spark.createDataFrame(
        pa.Table.from_pylist(list(_iter_runs(length_counts, capacity)), _RUNS_SCHEMA)
    )

    assigned = (
        _index_pieces_by_length(pieces)
        .join(broadcast(runs), "length")
        .filter("number BETWEEN first AND first + pieces - 1")
    )
    return assigned.selectExpr(
        "row.*",
        "bin + (number - first) DIV per_bin AS sequence_id",
        "offset + (number - first) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``length`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield the bin patterns for a length histogram as (piece count per length, number of bins) pairs.

    The best pattern stays optimal while enough of its pieces remain, so identical bins are allocated in one step.
    """
    length_counts = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = Counter(
            [longest, *solve_subset_sum(length_counts, capacity - longest)]
        )
        length_counts[longest] += 1
        num_bins = min(
            length_counts[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            length_counts[length] -= num_bins * per_bin
            if not length_counts[length]:
                del length_counts[length]
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum up to ``capacity``, preferring earlier entries of ``length_counts``.

    ``reachable`` is a bitset: bit ``s`` is set if a subset of the pieces seen so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, available in length_counts.items():
        for _ in range(min(available, capacity // length)):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _iter_runs(length_counts: Mapping[int, int], capacity: int) -> Iterator[dict]:
    assigned_counts, first_bin = Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            yield dict(
                zip(
                    _RUNS_SCHEMA.names,
                    (
                        length,
                        assigned_counts[length],
                        num_bins * per_bin,
                        per_bin,
                        first_bin,
                        offset,
                    ),
                )
            )
            assigned_counts[length] += num_bins * per_bin
            offset += length * per_bin
        first_bin += num_bins


def _index_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Index the pieces of each length from 0.

    Lengths are salted (``lane``) to avoid skew, since most pieces of long texts have the same length.
    """
    num_salts = min(
        4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), 65_536
    )
    salt = pmod(xxhash64("doc_id", "piece"), lit(num_salts))
    salted = pieces.select(struct("*"), "length", salt).toDF("row", "length", "lane")
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("place", row_number).join(
        salt_offsets, ["length", "lane"]
    )
    return ranked.selectExpr("row", "length", "earlier + place - 1 AS number")
