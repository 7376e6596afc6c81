"""Approximate maximum inner product search using multiple shifted Hilbert curves (Liao et al., 2001).

Vectors and queries are range-partitioned by their key on each curve. A query's candidates are the vectors in a
window around its position on every curve, across partition boundaries. The top candidates of each window are
merged and ranked by exact inner product. The window size is calibrated as the smallest that reaches the target
recall on a sample of queries with brute-force ground truth. Clustered vectors need narrow windows. Uniformly
distributed high-dimensional vectors need wide ones, which makes the search as expensive as brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    percentile,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from custody_ledger.llm.columns import first_per_key
from custody_ledger.llm.curves import HilbertProjections
from custody_ledger.llm.staging import Workspace, materialize_for_app

SAMPLE_VECTORS = 4_096
SAMPLE_QUERIES = 256
# Approximate upper bound on both the number of queries and the number of vectors a task compares at a time.
BLOCK_ROWS = 4_096

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_CHUNK_ROWS = 128


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_curves: int = 8,
    target_recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``vec_id``, a 1-based ``rank``, the exact ``score`` and the ``window`` size used.
    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id
    and matches all other vectors if there are at most ``k``. Ties are broken by the smaller id. Rows are dropped
    if their id is null or their vector is null, empty, all zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. If either input is
    empty, so is the result. Every vector is indexed; the curves are fitted on ``SAMPLE_VECTORS`` of them
    and the window size is calibrated on ``SAMPLE_QUERIES`` queries.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        points = workspace.table(_union_points(vectors, queries))
        if (
            points.filter("is_query").isEmpty()
            or points.filter("NOT is_query").isEmpty()
        ):
            return _rank_top_k(
                spark.createDataFrame([], _MATCHES_SCHEMA), k
            ).withColumn("window", lit(0).cast("long"))
        num_vectors, dim, max_norm = _compute_vector_stats(points)
        sample = _sample_points(points.filter("NOT is_query"), SAMPLE_VECTORS)
        projections = HilbertProjections.fit(
            _to_matrix(sample["vector"], dim), max_norm, num_curves, seed
        )
        positions = workspace.table(
            _compute_curve_positions(points, projections, dim, workspace)
        )
        window_size = max(
            k + 1,
            _estimate_window_size(
                _exact_neighbours(points, dim, k, SAMPLE_QUERIES),
                positions,
                target_recall,
            ),
        )

        def search_block(block: pa.Table) -> pa.Table:
            is_query = block["is_query"].to_numpy()
            return _top_k_matches(
                block.filter(is_query), block.filter(~is_query), dim, k
            )

        blocks = _assign_blocks(positions, window_size, num_vectors, workspace).join(
            points, ["is_query", "id"]
        )
        matches = blocks.groupBy("curve", "block", "lane").applyInArrow(
            search_block, _MATCHES_SCHEMA
        )
        return materialize_for_app(
            _rank_top_k(matches, k).withColumn("window", lit(window_size).cast("long"))
        )


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sample_size: int = 1_000,
) -> float:
    """Return the recall@k of ``neighbours`` against brute-force results for at most ``sample_size`` queries."""
    with Workspace(vectors.sparkSession) as workspace:
        points = workspace.table(_union_points(vectors, queries))
        ground_truth = _exact_neighbours(
            points, _compute_vector_stats(points)[1], k, sample_size, seed=1
        )
        hits = ground_truth.join(
            neighbours.select("query_id", "vec_id", lit(1).alias("hit")),
            ["query_id", "vec_id"],
            "left",
        )
        return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _union_points(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    def clean_points(df: DataFrame, is_query: bool) -> DataFrame:
        df = df.select(col("vec_id").cast("long"), "embedding", lit(is_query)).toDF(
            "id", "vector", "is_query"
        )
        is_finite = forall(
            "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
        )
        df = df.filter(
            col("id").isNotNull()
            & is_finite
            & exists("vector", lambda value: value != 0)
        )
        return first_per_key(df, "id", col("vector"))

    return clean_points(vectors, False).union(clean_points(queries, True))


def _compute_vector_stats(points: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, the maximum dimension of any point and the maximum norm of a non-query vector."""
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )
    agg_exprs = (
        "count_if(NOT is_query)",
        "coalesce(max(size(vector)), 1)",
        f"max(if(is_query, 0, {norm_expr}))",
    )
    return points.selectExpr(*agg_exprs).first()


def _sample_points(points: DataFrame, sample_size: int, seed: int = 0) -> pa.Table:
    return points.orderBy(xxhash64("id", lit(seed))).limit(sample_size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_curve_positions(
    points: DataFrame, projections: HilbertProjections, dim: int, workspace: Workspace
) -> DataFrame:
    """Return each point's position (``place``) on each ``curve``: the number of non-query vectors before it.

    Equal keys are ordered with queries first, then by ascending id. This puts a query next to the duplicates that
    win the tie-break, and lets a large group of duplicates span as many partitions as it needs.
    """

    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        keys = projections.keys(
            _to_matrix(vectors, dim), is_query.to_numpy(zero_copy_only=False)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keyed = points.select(
        "id",
        "is_query",
        arrow_udf(compute_keys, "array<long>")("vector", "is_query").alias("keys"),
    )
    keyed = workspace.table(keyed).select(
        "id", "is_query", posexplode("keys").alias("curve", "key")
    )
    sort_cols = (col("key"), desc("is_query"), col("id"))
    partitioned = workspace.table(
        keyed.repartitionByRange("curve", *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )

    is_vector = (~col("is_query")).cast("long")
    partition_sizes = partitioned.groupBy("curve", "range").agg(
        F.sum(is_vector).alias("size")
    )
    offsets = partition_sizes.selectExpr(
        "curve",
        "range",
        "sum(size) OVER (PARTITION BY curve ORDER BY range) - size AS start",
    )
    running_window = (
        Window.partitionBy("curve", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed = partitioned.withColumn(
        "before", F.sum(is_vector).over(running_window) - is_vector
    ).join(offsets, ["curve", "range"])
    return indexed.selectExpr("id", "is_query", "curve", "start + before AS place")


def _exact_neighbours(
    points: DataFrame, dim: int, k: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return the exact top ``k`` for a sample of the queries. The sample is bounded and is sent to every task."""
    query_sample = _sample_points(points.filter("is_query"), sample_size, seed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                query_sample, pa.table(batch), dim, k
            ).to_batches()

    return _rank_top_k(
        points.filter("NOT is_query").mapInArrow(search_partition, _MATCHES_SCHEMA), k
    )


def _estimate_window_size(
    ground_truth: DataFrame, positions: DataFrame, target_recall: float
) -> int:
    """Estimate the window size per side needed for ``target_recall``, using each true neighbour's closest curve."""
    query_positions, vector_positions = (
        positions.filter(cond).select("id", "curve", "place")
        for cond in ("is_query", "NOT is_query")
    )
    # Both broadcasts are bounded by (sampled queries * k * curves) rows.
    pairs = query_positions.toDF("query_id", "curve", "own").join(
        broadcast(ground_truth), "query_id"
    )
    pairs = vector_positions.toDF("vec_id", "curve", "other").join(
        broadcast(pairs), ["vec_id", "curve"]
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("other") - col("own"))).alias("gap")
    )
    return gaps.agg(ceil(percentile("gap", target_recall))).first()[0] or 0


def _assign_blocks(
    positions: DataFrame, window_size: int, num_vectors: int, workspace: Workspace
) -> DataFrame:
    """Assign each vector to one ``block`` per curve and each query to every block its window overlaps.

    Blocks with many queries are salted to limit skew: their vectors are replicated to every salt value (``lane``)
    and their queries are hashed across those values.
    """
    block_size = min(max(window_size // 2, 32), BLOCK_ROWS)
    block_range = f"sequence(greatest(place - {window_size}, 0) DIV {block_size}, least(place + {window_size}, {num_vectors - 1}) DIV {block_size})"
    query_blocks = positions.filter("is_query").selectExpr(
        "id", "is_query", "curve", f"explode({block_range}) AS block"
    )
    vector_blocks = positions.filter("NOT is_query").selectExpr(
        "id", "is_query", "curve", f"place DIV {block_size} AS block"
    )
    salt_counts = workspace.table(
        query_blocks.groupBy("curve", "block").agg(
            ceil(count("*") / BLOCK_ROWS).alias("lanes")
        )
    )
    salt_expr = "explode(if(is_query, array(pmod(xxhash64(id), lanes)), sequence(0, lanes - 1))) AS lane"
    return (
        query_blocks.union(vector_blocks)
        .join(salt_counts, ["curve", "block"])
        .selectExpr("id", "is_query", "curve", "block", salt_expr)
    )


def _top_k_matches(queries: pa.Table, vectors: pa.Table, dim: int, k: int) -> pa.Table:
    """Return the top ``k`` vectors for each query by inner product.

    A matrix product selects every candidate within floating-point error of the top ``k``. Their scores are then
    recomputed by summing in component order, so that a pair gets the same score in every block.
    """
    query_matrix = _to_matrix(queries["vector"], dim)
    vector_matrix = _to_matrix(vectors["vector"], dim)
    query_ids = queries["id"].to_numpy()
    vector_ids = vectors["id"].to_numpy()
    matches = [(query_ids[:0], vector_ids[:0], np.zeros(0))]
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max(initial=0)
    )
    for start in range(0, len(query_matrix) if len(vector_matrix) else 0, _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        is_not_self = query_ids[chunk, None] != vector_ids
        approx_scores = np.where(
            is_not_self, query_matrix[chunk] @ vector_matrix.T, -np.inf
        )
        kth_index = max(0, len(vector_matrix) - k)
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index]
            - tolerance[chunk]
        )
        rows, columns = np.nonzero(is_not_self & ~(approx_scores < threshold[:, None]))
        scores = np.zeros(len(rows))
        for query_component, vector_component in zip(
            query_matrix[chunk].T, vector_matrix.T
        ):
            scores += query_component[rows] * vector_component[columns]
        order = np.lexsort((vector_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append(
            (query_ids[chunk][rows[top_k]], vector_ids[columns[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's distinct matches and keep the top ``k``. Tasks keep only their local top ``k`` before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
