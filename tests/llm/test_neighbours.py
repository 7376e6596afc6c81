"""Test Hilbert curve indexing, and compare the approximate nearest-neighbour search built on it with brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from custody_ledger.llm import queries
from custody_ledger.llm.curves import hilbert_index
from custody_ledger.llm.neighbours import measure_recall, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_sorted_tuples


def table(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def validate_and_compute_recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores, with every 20th vector as a query, and return recall@k against brute force."""
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    rows = to_sorted_tuples(neighbours_df.drop("window"))
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, k + 1)))
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        math.isclose(score, scores[query, neighbour], rel_tol=1e-12)
        for query, _, neighbour, score in rows
    )
    ground_truth = {
        (query, neighbour)
        for query in query_ids
        for neighbour in np.argsort(-scores[query].round(9), kind="stable")[:k]
    }
    return len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in rows}
    ) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_small_window_gives_high_recall_on_clustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(100, 32))[rng.integers(100, size=4_000)]
    vectors = (
        (centres + 0.1 * rng.normal(size=centres.shape))
        * rng.uniform(0.9, 1.1, (4_000, 1))
    ).astype(np.float32)
    embeddings_df = table(spark, list(enumerate(vectors)))
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10
    )
    assert (
        measure_recall(
            result, embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10
        )
        == validate_and_compute_recall(result, vectors, 10)
        >= 0.93
    )
    assert result.first().window < 100


def test_splits_large_duplicate_group_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr("custody_ledger.llm.neighbours.BLOCK_ROWS", 4)
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::2] = vectors[0]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    embeddings_df = table(spark, list(enumerate(vectors)))
    assert (
        validate_and_compute_recall(
            nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 5
            ),
            vectors,
            5,
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [-1, 0]),
        (2, [3]),
        (3, [1, 1]),
        (3, [5, 5]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings_df = with_conflicting_columns(table(spark, rows), "id", "score", "rank")
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert to_sorted_tuples(result.drop("window")) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -1.0),
    ]
    for subset in ([], rows[:1]):
        empty_result = nearest_neighbours(
            table(spark, subset), table(spark, subset), 20
        )
        assert empty_result.count() == 0 and empty_result.dtypes == result.dtypes


def test_recall_on_sample_data(spark, data_root):
    rows = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(rows["embedding"].to_pylist(), np.float32)
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, str(data_root / "sf0.1")), vectors, 20
        )
        >= 0.95
    )
