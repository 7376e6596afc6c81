"""Bounded sampling of training data, and logistic regression for calibrating raw scores to probabilities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from custody_ledger.llm.columns import first_per_key


def sample_texts(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Join each row of ``ids_df`` to one ``text`` from ``docs``. The caller must keep it small enough to broadcast."""
    joined_df = (
        docs.select("doc_id", "text")
        .join(broadcast(ids_df), "doc_id")
        .withColumn("row", struct(*ids_df.columns))
    )
    return first_per_key(joined_df, "row", xxhash64("text")).drop("row")


def sample_ids(ids_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows, selected by a hash of ``doc_id``."""
    return (
        ids_df.filter("doc_id IS NOT NULL")
        .distinct()
        .orderBy(xxhash64("doc_id"), *ids_df.columns)
        .limit(max_rows)
    )


def get_labelled_ids(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ids in ``docs`` with a non-null ``label_col``, and a ``label`` that is true if any value is 1."""
    labels_by_id = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    return labels_by_id.agg(F.max(col(label_col).cast("int") == 1).alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method with line search. Return coefficients, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    return fit_logistic_in_blocks(
        lambda block_fn: block_fn(design, targets, weights), design.shape[1], ridge
    )


def fit_logistic_in_blocks(
    sum_over_blocks: Callable[[Callable], np.ndarray],
    num_coefficients: int,
    ridge: float,
) -> np.ndarray:
    """Blockwise ``fit_logistic``: ``sum_over_blocks(fn)`` must sum ``fn(design, targets, weights)`` over all blocks."""
    penalty = np.append(np.full(num_coefficients - 1, ridge), 1e-3)

    def compute_loss(candidate: np.ndarray) -> float:
        def compute_block_loss(
            design: np.ndarray, targets: np.ndarray, weights: np.ndarray
        ) -> float:
            logits = design @ candidate
            return weights @ (np.logaddexp(0, logits) - targets * logits)

        return sum_over_blocks(compute_block_loss) + penalty @ candidate**2 / 2

    def compute_hessian_and_gradient(
        design: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (weights * probabilities * (1 - probabilities)) @ design
        return np.vstack([hessian, design.T @ (weights * (probabilities - targets))])

    coefficients = np.zeros(num_coefficients)
    for _ in range(50):
        derivatives = sum_over_blocks(compute_hessian_and_gradient)
        step = np.linalg.solve(
            derivatives[:-1] + np.diag(penalty),
            derivatives[-1] + penalty * coefficients,
        )
        while np.abs(step).max() > 1e-6 and compute_loss(
            coefficients - step
        ) > compute_loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() <= 1e-6:
            break
    return coefficients
