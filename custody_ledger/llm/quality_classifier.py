"""Quality classifier trained by positive-unlabelled (PU) learning on trusted and unlabelled texts.

No negative examples are needed. The class prior, the fraction of good texts among the unlabelled, comes from
best-bin estimation (Garg et al., 2021). It allows an unbiased estimate of the negative-class risk from the two
samples, and the model minimises the total risk with that term kept non-negative (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, min_by, xxhash64

from custody_ledger.llm.batches import map_texts
from custody_ledger.llm.quality_rules import STOP_WORDS
from custody_ledger.llm.staging import Workspace
from custody_ledger.llm.training import fit_logistic_in_blocks, sample_ids, sigmoid

MAX_TRAINING_ROWS = 20_000

# Byte classes whose frequencies are used as features: uppercase letters, digits, newlines and punctuation groups.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&",
    "<>{}[]=_/\\@~^+",
    "'\"()-",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_NUM_FEATURES = len(_BYTE_CLASSES) + 8

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 2e-5
# Above this row count, features are not collected to the driver and every aggregation runs as a Spark job.
_COLLECTED_ROWS = 500_000


@dataclass(frozen=True)
class FeatureRows:
    """A local or distributed matrix of ``count`` feature rows. ``total`` sums a function over its row blocks."""

    count: int
    total: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

    @classmethod
    def of_array(cls, rows: np.ndarray) -> FeatureRows:
        blocks = np.array_split(rows, len(rows) // 4_096 + 1)
        return cls(len(rows), lambda agg_fn: sum(map(agg_fn, blocks)))

    @classmethod
    def of_table(cls, df: DataFrame) -> FeatureRows:
        count = df.count()
        if count <= _COLLECTED_ROWS:
            return cls.of_array(
                _to_feature_matrix(
                    df.orderBy("doc_id", "text_hash").select("features").toArrow()
                )
            )

        def sum_blocks(agg_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            zero = np.asarray(agg_fn(np.zeros((0, _NUM_FEATURES))), float)

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                sums = sum(
                    (agg_fn(_to_feature_matrix(batch)) for batch in batches), zero
                )
                yield pa.record_batch([pa.array([np.ravel(sums)])], ["sums"])

            partial_sums = (
                df.select("features")
                .mapInArrow(sum_partition, "sums array<double>")
                .toArrow()["sums"]
            )
            return sum(
                (
                    partial.values.to_numpy().reshape(zero.shape)
                    for partial in partial_sums
                ),
                zero,
            )

        return cls(count, sum_blocks)

    def mean(self, agg_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return self.total(agg_fn) / self.count


@dataclass(frozen=True)
class QualityModel:
    """A linear model on ``style_features``, with the estimated fraction of good unlabelled texts as ``prior``."""

    weights: np.ndarray
    bias: float
    prior: float


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model with the documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled.

    At most ``max_rows`` positives are used. The unlabelled set is deduplicated by id and text. If there are no
    trusted documents, the model scores every non-blank text 0.5.
    """

    def extract_features(texts: list[str]) -> pa.Array:
        return pa.array(map(style_features, texts), pa.list_(pa.float64()))

    featurized = docs.select(
        "doc_id",
        xxhash64("text"),
        map_texts(col("text"), extract_features, "array<double>"),
    )
    with Workspace(docs.sparkSession) as workspace:
        features_df = workspace.table(
            featurized.toDF("doc_id", "text_hash", "features").distinct()
        )
        positive_ids = sample_ids(
            features_df.select("doc_id").join(
                trusted.select("doc_id"), "doc_id", "semi"
            ),
            max_rows,
        )
        positives_by_id = features_df.join(broadcast(positive_ids), "doc_id").groupBy(
            "doc_id"
        )
        positives = (
            positives_by_id.agg(min_by("features", "text_hash").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        return fit_positive_unlabelled(
            _to_feature_matrix(positives), FeatureRows.of_table(features_df)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, higher for texts that resemble the trusted ones.

    Only ``text`` is read, without truncation. Null, empty or blank text scores 0. Duplicate rows get the same score,
    an existing ``score`` column is overwritten and empty input returns an empty result.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        features = np.array([style_features(text) for text in texts])
        return pa.array(
            sigmoid((features * model.weights).sum(axis=1) + model.bias)
            * features.any(axis=1)
        )

    return docs.withColumn("score", map_texts(col("text"), score_batch, "double"))


def style_features(text: str) -> np.ndarray:
    """Return topic-independent style features for a text, or all zeros if it has no words."""
    data = text.encode()
    tokens = data.lower().split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    if not tokens:
        return np.zeros(_NUM_FEATURES)
    # Smooth the denominators to shrink ratios towards 0 for very short texts, which provide little evidence.
    smoothed_bytes = len(data) + 20
    smoothed_tokens = len(tokens) + 3
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / smoothed_bytes
    )
    text_stats = (
        math.log(smoothed_tokens),
        math.log1p(sum(map(len, tokens)) / smoothed_tokens),
        sum(map(_STOP_WORDS.__contains__, tokens)) / smoothed_tokens,
        sum(map(operator.eq, tokens, tokens[1:])) / smoothed_tokens,
        (len(tokens) - len(set(tokens))) / smoothed_tokens,
        (len(tokens) - 1 - len(set(zip(tokens, tokens[1:])))) / smoothed_tokens,
        (len(lines) - len(set(lines))) / len(lines),
        max(0, len(data) - len(zlib.compress(data, 1))) / smoothed_bytes,
    )
    return np.concatenate([byte_ratios, text_stats])


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray | FeatureRows
) -> QualityModel:
    """Estimate the class prior, then minimise the non-negative PU risk starting from that estimate's threshold."""
    if isinstance(unlabelled, np.ndarray):
        unlabelled = FeatureRows.of_array(unlabelled)
    if not len(positives) or not unlabelled.count:
        return QualityModel(np.zeros(positives.shape[1]), 0.0, 0.5)
    mean = unlabelled.mean(lambda rows: rows.sum(axis=0))
    scale = (
        np.sqrt(unlabelled.mean(lambda rows: np.square(rows - mean).sum(axis=0))) + 0.01
    )

    def to_design_matrix(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([(rows - mean) / scale, np.ones(len(rows))])

    x_positive = to_design_matrix(positives)
    x_unlabelled = FeatureRows(
        unlabelled.count,
        lambda agg_fn: unlabelled.total(lambda rows: agg_fn(to_design_matrix(rows))),
    )

    def sum_training_blocks(agg_fn: Callable) -> np.ndarray:
        unlabelled_sum = x_unlabelled.total(
            lambda rows: agg_fn(rows, np.zeros(len(rows)), np.ones(len(rows)))
        )
        return (
            agg_fn(x_positive, np.ones(len(x_positive)), np.ones(len(x_positive)))
            + unlabelled_sum
        )

    direction = np.append(
        fit_logistic_in_blocks(sum_training_blocks, x_positive.shape[1], ridge=10)[:-1],
        0,
    )
    direction *= 3 / (
        math.sqrt(x_unlabelled.mean(lambda rows: np.square(rows @ direction).sum()))
        + 1e-9
    )
    prior, threshold = estimate_prior(x_positive, x_unlabelled, direction)
    *weights, bias = _minimise_risk(
        FeatureRows.of_array(x_positive),
        x_unlabelled,
        prior,
        np.append(direction[:-1], 1 - threshold),
    )
    weights = np.array(weights) / scale
    return QualityModel(weights, float(bias - mean @ weights), prior)


def estimate_prior(
    positives: np.ndarray, unlabelled: FeatureRows, direction: np.ndarray
) -> tuple[float, float]:
    """Return the estimated fraction of positives among the unlabelled rows and the score threshold used.

    At a threshold that almost no negatives reach, the prior is the fraction of unlabelled rows that reach it divided
    by the fraction of positives that do. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    # Round scores so that identical rows reach the same thresholds regardless of the block they are scored in.
    thresholds = np.unique((positives @ direction).round(9))

    def count_at_or_above(rows: np.ndarray) -> np.ndarray:
        return len(rows) - np.searchsorted(
            np.sort((rows @ direction).round(9)), thresholds
        )

    positive_rates = count_at_or_above(positives) / len(positives)
    unlabelled_rates = unlabelled.mean(count_at_or_above)
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * count))
        for count in (len(positives), unlabelled.count)
    )
    best_index = np.argmin((unlabelled_rates + error_bound) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best_index] / positive_rates[best_index], 0.01, 1)
    ), float(thresholds[best_index])


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["features"]).to_numpy().reshape(-1, _NUM_FEATURES)


def _minimise_risk(
    positives: FeatureRows,
    unlabelled: FeatureRows,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the sigmoid loss with Adam. When the negative-class risk falls below 0, the step raises it instead."""

    def compute_mean_score_and_grad(
        rows: FeatureRows, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        def sum_block(design_matrix: np.ndarray) -> np.ndarray:
            scores = sigmoid(design_matrix @ weights)
            return np.append(scores.sum(), scores * (1 - scores) @ design_matrix)

        means = rows.mean(sum_block)
        return means[0], means[1:]

    weights, first_moment, second_moment = initial_weights, 0.0, 0.0
    for step in range(1, _STEPS + 1):
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            compute_mean_score_and_grad(positives, weights),
            compute_mean_score_and_grad(unlabelled, weights),
        )
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient = gradient + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient @ gradient
        step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - 0.9**step)
        weights = weights - step_size * first_moment / (
            math.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        )
    return weights
