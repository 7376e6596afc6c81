"""Interpolated character n-gram language models, trained in Spark and scored with in-memory lookups or joins.

Every model has the form ``P(c | context) = mass(context c) + backoff(context) * P(c | shorter context)``,
where ``backoff`` is one minus the context's total stored mass. Smoothing methods differ only in the masses.
Models too large to broadcast stay in a table and produce the same scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sha2,
    when,
)

from custody_ledger.llm.batches import (
    code_points,
    decode_texts,
    factorize,
    map_texts,
    iter_slices,
)
from custody_ledger.llm.columns import unique_column_name
from custody_ledger.llm.staging import Workspace, materialize_for_app

# Models whose combined n-gram count exceeds this limit are scored with joins.
MAX_MODEL_GRAMS = 1_000_000
# Base probability of a character, used when no context matches.
UNSEEN_CHAR_PROB = 1 / 65_536
# Start-of-text padding. Input texts must not contain this character or NUL.
START_CHAR = "\x02"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class HashLookup:
    """Mapping from 64-bit hashes to numeric values, backed by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> HashLookup:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharModel:
    order: int
    gram_mass: HashLookup
    context_mass: HashLookup

    @classmethod
    def of_masses(
        cls, grams: Sequence[str], masses: np.ndarray, order: int
    ) -> CharModel:
        reversed_grams = (
            np.array([gram[::-1] for gram in grams], f"<U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        gram_keys = _suffix_hashes(reversed_grams)[:, -1]
        context_keys = _suffix_hashes(reversed_grams[:, 1:])[:, -1]
        return cls(
            order,
            HashLookup.of_sums(gram_keys, masses),
            HashLookup.of_sums(context_keys, masses),
        )

    def chances(self, reversed_grams: np.ndarray) -> np.ndarray:
        """Return ``P(last character | context)`` for each n-gram, given as a row of code points in reverse order."""
        gram_hashes = _suffix_hashes(reversed_grams)
        context_hashes = _suffix_hashes(reversed_grams[:, 1:])
        probs = np.full(len(reversed_grams), UNSEEN_CHAR_PROB)
        for length in range(self.order):
            backoff = (1 - self.context_mass[context_hashes[:, length]]).clip(min=1e-15)
            probs = self.gram_mass[gram_hashes[:, length + 1]] + backoff * probs
        return probs


@dataclass(frozen=True)
class StoredModel:
    """Model for one label, backed by a shared ``masses`` table that persists for the application's lifetime."""

    order: int
    label: str
    masses: DataFrame


Model = CharModel | StoredModel


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the ``occurrences`` of each ``gram`` of length ``order`` in ``text``, by ``label`` and ``held_out``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices_by_group = defaultdict(list)
            for row_index, group in enumerate(
                zip(batch["label"].to_pylist(), batch["held_out"].to_pylist())
            ):
                indices_by_group[group].append(row_index)
            for group, row_indices in indices_by_group.items():
                texts = batch["text"].take(row_indices)
                for chunk in iter_slices(texts, _SLICE_BYTES):
                    reversed_grams, gram_ids = _distinct_ngrams(
                        decode_texts(texts[chunk]), order
                    )
                    grams = (
                        np.ascontiguousarray(reversed_grams[:, ::-1])
                        .view(f"<U{order}")
                        .ravel()
                    )
                    columns = [
                        *(pa.repeat(value, len(grams)) for value in group),
                        grams,
                        np.bincount(gram_ids),
                    ]
                    yield pa.record_batch(
                        columns, ["label", "held_out", "gram", "occurrences"]
                    )

    counts = examples.select("label", "held_out", "text").filter("text <> ''")
    counts = counts.mapInArrow(
        count_partition, "label string, held_out boolean, gram string, occurrences long"
    )
    return counts.groupBy("label", "held_out", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Compute interpolated Kneser-Ney masses (Chen and Goodman, 1998), with one discount per n-gram length.

    Lower-order n-grams use continuation counts: the number of distinct characters that precede them.
    """
    length = F.length("gram")
    weight = when(length == order, col("occurrences")).otherwise(col("predecessors"))
    grams = _count_all_orders(counts, order).withColumns(
        {"length": length, "weight": weight}
    )
    n1 = count_if(col("weight") == 1)
    n2 = count_if(col("weight") == 2)
    discounts = grams.groupBy("label", "length").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    mass = (col("weight") - col("discount")) / F.sum("weight").over(_context_window())
    return grams.join(discounts, ["label", "length"]).select(
        "label", "gram", "occurrences", mass.alias("mass")
    )


def witten_bell(counts: DataFrame, order: int, min_context_count: int) -> DataFrame:
    """Compute the masses of a variable-order Markov model with Witten-Bell smoothing.

    Non-empty contexts seen fewer than ``min_context_count`` times are pruned, so the order varies with the data.
    """
    n_tokens = F.sum("occurrences").over(_context_window())
    n_types = F.count("*").over(_context_window())
    grams = _count_all_orders(counts, order).withColumns(
        {"seen": n_tokens, "mass": col("occurrences") / (n_tokens + n_types)}
    )
    has_support = (col("seen") >= min_context_count) | (F.length("gram") == 1)
    return grams.filter(has_support).select("label", "gram", "occurrences", "mass")


def build_unpruned_models(
    masses: DataFrame, order: int, max_grams: int = MAX_MODEL_GRAMS
) -> dict[str, Model]:
    """Build one unpruned model per label: in memory up to ``max_grams`` n-grams in total, otherwise table-backed."""
    with Workspace(masses.sparkSession) as workspace:
        masses = workspace.table(masses.select("label", "gram", "mass"))
        model_sizes = dict(masses.groupBy("label").count().collect())
        if sum(model_sizes.values()) <= max_grams:
            return collect_models(masses, order)
        stored_masses = materialize_for_app(masses)
    return {
        label: StoredModel(order, label, stored_masses) for label in sorted(model_sizes)
    }


def collect_models(
    masses: DataFrame, order: int, max_grams: int | None = None
) -> dict[str, CharModel]:
    """Collect one in-memory model per label.

    If ``max_grams`` is given, each model is pruned to its most frequent n-grams to fit an equal share of that budget.
    """
    if max_grams is not None:
        masses = masses.withColumn("grade", floor(4 * log2("occurrences")))
        running_total = F.sum("count").over(
            Window.partitionBy("label").orderBy(desc("grade"))
        )
        sizes = (
            masses.groupBy("label", "grade").count().withColumn("count", running_total)
        )
        within_budget = sizes.filter(
            col("count") * sizes.select("label").distinct().count() <= max_grams
        )
        masses = masses.join(broadcast(within_budget), ["label", "grade"], "semi")
    mass_table = masses.select("label", "gram", "mass").toArrow()
    models = {}
    for label in sorted(mass_table["label"].unique().to_pylist()):
        label_table = mass_table.filter(pc.field("label") == label).sort_by("gram")
        models[label] = CharModel.of_masses(
            label_table["gram"].to_pylist(), label_table["mass"].to_numpy(), order
        )
    return models


def cross_entropies(
    text: Column, models: Sequence[CharModel], max_bits: float = np.inf
) -> Column:
    """Return an array of the full text's cross-entropy under each model, in bits per character (0 for empty text).

    The loss of each character is capped at ``max_bits``.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        reversed_grams, gram_ids = _distinct_ngrams(texts, models[0].order)
        lengths = np.array([len(text) for text in texts])
        non_empty = lengths > 0
        offsets = (np.cumsum(lengths) - lengths)[non_empty]
        entropies = np.zeros((len(texts), len(models)))
        for model_index, model in enumerate(models):
            losses = np.minimum(-np.log2(model.chances(reversed_grams)), max_bits)
            entropies[non_empty, model_index] = (
                np.add.reduceat(losses[gram_ids], offsets) / lengths[non_empty]
            )
        return pa.array(entropies.tolist(), pa.list_(pa.float64()))

    return (
        map_texts(text, score_batch, "array<double>", _SLICE_BYTES)
        if models
        else array().cast("array<double>")
    )


def with_cross_entropies(
    df: DataFrame,
    output_col: str,
    text: Column,
    models: Sequence[Model],
    max_bits: float = np.inf,
) -> DataFrame:
    """Add ``cross_entropies`` as ``output_col``. All models must come from one ``build_unpruned_models`` call."""
    if not models or isinstance(models[0], CharModel):
        return df.withColumn(output_col, cross_entropies(text, models, max_bits))
    key_col = unique_column_name(df, f"{output_col}_key")
    digest = sha2(text, 256)
    texts = df.select(
        digest.alias("label"), lit(False).alias("held_out"), text.alias("text")
    )
    with Workspace(df.sparkSession) as workspace:
        # Duplicates of a text scale all its counts by the same factor, so its mean loss is unaffected.
        counts = workspace.table(
            count_ngrams(texts, models[0].order).withColumnRenamed("label", key_col)
        )
        loss = least(-log2("chance"), lit(float(max_bits)))
        loss_by_model = array(
            *(F.max(when(col("label") == model.label, loss)) for model in models)
        )
        losses = workspace.table(
            _compute_probs_with_joins(counts, models, workspace)
            .groupBy("gram")
            .agg(loss_by_model.alias("costs"))
        )
        means = (
            F.sum(col("costs")[k] * col("occurrences")) / F.sum("occurrences")
            for k in range(len(models))
        )
        entropies = materialize_for_app(
            counts.join(losses, "gram")
            .groupBy(key_col)
            .agg(array(*means).alias(output_col))
        )
    scored = (
        df.withColumn(key_col, digest).join(entropies, key_col, "left").drop(key_col)
    )
    return scored.withColumn(output_col, coalesce(output_col, lit([0.0] * len(models))))


def _compute_probs_with_joins(
    counts: DataFrame, models: Sequence[StoredModel], workspace: Workspace
) -> DataFrame:
    """Compute the probability (``chance``) of each ``gram``'s last character per ``label``, shortest suffix first.

    Each iteration joins distinct suffixes, which bounds skew: no join key has more rows than there are code points.
    """
    masses = models[0].masses
    labels = explode(lit([model.label for model in models])).alias("label")
    context = expr("left(gram, length(gram) - 1)").alias("context")
    context_masses = workspace.table(
        masses.groupBy("label", context).agg(F.sum("mass").alias("taken"))
    )
    grams = workspace.table(counts.select("gram").distinct())
    probs = counts.sparkSession.range(1).select(labels, lit(""), lit(UNSEEN_CHAR_PROB))
    for length in range(1, models[0].order + 1):
        suffixes = grams.selectExpr(f"right(gram, {length}) AS gram").distinct()
        terms = suffixes.select(
            labels, "gram", context, expr("substring(gram, 2) AS shorter")
        )
        terms = terms.join(masses, ["label", "gram"], "left").join(
            context_masses, ["label", "context"], "left"
        )
        terms = terms.join(
            probs.toDF("label", "shorter", "lower"), ["label", "shorter"]
        )
        prob_sql = "coalesce(mass, 0D) + greatest(1 - coalesce(taken, 0D), 1e-15) * lower AS chance"
        probs = workspace.table(terms.selectExpr("label", "gram", prob_sql))
    return probs


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Count the ``occurrences`` and distinct ``predecessors`` of every suffix of the input n-grams."""
    exploded = counts.selectExpr("*", f"explode(sequence(0, {order - 1})) AS cut")
    by_suffix = exploded.groupBy(
        "label", expr("substring(gram, cut + 1)").alias("gram")
    )
    predecessors = count_distinct(expr("right(left(gram, cut), 1)"))
    return by_suffix.agg(
        F.sum("occurrences").alias("occurrences"), predecessors.alias("predecessors")
    )


def _context_window() -> Window:
    """Return a window partitioned by label and context. Each partition has at most one n-gram per code point."""
    return Window.partitionBy("label", expr("left(gram, length(gram) - 1)"))


def _hash_powers(count: int) -> np.ndarray:
    return np.array(
        [pow(_HASH_MULTIPLIER, k + 1, 1 << 64) for k in range(count)], np.uint64
    )


def _suffix_hashes(reversed_grams: np.ndarray) -> np.ndarray:
    """Return an array whose column ``k`` hashes each row's first ``k`` code points. Zero padding has no effect."""
    hashes = np.zeros((len(reversed_grams), reversed_grams.shape[1] + 1), np.uint64)
    np.cumsum(
        reversed_grams * _hash_powers(reversed_grams.shape[1]),
        axis=1,
        out=hashes[:, 1:],
    )
    return hashes


def _distinct_ngrams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as reversed code points, and the index of the n-gram ending at each character."""
    padding = START_CHAR * (order - 1)
    codes = code_points(padding + padding.join(texts))
    end_positions = np.flatnonzero(codes != ord(START_CHAR))
    hashes = np.zeros(len(codes), np.uint64)
    for lag, power in enumerate(_hash_powers(order)):
        hashes[lag:] += codes[: len(codes) - lag] * power
    gram_ids, unique_indices = factorize(hashes[end_positions])
    return codes[end_positions[unique_indices, None] - np.arange(order)], gram_ids
