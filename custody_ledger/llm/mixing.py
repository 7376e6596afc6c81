"""Corpus resampling to target domain weights under soft domain membership, using only built-in Spark functions.

A naive Bayes classifier trained on a labelled table assigns each document posteriors ``p`` over the domains.
A document with ``t`` tokens sampled at rate ``r`` contributes an expected ``r * t * p[d]`` tokens to domain
``d``. The rates are fitted by projected gradient descent to minimise the squared error against the target
totals, with one aggregation over the documents per step. Tokens are whitespace-separated words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from custody_ledger.llm.columns import let, unique_column_name, text_or_empty, words
from custody_ledger.llm.staging import Workspace, materialize_for_app
from custody_ledger.llm.training import sample_ids, sample_texts

MAX_TRAINING_ROWS = 20_000
# The classifier is broadcast; these two limits cap its size at 32 MB.
MAX_DOMAINS = 64
WORD_BUCKETS = 65_536
# Words are not independent, so the log-likelihood of a longer text is scaled down to this effective word count.
EVIDENCE_WORDS = 8

_SMOOTHING = 0.5
_MAX_STEPS, _STEPS_PER_TABLE = 300, 20
_TOLERANCE = 1e-4
# With soft membership, exhausting one domain also pulls in tokens from others, so the default total leaves headroom.
_HEADROOM = 0.95


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model storing an array of log-likelihoods per word ``bucket``, ordered like ``domains``."""

    domains: tuple[str, ...]
    likelihoods: DataFrame


def fit_domain_classifier(
    labelled: DataFrame, domain_col: str, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Train a classifier to predict ``domain_col`` from ``text``, on up to ``max_rows`` rows with an ID and domain."""
    ids = labelled.select(
        "doc_id", col(domain_col).cast("string").alias("domain")
    ).filter("domain IS NOT NULL")
    sample = sample_texts(labelled, sample_ids(ids, max_rows))
    tokens = sample.select("domain", explode(words(text_or_empty())).alias("word"))
    with Workspace(labelled.sparkSession) as workspace:
        counts = workspace.table(
            tokens.groupBy("domain", _word_bucket().alias("bucket")).count()
        )
        totals = dict(
            counts.groupBy("domain")
            .sum("count")
            .orderBy("domain")
            .take(MAX_DOMAINS + 1)
        )
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"{domain_col} has more than {MAX_DOMAINS} values")
        # Normalise counts to equal domain sizes before smoothing, so that unseen words favour no domain.
        mean_size = sum(totals.values()) / max(1, len(totals))
        scaled_counts = [
            F.sum(when(col("domain") == name, col("count")).otherwise(0))
            * (mean_size / total)
            for name, total in totals.items()
        ]
        log_likelihoods = array(
            *(log((count + _SMOOTHING) / _SMOOTHING) for count in scaled_counts)
        ).cast("array<double>")
        return DomainClassifier(
            tuple(totals),
            materialize_for_app(
                counts.groupBy("bucket").agg(log_likelihoods.alias("logs"))
            ),
        )


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, the ``posteriors`` by domain, the fitted ``rate`` and the sampled number of ``copies``.

    Rates lie between 0 and ``max_rate``. ``targets`` holds relative weights: classifier domains missing from it
    get weight 0, and weights of unknown domains are redistributed. If no classifier domain has a weight, the mix
    is unchanged. ``total_tokens`` defaults to just under the total that the scarcest domain can support. Infeasible
    targets are approximated as closely as possible. ``copies`` is the rate stochastically rounded by a seeded hash.

    A null or empty text has no tokens and uniform posteriors. Rows with the same ID and text are all counted,
    and get the same rate and copies. IDs and other columns may be null. Existing columns with the output names
    are replaced. Empty input produces empty output.
    """
    if min(targets.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "targets must not be negative, and the highest rate must be positive"
        )
    with Workspace(docs.sparkSession) as workspace:
        posteriors_df = workspace.table(_compute_domain_posteriors(docs, classifier))
        weights = [targets.get(domain, 0.0) for domain in classifier.domains]
        rates_df = materialize_for_app(
            _fit_rates(posteriors_df, weights, total_tokens, max_rate, workspace)
        )

    uniform_draw = pmod(xxhash64("row", lit(seed)), lit(1 << 40)) / (1 << 40)
    output_cols = {
        "n_tokens": col("n_tokens"),
        "posteriors": map_from_arrays(
            lit(list(classifier.domains)).cast("array<string>"), "posteriors"
        ),
        "rate": col("rate"),
        "copies": floor(col("rate") + uniform_draw).cast("int"),
    }
    key_col = unique_column_name(docs, "row")
    mix_col = unique_column_name(docs, "mix")
    rates_df = rates_df.select(
        col("row").alias(key_col),
        struct(*(v.alias(name) for name, v in output_cols.items())).alias(mix_col),
    )
    joined = docs.withColumn(key_col, _row_key()).join(rates_df, key_col)
    return joined.withColumns({name: col(mix_col)[name] for name in output_cols}).drop(
        key_col, mix_col
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times."""
    temp_col = unique_column_name(df, "copy")
    return df.withColumn(temp_col, explode(array_repeat(lit(0), "copies"))).drop(
        temp_col
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(WORD_BUCKETS))


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Compute ``n_tokens``, ``posteriors`` and ``mass`` (total tokens across duplicates) for each distinct ``row``."""
    tokenized = docs.select(
        _row_key().alias("row"), words(text_or_empty()).alias("words")
    )
    tokens = tokenized.select("row", posexplode_outer("words").alias("place", "word"))
    tokens = tokens.withColumn("bucket", when(col("word").isNotNull(), _word_bucket()))
    token_count = F.count("place")
    row_count = count_if(coalesce(col("place"), lit(0)) == 0)
    scale = EVIDENCE_WORDS / greatest(token_count, row_count * EVIDENCE_WORDS)
    logits = [
        F.sum(coalesce(col("logs")[k], lit(0.0))) * scale
        for k in range(len(classifier.domains))
    ]
    scored = tokens.join(broadcast(classifier.likelihoods), "bucket", "left").groupBy(
        "row"
    )
    logits = array(*logits).cast("array<double>")
    scored = scored.agg(
        token_count.alias("mass"), row_count.alias("repeats"), logits.alias("logs")
    )
    exp_logits = transform("logs", lambda logit: exp(logit - array_max("logs")))
    posteriors = let(
        exp_logits, lambda values: transform(values, lambda x: x / _array_sum(values))
    )
    return scored.select(
        "row",
        "mass",
        expr("mass DIV repeats AS n_tokens"),
        posteriors.alias("posteriors"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _fit_rates(
    posteriors_df: DataFrame,
    weights: list[float],
    total_tokens: float | None,
    max_rate: float,
    workspace: Workspace,
) -> DataFrame:
    """Add the ``rate`` that minimises the sum over domains of ``(expected - target) ** 2 / available``.

    With rates weighted by token count, the loss has curvature at most 1, so a step size of 1 always descends.
    Each step updates a rate by the dot product of its posteriors and a shared gradient vector, so recent steps
    are replayed in a column expression and the rates are materialized only every ``_STEPS_PER_TABLE`` steps.
    """

    def compute_expected_tokens(df: DataFrame) -> list[float]:
        sums = (
            F.sum(col("rate") * col("mass") * col("posteriors")[k])
            for k in range(len(weights))
        )
        return [value or 0.0 for value in df.agg(F.count("*"), *sums).first()[1:]]

    available = compute_expected_tokens(posteriors_df.withColumn("rate", lit(1.0)))
    weights = [
        weight if supply > 0 else 0.0 for weight, supply in zip(weights, available)
    ]
    if not any(weights):
        return posteriors_df.withColumn("rate", lit(min(1.0, max_rate)))
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        total_tokens = (
            _HEADROOM
            * max_rate
            * min(supply / share for supply, share in zip(available, shares) if share)
        )

    base_df = rates_df = posteriors_df.withColumn(
        "rate", lit(float(min(max_rate, total_tokens / sum(available))))
    )
    pending_gradients, prev_loss = [], float("inf")
    for _ in range(_MAX_STEPS):
        residuals = [
            tokens - share * total_tokens
            for tokens, share in zip(compute_expected_tokens(rates_df), shares)
        ]
        gradient = [
            residual / supply if supply else 0.0
            for residual, supply in zip(residuals, available)
        ]
        loss = sum(residual * grad for residual, grad in zip(residuals, gradient))
        if (
            max(map(abs, residuals)) <= _TOLERANCE * total_tokens
            or loss > (1 - _TOLERANCE) * prev_loss
        ):
            break
        # Round the gradient so that floating-point summation order across tasks does not affect the rates.
        pending_gradients = [*pending_gradients, [round(grad, 10) for grad in gradient]]
        prev_loss = loss
        rates_df = base_df.withColumn(
            "rate", _apply_gradient_steps(pending_gradients, max_rate)
        )
        if len(pending_gradients) == _STEPS_PER_TABLE:
            base_df = rates_df = workspace.table(rates_df)
            pending_gradients = []
    return rates_df


def _apply_gradient_steps(gradients: list[list[float]], max_rate: float) -> Column:
    def apply_step(rate: Column, gradient: Column) -> Column:
        delta = _array_sum(
            zip_with("posteriors", gradient, lambda posterior, grad: posterior * grad)
        )
        return least(greatest(rate - delta, lit(0.0)), lit(float(max_rate)))

    return aggregate(array(*map(lit, gradients)), col("rate"), apply_step)
