"""URL filtering with explicit rules, falling back to the likelihood ratio of two character language models."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from custody_ledger.llm.char_models import (
    MAX_MODEL_GRAMS,
    Model,
    count_ngrams,
    build_unpruned_models,
    with_cross_entropies,
    witten_bell,
)
from custody_ledger.llm.columns import unique_column_name
from custody_ledger.llm.staging import Workspace
from custody_ledger.llm.training import fit_logistic

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5
# Cap per-character surprisal: a character that is unlikely under both models carries no signal, but the
# larger model would penalize it far more.
_MAX_BITS = 8
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Language models for allowed and blocked URLs, with coefficients that map their log ratio to log-odds."""

    models: tuple[Model, ...]
    slope: float
    intercept: float


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. The host follows the first ``://`` and has its ASCII
    letters lowercased. Host and path are empty for a null URL or one without ``://``. Among rules of equal
    length, block rules take precedence.
    """
    url = coalesce(col("url"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_PATH_PATTERN, 2)}
    )
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(
    labeled_urls: DataFrame,
    order: int = 6,
    min_context_count: int = 10,
    max_grams: int = MAX_MODEL_GRAMS,
) -> UrlModel:
    """Fit one variable-order Markov model per ``verdict`` on the labeled ``url`` values.

    For calibration, a fifth of the URLs is held out and scored by models trained on the rest, and a logistic
    regression is fitted to the histogram of those scores. If either class has no examples, the model gives
    every URL a block probability of zero. Above ``max_grams``, the n-grams are joined instead of broadcast,
    which is slower but gives the same scores.
    """
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    examples = labeled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = examples.select("verdict", is_held_out, _normalize_url()).toDF(
        "label", "held_out", "text"
    )

    def build_model_pair(counts: DataFrame) -> tuple[Model, ...]:
        models = build_unpruned_models(
            witten_bell(counts, order, min_context_count), order, max_grams
        )
        return (models[ALLOW], models[BLOCK]) if len(models) == 2 else ()

    with Workspace(labeled_urls.sparkSession) as workspace:
        counts = workspace.table(count_ngrams(examples, order))
        models = build_model_pair(counts)
        calibration_models = build_model_pair(counts.filter("NOT held_out"))
    if not models:
        return UrlModel((), 0.0, -np.inf)
    scored = _with_log_ratio(
        examples.filter("held_out"), col("text"), calibration_models
    )
    # Per-character surprisal is capped, so the histogram has a bounded number of bins and is safe to collect.
    histogram = scored.groupBy(F.round("log_ratio", 2), col("label") == BLOCK).count()
    log_ratios, is_blocked, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if not calibration_models or len(set(is_blocked)) < 2:
        return UrlModel(models, 1.0, 0.0)
    return UrlModel(
        models, *fit_logistic(log_ratios, is_blocked, counts, ridge=0.01).tolist()
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``apply_url_rules`` columns, the models' ``log_ratio`` and the calibrated ``block_chance``.

    ``log_ratio`` is the full URL's cross-entropy under the allow model minus that under the block model, in
    bits per character. A URL that matches no rule is blocked if its ``block_chance`` exceeds ``threshold`` or
    it has no host (e.g. a null or empty URL). By default the model is trained on the URLs labeled by the
    rules. Rows are classified independently, so duplicates get the same result. Input columns with the same
    names as the added ones are overwritten, and empty input gives empty output.
    """
    with_rules = apply_url_rules(pages, rules)
    model = model or fit_url_model(with_rules)
    block_prob = 1 / (1 + exp(-(col("log_ratio") * model.slope + model.intercept)))
    prediction = when((block_prob > threshold) | (col("host") == ""), BLOCK).otherwise(
        ALLOW
    )
    scored = _with_log_ratio(with_rules, _normalize_url(), model.models)
    return scored.withColumns(
        {"block_chance": block_prob, "verdict": coalesce("verdict", prediction)}
    )


def _normalize_url() -> Column:
    """Return the model input: the lowercased URL without its scheme or control characters."""
    return regexp_replace(
        lower(coalesce(col("url"), lit(""))), r"^[a-z]*://|\p{Cc}", ""
    )


def _with_log_ratio(df: DataFrame, url: Column, models: Sequence[Model]) -> DataFrame:
    entropies_col = unique_column_name(df, "entropies")
    log_ratio = coalesce(get(entropies_col, 0) - get(entropies_col, 1), lit(0.0))
    scored = with_cross_entropies(df, entropies_col, url, models, _MAX_BITS)
    return scored.withColumn("log_ratio", log_ratio).drop(entropies_col)
