"""Language identification with one interpolated Kneser-Ney character model per language."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    percentile_approx,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from custody_ledger.llm.char_models import (
    MAX_MODEL_GRAMS,
    Model,
    count_ngrams,
    kneser_ney,
    build_unpruned_models,
    with_cross_entropies,
)
from custody_ledger.llm.columns import (
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from custody_ledger.llm.staging import Workspace

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10
# Candidates for temperature scaling of the log-likelihood, needed because characters are not independent.
_TEMPERATURES = (1, 2, 4, 8, 16, 32, 64)
# Languages with fewer held-out texts than this fall back to the global rejection threshold.
_MIN_CALIBRATION_TEXTS = 50
# Margin added to the calibrated quantile, in bits per character, to allow for its estimation error.
_MARGIN = 0.25


@dataclass(frozen=True)
class LanguageIdentifier:
    models: dict[str, Model]
    limits: dict[str, float]
    temperature: float


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.01,
    max_grams: int = MAX_MODEL_GRAMS,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang``.

    Calibration models are trained on about 90% of the texts and evaluated on the held-out rest. This sets each
    language's rejection threshold, from the cross-entropy that only ``false_rejection_rate`` of its texts exceed,
    and the temperature that minimises log loss. The final models use all texts. No n-grams are pruned: models
    larger than ``max_grams`` in total are joined instead of broadcast, which is slower but gives the same scores.
    """
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    labelled = docs.filter("lang IS NOT NULL").filter(_has_letter())
    examples = labelled.select(
        col("lang").cast("string"), is_held_out, _normalize_letters()
    ).toDF("label", "held_out", "text")
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.table(count_ngrams(examples, order))
        calibration_models = build_unpruned_models(
            kneser_ney(counts.filter("NOT held_out"), order), order, max_grams
        )
        thresholds, temperature = _calibrate(
            examples.filter("held_out"), calibration_models, false_rejection_rate
        )
        models = build_unpruned_models(kneser_ney(counts, order), order, max_grams)
    return LanguageIdentifier(
        models,
        {lang: thresholds.get(lang, thresholds[None]) for lang in models},
        temperature,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each text's language, adding ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    The prediction is the language with the lowest cross-entropy, with ties broken alphabetically, and the score
    is its calibrated probability. A text is rejected if its cross-entropy exceeds that language's threshold.
    It keeps its prediction, but its score halves for every 0.25 bits above the threshold.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if the
    identifier has no models. The result depends only on the full ``text``, so duplicate rows get the same result.
    Existing columns with the output names are replaced. Empty input produces empty output.
    """
    entropies_col = unique_column_name(docs, "entropies")
    entropies = col(entropies_col)
    min_entropy = array_min(entropies)
    best_index = when(_has_letter(), array_position(entropies, min_entropy) - 1).cast(
        "int"
    )
    thresholds = array(*map(lit, identifier.limits.values())).cast("array<double>")
    excess_bits = greatest(min_entropy - get(thresholds, best_index), lit(0.0))
    probability = F.pow(
        2,
        -_log_loss_bits(
            entropies, min_entropy, length("text") / identifier.temperature
        ),
    )
    prediction = struct(
        coalesce(
            get(lit(list(identifier.models)), best_index), lit(UNDETERMINED)
        ).alias("lang_pred"),
        when(best_index.isNotNull(), probability * F.pow(2, -4 * excess_bits))
        .otherwise(0.0)
        .alias("score"),
        when(best_index.isNotNull(), min_entropy).alias("cross_entropy"),
        (best_index.isNull() | (excess_bits > 0)).alias("rejected"),
    )
    scored = with_cross_entropies(
        docs, entropies_col, _normalize_letters(), list(identifier.models.values())
    )
    return with_struct_fields(scored, prediction).drop(entropies_col)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_letters() -> Column:
    """Lowercase the text and collapse each run of characters other than letters and marks into one space."""
    return regexp_replace(
        lower(text_or_empty()), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " "
    )


def _log_loss_bits(entropies: Column, label_entropy: Column, scale: Column) -> Column:
    """Return the negative log2 of the softmax probability of the language with ``label_entropy``."""
    min_entropy = array_min(entropies)
    normalizer = aggregate(
        entropies, lit(0.0), lambda acc, x: acc + F.pow(2, (min_entropy - x) * scale)
    )
    return (label_entropy - min_entropy) * scale + log2(normalizer)


def _calibrate(
    examples: DataFrame, models: dict[str, Model], false_rejection_rate: float
) -> tuple[dict, float]:
    """Return the rejection thresholds by language, with the global fallback under ``None``, and the temperature."""
    known_examples = examples.filter(col("label").isin(list(models)))
    scored = with_cross_entropies(
        known_examples, "entropies", col("text"), list(models.values())
    )
    scored = scored.select("label", length("text").alias("length"), "entropies")
    label_position = array_position(
        lit(list(models)).cast("array<string>"), col("label")
    )
    label_entropy = get("entropies", label_position.cast("int") - 1)
    loss_exprs = [
        avg(_log_loss_bits(col("entropies"), label_entropy, col("length") / t))
        for t in _TEMPERATURES
    ]
    quantile = percentile_approx(label_entropy, 1 - false_rejection_rate)
    thresholds = {None: math.inf}
    temperature = _TEMPERATURES[0]
    for label, num_texts, threshold, losses in (
        scored.rollup("label").agg(count("*"), quantile, array(*loss_exprs)).collect()
    ):
        if label is None:
            temperature = _TEMPERATURES[losses.index(min(losses))]
        if num_texts >= _MIN_CALIBRATION_TEXTS:
            thresholds[label] = threshold + _MARGIN
    return thresholds, temperature
