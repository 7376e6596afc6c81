"""Logistic regression on categorical features, trained on aggregated counts instead of individual examples."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

NUM_FEATURES = 1 << 14

# Each term is a tuple of columns to cross; each combination of their values gets a coefficient.
FeatureTerms = Sequence[tuple[str, ...]]


def _with_features(df: DataFrame, terms: FeatureTerms) -> DataFrame:
    def token_sql(term: tuple[str, ...]) -> str:
        return "hash(" + ", ".join(f"'{column}', {column}" for column in term) + ")"

    tokens = ", ".join(map(token_sql, terms))
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return hasher.transform(df.selectExpr("*", f"array({tokens}) AS tokens"))


def train(
    store: Store,
    name: str,
    examples: DataFrame,
    label: str,
    terms: FeatureTerms,
    penalty: float,
) -> None:
    """Fit a classifier for the boolean ``label`` and save it in the store under ``name``.

    Identical examples are first aggregated into weighted rows, so each optimizer iteration scans a small
    table regardless of history length. ``penalty`` is the precision of the coefficients' normal prior (L2).
    """
    feature_cols = list(dict.fromkeys(column for term in terms for column in term))
    counts = examples.groupBy(
        *feature_cols, *named_exprs(label=f"double({label})")
    ).agg(*named_exprs(weight="double(count(*))"))
    # A pseudo-count of 0.5 per class keeps the fit defined when the training set is empty or has only one class.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    with staged(
        counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    ) as weighted_examples:
        total_weight = weighted_examples.selectExpr("sum(weight)").first()[0]
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty / total_weight,
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(_with_features(weighted_examples, terms))
    model_dir = f"models/{name}-{uuid.uuid4().hex}"
    model.save(f"{store.root}/{model_dir}")
    store.commit(marks={f"model {name}": model_dir})


def score(store: Store, name: str, df: DataFrame, terms: FeatureTerms) -> DataFrame:
    """Add a ``probability`` column predicted by the latest model saved under ``name``."""
    model_dir = store.mark(f"model {name}")
    if model_dir is None:
        raise LookupError(f"{store.root} holds no model called {name}")
    scored = LogisticRegressionModel.load(f"{store.root}/{model_dir}").transform(
        _with_features(df, terms)
    )
    return scored.select(
        *df.columns, vector_to_array(scored["probability"])[1].alias("probability")
    )
