"""Test domain mixing against the target token totals and a NumPy least-squares solution."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from custody_ledger.llm import queries, recipe
from custody_ledger.llm.mixing import (
    replicate_rows,
    fit_domain_classifier,
    compute_sampling_rates,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, to_sorted_tuples

LANGS = ("de", "en", "fr")


@pytest.fixture(scope="module")
def docs(spark):
    """Build a mostly English corpus in which a third of the documents are unlabelled and may mix two languages."""
    rng, rows = Random(1), []
    for k in range(900):
        lang, second_lang = rng.choices(LANGS, (2, 7, 1), k=2)
        rows.append(
            (k, generate_text(rng, lang, 2), lang)
            if k % 3
            else (
                k,
                f"{generate_text(rng, lang, 1)} {generate_text(rng, second_lang, 1)}",
            )
        )
    return documents(spark, rows)


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, "lang", max_rows=400)


def token_matrix(rows: list[dict]) -> np.ndarray:
    return np.array(
        [
            [row["n_tokens"] * row["posteriors_by_lang"][k] for row in rows]
            for k in range(len(LANGS))
        ]
    )


def collect_with_posteriors(rates_df) -> list[dict]:
    return collect_dicts(
        rates_df.selectExpr("*", "map_values(posteriors) AS posteriors_by_lang")
    )


def test_expected_and_sampled_token_totals_match_targets(docs, classifier):
    rates_df = compute_sampling_rates(
        docs,
        classifier,
        {"de": 1, "en": 1, "fr": 2, "unheard": 5},
        total_tokens=40_000,
        max_rate=10,
    )
    rows = collect_with_posteriors(rates_df)
    tokens = token_matrix(rows)
    posteriors = np.array([row["posteriors_by_lang"] for row in rows])
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and (posteriors.max(axis=1) < 0.9).sum() > 20
    )
    assert all(
        LANGS[predicted] == row["lang"]
        for predicted, row in zip(posteriors.argmax(axis=1), rows)
        if row["lang"]
    )
    assert tokens @ [row["rate"] for row in rows] == pytest.approx(
        [10_000, 10_000, 20_000], rel=1e-3
    )
    assert tokens @ [row["copies"] for row in rows] == pytest.approx(
        [10_000, 10_000, 20_000], rel=0.12
    )
    assert replicate_rows(rates_df).count() == sum(row["copies"] for row in rows)


def test_minimizes_squared_error_for_infeasible_targets(docs, classifier):
    rows = collect_with_posteriors(
        compute_sampling_rates(
            docs, classifier, {"en": 1, "fr": 3}, total_tokens=20_000
        )
    )
    tokens = token_matrix(rows)
    targets = np.array([0, 5_000, 15_000])
    rates = np.array([row["rate"] for row in rows])
    optimal_rates = np.zeros(len(rows))
    for _ in range(5_000):
        optimal_rates = (
            optimal_rates
            - (tokens @ optimal_rates - targets)
            / tokens.sum(axis=1)
            @ tokens
            / tokens.sum(axis=0)
        ).clip(0, 1)
    loss, min_loss = (
        ((tokens @ values - targets) ** 2 / tokens.sum(axis=1)).sum()
        for values in (rates, optimal_rates)
    )
    assert 0 == rates.min() < rates.max() == 1 and loss <= 1.005 * min_loss


def test_handles_edge_case_rows(odd, nothing, classifier):
    docs = with_conflicting_columns(odd, "rate", "copies", "domain")
    rows = sorted(
        collect_dicts(
            compute_sampling_rates(docs, fit_domain_classifier(docs, "lang"), {"en": 1})
        ),
        key=lambda row: row["n_tokens"],
    )
    assert [row["n_tokens"] for row in rows] == sorted(
        len((row[1] or "").encode().split()) for row in edge_case_rows()
    )
    assert all(
        row["rate"] == pytest.approx(0.95) and row["mix"] == "mine" for row in rows
    )
    default_rates_df = compute_sampling_rates(
        odd, fit_domain_classifier(nothing, "lang"), {"en": 1}
    )
    assert to_sorted_tuples(default_rates_df.select("rate", "copies")) == [
        (1, 1)
    ] * len(rows)
    assert compute_sampling_rates(nothing, classifier, {"en": 1}).count() == 0


def test_rejects_too_many_domains(docs):
    with pytest.raises(ValueError, match="more than 64"):
        fit_domain_classifier(docs, "doc_id")


def test_query_meets_production_targets(spark, sample):
    rows = collect_dicts(queries.domain_mix(spark, sample))
    total = sum(row["rate"] * row["n_tokens"] for row in rows)
    for lang, share in recipe.MIX_TARGETS.items():
        expected = sum(
            row["rate"] * row["n_tokens"] * row[f"share_{lang}"] for row in rows
        )
        assert expected == pytest.approx(share * total, rel=2e-3)
