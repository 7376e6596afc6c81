"""Test the positive-unlabelled (PU) quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from custody_ledger.llm import queries
from custody_ledger.llm.quality_classifier import (
    fit_positive_unlabelled,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_dicts, to_sorted_tuples

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$ "),
    lambda text: text[:9] * 70,
)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4_000) < prior
    unlabelled = rng.normal(size=(4_000, 5)) + np.outer(is_positive, [4, 3, 0, 0, 0])
    model = fit_positive_unlabelled(
        rng.normal(size=(4_000, 5)) + [4, 3, 0, 0, 0], unlabelled
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert ((unlabelled @ model.weights + model.bias > 0) == is_positive).mean() > 0.97


def test_unseen_corrupted_text_scores_low_even_with_clean_prefix(spark):
    rng = Random(1)
    texts = [
        (
            TEXT_CORRUPTIONS[k % 4](generate_text(rng))
            if k % 5 == 0
            else generate_text(rng)
        )
        for k in range(700)
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *texts,
                generate_text(rng, lines=10) + generate_text(rng, lines=40).upper(),
            ]
        ),
    )
    model = fit_quality_model(
        docs.filter("doc_id < 500"), docs.filter("doc_id % 5 IN (1, 2)"), max_rows=400
    )
    assert model.prior == pytest.approx(0.8, abs=0.06)
    held_out_scores = to_sorted_tuples(
        score_quality(docs.filter("doc_id >= 500"), model).select("doc_id", "score")
    )
    assert all((score < 0.3) == (doc_id % 5 == 0) for doc_id, score in held_out_scores)


def test_max_rows_does_not_limit_unlabelled_documents(spark):
    rng = Random(2)
    docs = documents(
        spark,
        [
            (k, generate_text(rng).upper() if k >= 397 else generate_text(rng))
            for k in range(400)
        ],
    )
    capped_model, full_model = (
        fit_quality_model(docs, docs.filter("doc_id < 50"), max_rows=limit)
        for limit in (50, 400)
    )
    assert (
        capped_model.prior == full_model.prior
        and capped_model.weights == pytest.approx(full_model.weights)
    )


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    monkeypatch.setattr("custody_ledger.llm.quality_classifier._STEPS", 5)
    rng = Random(3)
    docs = documents(
        spark,
        [
            (
                k,
                (
                    generate_text(rng)
                    if k % 5
                    else TEXT_CORRUPTIONS[k % 4](generate_text(rng))
                ),
            )
            for k in range(200)
        ],
    )
    driver_model = fit_quality_model(docs, docs.filter("doc_id % 5 = 1"))
    monkeypatch.setattr("custody_ledger.llm.quality_classifier._COLLECTED_ROWS", 0)
    distributed_model = fit_quality_model(docs, docs.filter("doc_id % 5 = 1"))
    assert distributed_model.weights == pytest.approx(driver_model.weights)
    assert (distributed_model.bias, distributed_model.prior) == pytest.approx(
        (driver_model.bias, driver_model.prior)
    )


def test_handles_edge_case_rows(odd, nothing):
    docs = with_conflicting_columns(odd, "score", "trusted")
    scores = [
        row["score"]
        for row in collect_dicts(
            score_quality(docs, fit_quality_model(docs, docs.filter("lang = 'en'")))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[2] == scores[3] == scores[4] == 0
        and scores[6] == scores[7] == scores[8]
    )
    assert set(
        to_sorted_tuples(
            score_quality(odd, fit_quality_model(odd, nothing)).select("score")
        )
    ) == {(0,), (0.5,)}
    assert score_quality(nothing, fit_quality_model(nothing, nothing)).count() == 0


def test_held_out_accuracy_on_sample_data(spark, sample, sample_labels):
    rows = [
        row
        for row in collect_dicts(queries.quality_scores(spark, sample))
        if row["held_out"] and row["doc_id"] in sample_labels
    ]
    assert (
        sum(row["predicted"] == sample_labels[row["doc_id"]]["quality"] for row in rows)
        >= 0.97 * len(rows)
        > 50
    )
