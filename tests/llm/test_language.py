"""Test character n-gram models against their textbook definitions, and language identification on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from custody_ledger.llm import char_models, queries
from custody_ledger.llm.char_models import (
    START_CHAR,
    UNSEEN_CHAR_PROB,
    collect_models,
    count_ngrams,
    cross_entropies,
)
from custody_ledger.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import collect_dicts, to_sorted_tuples

TRAINING_TEXTS = ["abracadabra", "banana bandana", "a cab", "é😀a"]
TEST_TEXTS = ["abra", "nab a banana", "zzz", "😀", ""]


def char_trigrams(text: str) -> list[str]:
    return [(2 * START_CHAR + text)[k : k + 3] for k in range(len(text))]


def kneser_ney_chance(gram: str) -> float:
    if not gram:
        return UNSEEN_CHAR_PROB
    trigrams = [trigram for text in TRAINING_TEXTS for trigram in char_trigrams(text)]
    adjusted_counts = Counter(
        trigrams
        if len(gram) == 3
        else (
            longer[1:] for longer in {trigram[-len(gram) - 1 :] for trigram in trigrams}
        )
    )
    count_of_counts = Counter(adjusted_counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    successor_counts = [
        count for other, count in adjusted_counts.items() if other[:-1] == gram[:-1]
    ]
    backoff_prob = kneser_ney_chance(gram[1:])
    if not successor_counts:
        return backoff_prob
    return (
        max(adjusted_counts[gram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def witten_bell_chance(gram: str) -> float:
    if not gram:
        return UNSEEN_CHAR_PROB
    successor_counts = Counter(
        trigram[-1]
        for text in TRAINING_TEXTS
        for trigram in char_trigrams(text)
        if trigram[:-1].endswith(gram[:-1])
    )
    backoff_prob = witten_bell_chance(gram[1:])
    if successor_counts.total() < 3:
        return backoff_prob
    return (successor_counts[gram[-1]] + len(successor_counts) * backoff_prob) / (
        successor_counts.total() + len(successor_counts)
    )


@pytest.fixture(scope="module")
def counts(spark):
    return count_ngrams(
        documents(spark, enumerate(TRAINING_TEXTS)).selectExpr(
            "'x' AS label", "false AS held_out", "text"
        ),
        3,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    return fit_language_identifier(
        documents(
            spark,
            [
                (k, generate_text(rng, lang), lang)
                for k in range(250)
                for lang in SYLLABLES
            ],
        )
    )


@pytest.mark.parametrize(
    ("smooth", "settings", "chance"),
    [
        (char_models.kneser_ney, [3], kneser_ney_chance),
        (char_models.witten_bell, [3, 3], witten_bell_chance),
    ],
)
def test_cross_entropies_match_reference(spark, counts, smooth, settings, chance):
    model = collect_models(smooth(counts, *settings), 3)["x"]
    scored_df = documents(spark, enumerate(TEST_TEXTS)).select(
        "doc_id", cross_entropies(col("text"), [model])
    )
    expected = [
        sum(-math.log2(chance(gram)) / len(text) for gram in char_trigrams(text))
        for text in TEST_TEXTS
    ]
    assert [bits for _, (bits,) in to_sorted_tuples(scored_df)] == pytest.approx(
        expected
    )


def test_model_is_pruned_to_max_grams(counts):
    model = collect_models(char_models.kneser_ney(counts, 3), 3, max_grams=12)["x"]
    assert 0 < len(model.gram_mass.keys) <= 12 and model.context_mass.values.max() < 1


def test_join_fallback_for_large_models_matches_broadcast(spark, odd):
    rng = Random(4)
    docs = documents(
        spark,
        [
            (k, generate_text(rng, lang, 1), lang)
            for k in range(250)
            for lang in SYLLABLES
        ],
    )
    broadcast_model = fit_language_identifier(docs)
    join_model = fit_language_identifier(docs, max_grams=300)
    assert (
        join_model.limits == pytest.approx(broadcast_model.limits)
        and join_model.temperature == broadcast_model.temperature
    )
    expected, actual = (
        collect_dicts(identify_languages(with_conflicting_columns(odd, "gram"), model))
        for model in (broadcast_model, join_model)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rng = Random(2)
    known = [
        (k, generate_sentence(rng, lang, 30), lang)
        for k, lang in enumerate([*SYLLABLES] * 20)
    ]
    unknown = [
        (100, "Это совсем другой язык"),
        (101, "Kyllä tämä on aivan toista kieltä kuin muut"),
    ]
    rows = collect_dicts(
        identify_languages(documents(spark, known + unknown), identifier)
    )
    assert all(row["lang_pred"] == row["lang"] for row in rows[:-2])
    assert sum(not row["rejected"] and row["score"] > 0.99 for row in rows[:-2]) >= 57
    assert all(
        row["rejected"] and row["score"] < 0.1 and row["lang_pred"] in SYLLABLES
        for row in rows[-2:]
    )


def test_prediction_uses_full_text(spark, identifier):
    text = generate_text(Random(3), "en", 300) + generate_text(Random(3), "fr", 900)
    assert (
        identify_languages(documents(spark, [(1, text)]), identifier).first().lang_pred
        == "fr"
    )


def test_handles_edge_case_rows(odd, nothing, identifier):
    docs = with_conflicting_columns(odd, "score", "lang_pred", "held_out")
    rows = collect_dicts(identify_languages(docs, fit_language_identifier(docs)))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "en",
        "und",
        "und",
        "und",
        *["en"] * 7,
    ]
    assert all(
        row["score"] == (row["lang_pred"] == "en") and row["entropies"] == "mine"
        for row in rows
    )
    assert set(
        to_sorted_tuples(
            identify_languages(odd, fit_language_identifier(nothing)).select(
                "lang_pred", "score"
            )
        )
    ) == {("und", 0)}
    assert identify_languages(nothing, identifier).count() == 0


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "the same text", "zz"), (2, "the same text", "aa")])
    assert set(
        to_sorted_tuples(
            identify_languages(docs, fit_language_identifier(docs)).select(
                "lang_pred", "score"
            )
        )
    ) == {("aa", 0.5)}


def test_held_out_accuracy_on_sample_data(spark, sample, sample_documents):
    true_langs = {row["doc_id"]: row["lang"] for row in sample_documents}
    held_out = collect_dicts(queries.languages(spark, sample).filter("held_out"))
    assert (
        sum(row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out)
        >= 0.99 * len(held_out)
        > 200
    )
