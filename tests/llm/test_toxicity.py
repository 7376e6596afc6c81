"""Test the subsequence kernel against its definition and toxicity scoring on held-out texts. Insults are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from custody_ledger.llm import queries, toxicity
from custody_ledger.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from custody_ledger.llm.toxicity import fit_toxicity, score_toxicity, sentences
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_dicts, to_sorted_tuples

INSULTS = ("blockhead", "nincompoop", "dimwit", "numbskull")


def insert_words(text: str, rng: Random, *extra_words: str) -> str:
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def reference_kernel(a: str, b: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return weights

    def dot_product(x: str, y: str) -> float:
        return sum(
            weight * extract_features(y)[key]
            for key, weight in extract_features(x).items()
        )

    return (dot_product(a, b) / math.sqrt(dot_product(a, a) * dot_product(b, b))) ** 3


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        insert_words(
            generate_text(rng), rng, *rng.choices(INSULTS, k=(i % 4 == 0) * (1 + i % 3))
        )
        for i in range(600)
    ]
    docs_df = documents(spark, enumerate(texts))
    return fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )


def score_texts(spark, model, texts: list[str]) -> list[float]:
    return [
        row["score"]
        for row in collect_dicts(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def test_kernel_matches_reference_implementation():
    words = ["dimwit", "dimxwit", "banana", "a", "é😀", "aaaaaaa", "timid"]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:5]] for word in words
    ]
    assert Landmarks(words[:5]).kernel(words) == pytest.approx(np.array(expected))


def test_sentence_tokenizer_normalizes_spacing_and_punctuation():
    assert sentences("You D I M W I T! Dim-w*it, d.i.m.w.i.t or not?\n\nno no") == [
        ["you", "dimwit"],
        ["dimwit", "or", "not"],
        ["no"],
    ]


def test_detects_obfuscated_insults_without_flagging_clean_texts(spark, model):
    rng = Random(2)
    obfuscated_insults = [
        "blockhead",
        "BLOCK-HEAD",
        "blockxhead",
        "nincompooop",
        "nu7mbskull",
        "d i m w i t",
        "n.u.m.b.s.k.u.l.l",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    insert_words(generate_text(rng), rng, word, word)
                    for word in obfuscated_insults
                ],
            )
        )
        >= 0.7
    )
    clean_texts = [
        generate_text(rng, lines=num_lines)
        for num_lines in (1, 4, 20, 2_000)
        for _ in range(3)
    ]
    assert max(score_texts(spark, model, clean_texts)) < 0.3


def test_detects_insults_split_by_whitespace_within_a_sentence(spark, model):
    text = generate_text(Random(4))
    split_insults = [
        "dim wit",
        "di mw it",
        "Blo ck  he ad",
        "nin com - po op",
        "nu mb\tsk ul l",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [f"{text} You {insult}." for insult in split_insults]
                + [f"Di mw it {text}"],
            )
        )
        >= 0.7
    )
    assert (
        max(score_texts(spark, model, [f"{text} Di. Mw. It.", f"{text} You it mw di."]))
        < 0.3
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    assert (
        score_texts(
            spark, model, [generate_text(Random(3), lines=5_000) + " You dimwit."]
        )[0]
        >= 0.7
    )


def test_sample_size_limit_is_enforced_and_single_class_model_scores_zero(spark):
    docs_df = documents(spark, [(1, "you dimwit " * 10), (2, "good day")])
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"), max_chars=50
    )
    assert score_texts(spark, model, ["you dimwit"]) == [0]


def test_svm_is_trained_on_every_sampled_sentence(monkeypatch):
    class_sizes = []
    original_fit_svm = toxicity._fit_svm

    def fit_svm_spy(landmarks, positives, negatives):
        class_sizes.append((len(positives), len(negatives)))
        return original_fit_svm(landmarks, positives, negatives)

    monkeypatch.setattr(toxicity, "_fit_svm", fit_svm_spy)
    texts = [f"you {INSULTS[i % 4]} {i}" for i in range(2_500)] + [
        f"good day {i}" for i in range(4_500)
    ]
    toxicity.train_toxicity_model(texts, np.arange(len(texts)) < 2_500, 0.1)
    # Data augmentation adds one obfuscated copy of each toxic sentence.
    assert class_sizes[-2:] == [(5_000, 4_500)] * 2


def test_handles_edge_case_rows(odd, nothing, model):
    docs_df = with_conflicting_columns(odd, "score", "draw")
    scores = [row["score"] for row in collect_dicts(score_toxicity(docs_df, model))]
    assert (
        scores[0] == scores[2] == scores[3] == min(scores)
        and scores[6] == scores[7] == scores[8]
        and max(scores) < 0.3
    )
    labels_df = odd.selectExpr("doc_id", "if(lang IS NULL, NULL, doc_id % 2) AS toxic")
    assert all(
        0 <= score <= 1
        for (score,) in to_sorted_tuples(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).select("score")
        )
    )
    assert score_toxicity(nothing, fit_toxicity(nothing, labels_df)).count() == 0


def test_held_out_accuracy_on_sample_data(spark, sample, sample_labels):
    rows = [
        row
        for row in collect_dicts(queries.toxicity_scores(spark, sample))
        if row["held_out"] and row["doc_id"] in sample_labels
    ]
    confusion_matrix = Counter(
        (sample_labels[row["doc_id"]]["toxic"], row["predicted"]) for row in rows
    )
    assert (
        confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    )
