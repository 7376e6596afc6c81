"""Toxic document detection with a sentence-level support vector machine (SVM).

The sentence kernel is the sum of the word-level subsequence kernels, which is robust to inserted and repeated
characters. It is approximated from a few hundred landmark words with the Nystrom method. This makes the SVM
linear, so a sentence's margin is a sum of word scores, which are cached per task. Adjacent fragments that
together spell a toxic landmark, such as "st up id", are also scored as that word.

Labels apply to texts, which may be single sentences or whole documents, so training uses multiple-instance
learning (Andrews et al., 2002). Every sentence of a clean text is a negative example. In a toxic text, the
positive examples are the highest-scoring sentence and any others that the current model classifies as toxic.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from custody_ledger.llm.batches import decode_texts, map_texts
from custody_ledger.llm.columns import text_or_empty
from custody_ledger.llm.staging import Workspace
from custody_ledger.llm.string_kernel import Landmarks
from custody_ledger.llm.training import (
    fit_logistic,
    get_labelled_ids,
    sample_ids,
    sample_texts,
    sigmoid,
)

MAX_TRAINING_ROWS = 3_000
MAX_TRAINING_CHARS = 4_000_000

_SPELLED_OUT = re.compile(r"\b\w(?:[^\w\n]{1,3}\w\b){3,}+")
_SENTENCE_END = re.compile(r"[.!?]\s")
_NOT_WORD_OR_SPACE = re.compile(r"[^\w\s]+")
_NOT_WORD = re.compile(r"\W+")
_GAP = r"[^\S\n]*+"
# Longer sentences are split into chunks so that unpunctuated text is scored like any other.
_MAX_SENTENCE_WORDS = 32

_SUSPECT_LANDMARKS, _LOOKALIKE_LANDMARKS = 192, 96
_SENTENCE_BATCH_SIZE = 1_024
_SLACK_COST = 1.0
_CALIBRATION_FOLDS = 2
_WORD_CACHE_SIZE = 400_000


class SplitWordMatcher:
    """Matches the given words even when whitespace splits them into any number of fragments."""

    def __init__(self, words: Iterable[str]):
        self._words = frozenset(words)
        self._starts = re.compile(
            rf"\s(?=({_build_split_word_regex(sorted(self._words))})\b)"
        )

    def added_to(self, text: str) -> str:
        """Return the text with each matched word inserted in full before its first fragment."""

        def insert_joined_words(match: re.Match) -> str:
            return match[0] + "".join(
                f"{word} "
                for word in accumulate(match[1].split())
                if word in self._words
            )

        return (
            self._starts.sub(insert_joined_words, f" {text}")[1:]
            if self._words
            else text
        )


def _build_split_word_regex(words: list[str], prefix_length: int = 0) -> str:
    """Build a longest-match regex for sorted words past their common prefix. Trie branching reduces backtracking."""
    if prefix_length == 3:
        branches = [
            "".join(_GAP + re.escape(letter) for letter in word[prefix_length:])
            for word in words
        ]
    else:
        branches = [
            letter
            and (_GAP if prefix_length else "")
            + re.escape(letter)
            + _build_split_word_regex(list(group), prefix_length + 1)
            for letter, group in groupby(
                words, lambda word: word[prefix_length : prefix_length + 1]
            )
        ]
    return f"(?:{'|'.join(reversed(branches))})"


def sentences(text: str, gapped: SplitWordMatcher | None = None) -> list[list[str]]:
    """Return the distinct lowercase words of each distinct sentence. "i d i o t" and "id-i*ot" become "idiot"."""
    text = _SPELLED_OUT.sub(
        lambda match: _NOT_WORD.sub("", match[0]), text.lower().replace("_", "")
    )
    text = _NOT_WORD_OR_SPACE.sub("", _SENTENCE_END.sub("\n", text))
    unique_lines = dict.fromkeys(
        (gapped.added_to(text) if gapped else text).split("\n")
    )
    word_lists = [list(dict.fromkeys(line.split())) for line in unique_lines]
    return [
        words[start : start + _MAX_SENTENCE_WORDS]
        for words in word_lists
        for start in range(0, len(words), _MAX_SENTENCE_WORDS)
    ]


@dataclass(frozen=True)
class TokenizedSentences:
    """The sentences of a batch of texts, with words encoded as vocabulary indices."""

    vocabulary: list[str]
    words: np.ndarray
    bounds: np.ndarray
    text_of: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: Iterable[list[list[str]]]) -> TokenizedSentences:
        word_arrays = []
        sentence_lengths = []
        sentence_counts = []
        for text in texts:
            word_arrays.append(pa.array(list(chain.from_iterable(text)), pa.string()))
            sentence_lengths.extend(map(len, text))
            sentence_counts.append(len(text))
        encoded = (
            pa.chunked_array(word_arrays, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        text_indices = np.repeat(np.arange(len(sentence_counts)), sentence_counts)
        offsets = np.cumsum([0, *sentence_lengths])
        return cls(
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            offsets,
            text_indices,
            len(sentence_counts),
        )

    def __getitem__(self, sentence_index: int) -> list[int]:
        return self.words[
            self.bounds[sentence_index] : self.bounds[sentence_index + 1]
        ].tolist()

    def spelled(self, words: Iterable[int]) -> list[str]:
        return [self.vocabulary[word_id] for word_id in words]

    def only(self, text_mask: np.ndarray) -> TokenizedSentences:
        sentence_mask = text_mask[self.text_of]
        sentence_lengths = np.diff(self.bounds)
        word_ids = self.words[np.repeat(sentence_mask, sentence_lengths)]
        vocabulary_mask = np.bincount(word_ids) > 0
        return TokenizedSentences(
            self.spelled(np.flatnonzero(vocabulary_mask)),
            (np.cumsum(vocabulary_mask, dtype=np.int32) - 1)[word_ids],
            np.append(0, np.cumsum(sentence_lengths[sentence_mask])),
            (np.cumsum(text_mask) - 1)[self.text_of[sentence_mask]],
            int(text_mask.sum()),
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.words], self.bounds[:-1])

    def highest_per_text(self, sentence_values: np.ndarray, least: float) -> np.ndarray:
        max_values = np.full(self.texts, least)
        np.maximum.at(max_values, self.text_of, sentence_values)
        return max_values


@dataclass(frozen=True)
class SentenceKernelClassifier:
    """Kernel SVM whose sentence margin is ``bias`` plus the weighted sum of word-to-landmark kernel values."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    @cached_property
    def _gapped(self) -> SplitWordMatcher:
        words = self.landmarks.words
        return SplitWordMatcher(
            word for word, score in zip(words, self.word_scores(words)) if score > 0
        )

    def read(self, texts: Iterable[str]) -> TokenizedSentences:
        return TokenizedSentences.of(sentences(text, self._gapped) for text in texts)

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        return self.landmarks.weighted_sums(words, self.weights).round(9)

    def evidence(
        self, corpus: TokenizedSentences, word_scores: np.ndarray
    ) -> np.ndarray:
        """Return two calibration features per text, from its maximum sentence margin and its total excess over -0.5."""
        margins = corpus.sums(word_scores) + self.bias
        excess_margin = np.bincount(
            corpus.text_of, (margins + 0.5).clip(min=0), corpus.texts
        )
        return np.column_stack(
            [np.tanh(corpus.highest_per_text(margins, -2.0)), np.log1p(excess_margin)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and the logistic regression that calibrates its output to a toxicity probability."""

    machine: SentenceKernelClassifier
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Each class is sampled down to at most ``max_rows`` whole texts and ``max_chars`` characters; sentences are
    not subsampled. Null labels are ignored, and an id with conflicting labels is treated as toxic. If either
    class is missing, the model scores every text as 0.
    """
    with Workspace(docs.sparkSession) as workspace:
        labelled_df = workspace.table(get_labelled_ids(docs, labels, "toxic"))
        class_sizes = dict(labelled_df.groupBy("label").count().collect())
        sampled_ids_df = sample_ids(labelled_df.filter("label"), max_rows).union(
            sample_ids(labelled_df.filter("NOT label"), max_rows)
        )
        sample_df = workspace.table(
            sample_texts(docs, sampled_ids_df).select(
                xxhash64("doc_id").alias("draw"), "label", "text"
            )
        )
        remaining_chars = dict.fromkeys(class_sizes, max_chars)
        selected_hashes = []
        for id_hash, label, length in sorted(
            sample_df.select("draw", "label", F.length(text_or_empty())).collect()
        ):
            if length <= remaining_chars[label]:
                remaining_chars[label] -= length
                selected_hashes.append(id_hash)
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        training_table = (
            sample_df.join(broadcast(selected_df), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )
    toxic_rate = class_sizes.get(True, 0) / max(1, sum(class_sizes.values()))
    return train_toxicity_model(
        decode_texts(training_table["text"].fill_null("")),
        training_table["label"].to_numpy(),
        toxic_rate,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic, based on all of its sentences.

    Only ``text`` is read. Null and empty texts have no sentences and get the minimum score. Duplicate rows get
    the same score, an existing ``score`` column is overwritten, and empty input returns no rows.
    """
    word_score_cache: dict[str, float] = {}

    def score_batch(texts: list[str]) -> pa.Array:
        corpus = model.machine.read(texts)
        if len(word_score_cache) > _WORD_CACHE_SIZE:
            word_score_cache.clear()
        uncached_words = [
            word for word in corpus.vocabulary if word not in word_score_cache
        ]
        word_score_cache.update(
            zip(uncached_words, model.machine.word_scores(uncached_words).tolist())
        )
        features = model.machine.evidence(
            corpus,
            np.fromiter(map(word_score_cache.__getitem__, corpus.vocabulary), float),
        )
        return pa.array(
            sigmoid(
                (features * model.calibration[:-1]).sum(axis=1) + model.calibration[-1]
            )
        )

    return docs.withColumn("score", map_texts(col("text"), score_batch, "double"))


def train_toxicity_model(
    texts: Sequence[str], toxic: np.ndarray, toxic_rate: float
) -> ToxicityModel:
    """Fit the classifier on a sample and calibrate it on held-out folds, reweighted to the corpus's toxic rate."""
    corpus = TokenizedSentences.of(map(sentences, texts))
    is_unique = _non_duplicate_mask(corpus, toxic)
    corpus = corpus.only(is_unique)
    toxic = toxic[is_unique]
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            _fit_sentence_classifier(corpus, toxic), np.array([0, 0, -np.inf])
        )

    folds = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % _CALIBRATION_FOLDS
    features = np.empty((corpus.texts, 2))
    for fold in np.unique(folds):
        fold_classifier = _fit_sentence_classifier(
            corpus.only(folds != fold), toxic[folds != fold]
        )
        held_out = fold_classifier.read(
            texts[index] for index in np.flatnonzero(is_unique)[folds == fold]
        )
        features[folds == fold] = fold_classifier.evidence(
            held_out, fold_classifier.word_scores(held_out.vocabulary)
        )
    sample_weights = np.where(
        toxic, toxic_rate / toxic.mean(), (1 - toxic_rate) / (1 - toxic.mean())
    )
    calibration = fit_logistic(features, toxic, sample_weights, ridge=0.3)
    # Scores must never decrease as a feature grows, so drop any feature with a negative coefficient and refit.
    while (calibration[:-1] < 0).any():
        features[:, calibration[:-1].argmin()] = 0
        calibration = fit_logistic(features, toxic, sample_weights, ridge=0.3)
    return ToxicityModel(_fit_sentence_classifier(corpus, toxic), calibration)


def _non_duplicate_mask(corpus: TokenizedSentences, toxic: np.ndarray) -> np.ndarray:
    """Flag texts that are mostly new within their class. Rare words in a heavily duplicated text would look toxic."""
    seen, is_new = set(), []
    for text_index, start, end in zip(corpus.text_of, corpus.bounds, corpus.bounds[1:]):
        key = bytes([int(toxic[text_index])]) + corpus.words[start:end].tobytes()
        is_new.append(key not in seen)
        seen.add(key)
    return (
        np.bincount(
            corpus.text_of,
            np.diff(corpus.bounds) * np.where(is_new, 1, -1),
            corpus.texts,
        )
        > 0
    )


def _fit_sentence_classifier(
    corpus: TokenizedSentences, toxic: np.ndarray
) -> SentenceKernelClassifier:
    """Fit an initial SVM, use it to relabel sentences and add hard-negative landmarks, then refit."""
    if toxic.all() or not toxic.any():
        return SentenceKernelClassifier(Landmarks([]), np.zeros(0), -1.0)
    rng = random.Random(1)
    in_toxic_text = toxic[corpus.text_of]
    negatives = [
        corpus.spelled(corpus[sentence_index])
        for sentence_index in np.flatnonzero(~in_toxic_text)
    ]

    def relabel_and_fit(
        landmarks: Iterable[int], word_scores: np.ndarray, margins: np.ndarray
    ) -> SentenceKernelClassifier:
        is_top_sentence = (
            margins == corpus.highest_per_text(margins, -np.inf)[corpus.text_of]
        )
        positives = []
        for sentence_index in np.flatnonzero(
            in_toxic_text & (is_top_sentence | (margins > 0))
        ):
            *other_words, top_word = corpus.spelled(
                sorted(corpus[sentence_index], key=word_scores.__getitem__)
            )
            positives += [
                [*other_words, top_word],
                [*other_words, _insert_random_letter(top_word, rng)],
            ]
        return _fit_svm(
            Landmarks(corpus.spelled(sorted(landmarks))), positives, negatives
        )

    log_likelihood_ratios, clean_counts = _compute_word_toxicity_stats(corpus, toxic)
    toxic_word_ids = _top_k_indices(log_likelihood_ratios, _SUSPECT_LANDMARKS)
    # Correct for multiple comparisons: the largest ratio expected by chance is about log(vocabulary size).
    initial_margins = np.maximum.reduceat(
        log_likelihood_ratios[corpus.words], corpus.bounds[:-1]
    ) - math.log(len(log_likelihood_ratios))
    initial_classifier = relabel_and_fit(
        toxic_word_ids, log_likelihood_ratios, initial_margins
    )
    word_scores = initial_classifier.word_scores(corpus.vocabulary)
    margins = corpus.sums(word_scores) + initial_classifier.bias
    landmarks = {
        *toxic_word_ids,
        *_top_k_indices(word_scores * np.log1p(clean_counts), _LOOKALIKE_LANDMARKS),
    }
    return relabel_and_fit(landmarks, word_scores, margins)


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:count]


def _compute_word_toxicity_stats(
    corpus: TokenizedSentences, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's signed log-likelihood ratio (positive if toxic) and its document frequency in clean texts."""
    vocabulary_size = len(corpus.vocabulary)
    text_word_keys = np.sort(
        np.repeat(corpus.text_of, np.diff(corpus.bounds)) * vocabulary_size
        + corpus.words
    )
    text_indices, word_ids = np.divmod(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0], vocabulary_size
    )
    toxic_counts, clean_counts = (
        np.bincount(word_ids[toxic[text_indices] == label], minlength=vocabulary_size)
        for label in (True, False)
    )
    base_rate = toxic_counts.sum() / len(word_ids)
    toxic_rates = toxic_counts / (toxic_counts + clean_counts)
    log_ratios = toxic_counts * np.log(
        (toxic_rates + 1e-12) / base_rate
    ) + clean_counts * np.log((1 - toxic_rates + 1e-12) / (1 - base_rate))
    return np.where(toxic_rates > base_rate, log_ratios, -log_ratios), clean_counts


def _insert_random_letter(word: str, rng: random.Random) -> str:
    """Augment a word by inserting one letter, so that the learned margin also covers obfuscated spellings."""
    position = rng.randint(1, max(1, len(word) - 1))
    return (
        word[:position]
        + rng.choice([word[position - 1], rng.choice(string.ascii_lowercase)])
        + word[position:]
    )


def _fit_svm(
    landmarks: Landmarks, positives: list[list[str]], negatives: list[list[str]]
) -> SentenceKernelClassifier:
    """Minimise the squared hinge loss over Nystrom features using Newton's method (Keerthi and DeCoste, 2005)."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks.words))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    examples = positives + negatives
    signed_features = np.ones((len(examples), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(examples), _SENTENCE_BATCH_SIZE):
        batch = TokenizedSentences.of([examples[start : start + _SENTENCE_BATCH_SIZE]])
        kernel = np.vstack(
            list(landmarks.kernel_blocks(batch.vocabulary)), dtype=np.float32
        )
        signed_features[start : start + _SENTENCE_BATCH_SIZE, :-1] = (
            batch.sums(kernel) @ whitening
        )
    signed_features[len(positives) :] *= -1

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / _SLACK_COST
            + np.square((1 - signed_features @ weights).clip(min=0)).sum()
        )

    weights = np.zeros(signed_features.shape[1], np.float32)
    for _ in range(30):
        support_vectors = signed_features[signed_features @ weights < 1]
        newton_weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / _SLACK_COST,
            support_vectors.sum(axis=0),
        )
        best_weights = min(
            (
                weights + (newton_weights.astype(np.float32) - weights) / 2**k
                for k in range(5)
            ),
            key=compute_loss,
        )
        if compute_loss(best_weights) >= compute_loss(weights) * (1 - 1e-5):
            break
        weights = best_weights
    return SentenceKernelClassifier(
        landmarks, whitening @ weights[:-1], float(weights[-1])
    )
