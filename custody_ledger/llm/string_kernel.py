"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Similarity is based on shared three-character subsequences, including start-of-word and end-of-word markers.
An occurrence's weight is multiplied by ``DECAY`` for each skipped character, so "idxiot" stays close to "idiot".
Occurrences that skip more than ``MAX_SKIPPED`` characters are pruned, as in Seewald and Kleedorfer (2007), which
makes the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from custody_ledger.llm.batches import code_points

DECAY = 0.7
MAX_SKIPPED = 2

_START, _END = "\x02", "\x03"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BATCH_SIZE = 256


class Landmarks:
    """Reference words for kernel evaluation, stored as an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, hashes, weights = _subsequence_features(self.words)
        order = np.argsort(hashes, kind="stable")
        self._owners = word_ids[order]
        self._weights = weights[order]
        unique_hashes, starts, counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        # Append an empty posting list for subsequences that appear in no landmark (index -1).
        self._codes = pd.Index(unique_hashes)
        self._starts = np.append(starts, 0)
        self._counts = np.append(counts, 0)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark.

        Values are normalised to 1 for identical words, then cubed so a sentence's many weak matches add little.
        """
        word_ids, hashes, weights = _subsequence_features(words)
        hash_indices = self._codes.get_indexer(hashes)
        counts = self._counts[hash_indices]
        posting_indices = np.arange(counts.sum()) + np.repeat(
            self._starts[hash_indices] - (np.cumsum(counts) - counts), counts
        )
        flat_indices = (
            np.repeat(word_ids * len(self.words), counts)
            + self._owners[posting_indices]
        )
        dot_products = np.bincount(
            flat_indices,
            np.repeat(weights, counts) * self._weights[posting_indices],
            len(words) * len(self.words),
        )
        return (dot_products * dot_products * dot_products).reshape(
            len(words), len(self.words)
        )

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the ``kernel`` matrix in blocks of at most ``_WORD_BATCH_SIZE`` rows."""
        return (
            self.kernel(words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0), *(block @ weights for block in self.kernel_blocks(words))]
        )


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised feature vectors as (word ids, subsequence hashes, weights) for up to 65,536 words.

    Each occurrence is packed into a uint64: 16 bits for the word id, 46 for the hash and 2 for the skip count.
    """
    chars = code_points("".join([_START + word + _END for word in words])).astype(
        np.uint64
    )
    word_id_bits = (
        np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        << 48
    )
    occurrence_arrays = []
    for num_skipped in range(MAX_SKIPPED + 1):
        starts = np.flatnonzero(
            word_id_bits[: -num_skipped - 2] == word_id_bits[num_skipped + 2 :]
        )
        outer_chars, metadata_bits = (
            chars[starts] << 42 | chars[starts + num_skipped + 2],
            word_id_bits[starts] | num_skipped,
        )
        occurrence_arrays += [
            (outer_chars | chars[starts + middle] << 21) * _HASH_MULTIPLIER >> 18 << 2
            | metadata_bits
            for middle in range(1, num_skipped + 2)
        ]
    occurrences = np.sort(np.concatenate(occurrence_arrays))
    is_new_feature = np.diff(occurrences >> 2, prepend=np.uint64(1 << 63)) != 0
    weights = np.bincount(
        np.cumsum(is_new_feature) - 1,
        (DECAY ** np.arange(4))[occurrences.view(np.int64) & 3],
    )
    features = occurrences[is_new_feature]
    word_ids = (features >> 48).view(np.int64)
    return (
        word_ids,
        features << 16 >> 18,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )
