"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from custody_ledger.llm.batches import decode_texts, iter_slices
from custody_ledger.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

_SLICE_BYTES = 1 << 21
_CACHE_BYTES = 1 << 24
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \n.,;:!?"))


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """One row per piece of a document: its number ``piece``, ``start``, ``length`` and ``token_ids``.

    A document is the ids of its whole text followed by ``end_id``. Only a document longer than ``capacity``
    is cut, into full pieces and a shorter first one. ``token_ids`` holds little-endian unsigned 32-bit
    numbers. The tokenizer file, by default in the folder TOKENIZER_DIR, is read once and sent to the tasks.

    A null or empty text is one piece holding ``end_id``. Repeated rows and rows with a null id are
    tokenized like any other. Other columns are ignored, and an empty table gives no pieces.
    """
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder_type = (
        _CachedWordEncoder
        if _CachedWordEncoder.suits(json.loads(definition))
        else _Encoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_type(definition)
        for batch in batches:
            for part in iter_slices(batch["text"], _SLICE_BYTES):
                ids, bounds = encoder.encode(batch["text"][part])
                ids = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][part], ids, np.diff(bounds) + 1, capacity
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize, PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - (np.cumsum(counts) - counts)[document]
    end = sizes[document] - (counts[document] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    token_ids = _build_binary_array(
        np.append(0, np.cumsum(end - start)) * TOKEN_DTYPE.itemsize, ids
    )
    columns = [
        doc_ids.take(document),
        piece.astype(np.int32),
        start,
        end - start,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


class _Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, definition: str):
        # A task has one core, and every further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds between texts."""
        lists = []
        for part in iter_slices(texts, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                decode_texts(texts[part]), add_special_tokens=False
            )
            lists += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(lists), TOKEN_DTYPE), np.cumsum(
            [0, *map(len, lists)]
        )


class _CachedWordEncoder(_Encoder):
    """Gives the same ids for byte-level BPE, whose tokens never cross a word's end, but encodes each word once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._ids = pa.array([], pa.binary())

    @staticmethod
    def suits(definition: dict) -> bool:
        splitter = definition["pre_tokenizer"] or {}
        return (
            definition["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and not any(
                definition["model"].get(affix)
                for affix in ("end_of_word_suffix", "continuing_subword_prefix")
            )
            and all(
                re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
                and not (token["lstrip"] or token["rstrip"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds, data = _get_offsets_and_data(texts.cast(pa.binary()))
        is_cut = _word_end_mask(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # The words that were met first are mostly the frequent ones.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        known = len(self._words)
        words = _build_binary_array(cuts, data).dictionary_encode()
        numbered = pa.concat_arrays([self._words, words.dictionary]).dictionary_encode()
        self._words = numbered.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[known:])]
        )
        ends, ids = _get_offsets_and_data(
            self._ids.take(numbered.indices[known:]).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            ends[np.searchsorted(cuts, bounds)] // TOKEN_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Run the words together where that leaves a word's end, and part the ids again by the tokens' lengths."""
        bounds, data = _get_offsets_and_data(words)
        ids, _ = super().encode(
            _build_binary_array(bounds[~_word_end_mask(data)[bounds]], data)
        )
        return _build_binary_array(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right")
            * TOKEN_DTYPE.itemsize,
            ids,
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """For every position in UTF-8 bytes, whether it is sure to end a word.

    That holds between an ASCII letter and a punctuation mark, and before a space or line feed that follows a
    visible ASCII character or one from U+00C0 to U+07FF, none of which is white space.
    """
    is_end = np.zeros(len(data) + 1, bool)
    places = np.flatnonzero(_IS_WORD_DELIMITER[data[2:]]) + 2
    last, lead = data[places - 1], data[places - 2]
    after_letter = (last | 0x20 >= ord("a")) & (last | 0x20 <= ord("z"))
    after_visible = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    is_end[places] = after_letter | (after_visible & (data[places] <= 0x20))
    return is_end


def _get_offsets_and_data(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of a binary array's values, from 0, and their bytes."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def _build_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
