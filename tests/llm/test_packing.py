"""Test that tokenization and sequence packing round-trip exactly, and compare bin packing with brute force."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from custody_ledger.llm import queries
from custody_ledger.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from custody_ledger.llm.tokens import (
    DEFAULT_TOKENIZER,
    TOKEN_DTYPE,
    tokenize_into_pieces,
)
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_dicts, to_sorted_tuples


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows, capacity: int, name: str = DEFAULT_TOKENIZER) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        ends = sorted(range(len(ids), 0, -capacity))
        pieces += [
            (doc_id, k, start, end - start, ids[start:end].tobytes())
            for k, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    return pieces


def assert_gapless(rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    # Synthetic fragments that combine to cover every kind of boundary between words, punctuation and whitespace.
    fragments = [
        *"ab Z  \n\n\t\r.,;:!?'1é×ß漢😀\u00a0\u0085\u2003\u0301\x00",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        " .",
    ]
    rng = Random(1)
    rows = [
        (k, "".join(rng.choices(fragments, k=rng.randrange(60)))) for k in range(1_500)
    ]
    assert_rows_equal(
        tokenize_into_pieces(documents(spark, rows), 16, 2, get_tokenizer_path(name)),
        reference_pieces(rows, 16, name),
    )


def test_subset_sum_matches_brute_force():
    rng = Random(2)
    for _ in range(200):
        lengths, capacity = [rng.randint(1, 30) for _ in range(8)], rng.randrange(70)
        sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        solution = solve_subset_sum(Counter(lengths), capacity)
        assert sum(solution) == max(
            total for total in sums if total <= capacity
        ) and Counter(solution) <= Counter(lengths)


def test_plan_uses_fewer_bins_than_first_fit():
    assert list(plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


def test_plan_for_billions_of_pieces_is_compact_and_assigns_each_once():
    rng = Random(3)
    length_counts = {
        length: rng.randrange(10**9) // length for length in range(1, 1_025)
    }
    plan = list(plan_bins(length_counts, 1_024))
    assigned_counts = Counter()
    for pattern, n_bins in plan:
        assigned_counts.update(
            {length: n_pieces * n_bins for length, n_pieces in pattern.items()}
        )
    assert assigned_counts == Counter(length_counts) and len(plan) < 4_096
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(length * count for length, count in length_counts.items()) / 1_024
    )


def test_edge_case_rows_round_trip_through_packing(odd, nothing):
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(with_conflicting_columns(odd, "length"), 64, 2),
            "offset",
            "lane",
            "first",
        ),
        64,
    )
    rows = collect_dicts(packed_df)
    sequences = dict(
        to_sorted_tuples(
            assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    assert assert_gapless(rows, 64) == len(sequences) and {
        row["lane"] for row in rows
    } == {"mine"}
    actual = [
        (
            *(row[name] for name in ("doc_id", "piece", "start", "length")),
            sequences[row["sequence_id"]][byte_range],
        )
        for row in rows
        for byte_range in [
            slice(4 * row["offset"], 4 * (row["offset"] + row["length"]))
        ]
    ]
    assert_rows_equal(actual, reference_pieces(edge_case_rows(), 64))
    assert pack_pieces(tokenize_into_pieces(nothing, 64, 2), 64).count() == 0


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(10).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 8
        )


def test_query_packs_sample_data_with_minimal_padding(spark, sample, sample_documents):
    rows = collect_dicts(queries.packed_pieces(spark, sample))
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in sample_documents], 1_024
    )
    assert_rows_equal(
        [tuple(row.values())[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert assert_gapless(rows, 1_024) <= 1.01 * math.ceil(
        sum(row["length"] for row in rows) / 1_024
    )
