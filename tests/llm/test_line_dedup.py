"""Test fuzzy line deduplication against a brute-force pairwise comparison. The near-duplicate lines are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random
from time import monotonic

import pytest
from pyspark.sql.functions import array, lit, xxhash64
from xxhash import xxh64_intdigest

from custody_ledger.llm.line_dedup import (
    LineSimilarity,
    _compute_minhash_buckets,
    dedup_lines,
)
from tests.llm.corpus import (
    reference_components,
    documents,
    edge_case_rows,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_tuples, settings


def shingles(line: str) -> set[str]:
    return {line[k : k + 8] for k in range(max(1, len(line) - 7))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def reference_dedup(texts: list[str]) -> list[tuple]:
    line_shingles = {
        (doc_id, k): shingles(line)
        for doc_id, text in enumerate(texts)
        for k, line in enumerate(text.split("\n"))
        if line.strip()
    }
    canonical = reference_components(
        line_shingles,
        (
            (a, b)
            for a, b in combinations(line_shingles, 2)
            if jaccard(line_shingles[a], line_shingles[b]) >= 0.8
        ),
    )
    return [
        (
            doc_id,
            "\n".join(
                line
                for k, line in enumerate(text.split("\n"))
                if canonical.get((doc_id, k), (doc_id, k)) == (doc_id, k)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


def mutate_line(line: str, rng: Random, n_edits: int) -> str:
    characters = list(line)
    for position in rng.sample(range(len(line)), n_edits):
        characters[position] = rng.choice("0123456789漢😀")
    return "".join(characters)


def test_removes_exact_and_near_duplicate_lines(spark):
    line = "Subscribe to our newsletter and never miss another one of our stories again"
    texts = [
        f"Menu\n\n{line}\nMenu\nFirst",
        f"menu\n{line}!\n \nSecond\n",
        "Menu",
        f"{line[:40]}\nFirst",
    ]
    result = dedup_lines(documents(spark, enumerate(texts)))
    assert to_sorted_tuples(
        result.select("doc_id", "text", "n_lines", "n_removed_lines")
    ) == [
        (0, f"Menu\n\n{line}\nFirst", 4, 1),
        (1, "menu\n \nSecond\n", 3, 1),
        (2, "", 1, 1),
        (3, line[:40], 2, 1),
    ]


@pytest.mark.parametrize("families", [1, 6])
def test_large_lsh_buckets_miss_no_duplicates(spark, monkeypatch, sliced, families):
    """With one row per band, nearly all lines collide in LSH buckets, mostly with dissimilar pivots.

    With a single cluster of lines, its buckets hold a large enough share of all entries to count as hot keys.
    """
    monkeypatch.setattr("custody_ledger.llm.line_dedup._LANE_LINES", 16)
    rng, lines = Random(1), []
    for _ in range(families):
        cluster = [generate_sentence(rng, words=30)]
        for _ in range(40):
            cluster.append(mutate_line(rng.choice(cluster), rng, rng.randint(0, 4)))
        lines += cluster
    rng.shuffle(lines)
    texts = ["\n".join(lines[k : k + 5]) for k in range(0, len(lines), 5)]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result = dedup_lines(
            documents(spark, enumerate(texts)), LineSimilarity(bands=12, band_rows=1)
        )
    assert_rows_equal(result.select("doc_id", "text"), reference_dedup(texts))


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows, similar_flags = Random(2), [], []
    while len(rows) < 6_000:
        line = generate_sentence(rng, words=rng.randint(8, 60))
        mutated = mutate_line(line, rng, rng.randint(1, 6))
        if 0.76 <= (similarity := jaccard(shingles(line), shingles(mutated))) <= 0.83:
            rows.append((len(rows), f"{line}\n{mutated}"))
            similar_flags.append(similarity >= 0.8)
    removed_counts = [
        count
        for _, count in to_sorted_tuples(
            dedup_lines(documents(spark, rows)).select("doc_id", "n_removed_lines")
        )
    ]
    assert all(
        count <= is_similar
        for count, is_similar in zip(removed_counts, similar_flags, strict=True)
    )
    assert sum(removed_counts) >= 0.99 * sum(similar_flags)


def test_matches_repetitive_lines_of_any_length_and_tolerates_invalid_utf8(spark):
    lines = [
        "=-" * 40,
        "=-" * 4_000,
        "buy now " * 30 + "and save " * 30,
        "buy now " * 300 + "and save " * 500,
    ]
    docs = documents(spark, enumerate(lines)).selectExpr(
        "doc_id", "concat(text, string(X'FF')) AS text"
    )
    assert to_sorted_tuples(dedup_lines(docs).select("doc_id", "n_removed_lines")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_detects_near_duplicates_with_repeated_passages(spark):
    """Unique words sit a quarter and half of the way into the long line, so it does not look repetitive there."""
    rng, rows = Random(3), []
    while len(rows) < 300:
        passage, (first, second) = generate_sentence(rng, words=20), (
            rng.randbytes(8).hex() for _ in range(2)
        )
        short, long = (
            passage * k + first + passage * k + second + passage * 2 * k for k in (1, 6)
        )
        if jaccard(shingles(short), shingles(long)) == 1:
            rows.append((len(rows), f"{short}\n{long}"))
    assert dedup_lines(documents(spark, rows)).filter(
        "n_removed_lines = 1"
    ).count() == len(rows)


def test_minhash_runtime_is_linear_in_line_and_document_length(spark):
    """Rehashing this line or its document for each shingle would read a terabyte."""
    docs = documents(spark, [(0, Random(4).randbytes(500_000).hex())]).repartition(2)
    start = monotonic()
    assert len(_compute_minhash_buckets(docs, LineSimilarity()).collect()) == 1
    assert monotonic() - start < 30


def test_minhash_buckets_match_reference_including_empty_bins(spark):
    def reference_signature(line: str) -> list[int]:
        hashes = [
            xxh64_intdigest(shingle.encode("utf-16-le"), 42) >> 32
            for shingle in shingles(line)
        ]
        return [
            min(value ^ bin_index << 27 for value in hashes) - 2**31
            for bin_index in range(32)
        ]

    rng, similarity = Random(5), LineSimilarity()
    lines = [rng.randbytes(size).hex() for size in (*range(1, 60), 2_000)]
    reference_df = spark.createDataFrame(
        list(enumerate(map(reference_signature, lines))),
        "doc_id long, minima array<int>",
    )
    bands = (
        xxhash64(lit(n), *(reference_df.minima[k] for k in bins))
        for n, bins in enumerate(similarity.band_bins())
    )
    buckets_df = _compute_minhash_buckets(
        documents(spark, enumerate(lines)), similarity
    )
    assert_rows_equal(
        buckets_df.select("place.row.doc_id", "buckets"),
        reference_df.select("doc_id", array(*bands)),
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows(odd, nothing, is_empty):
    docs = with_conflicting_columns(
        nothing if is_empty else odd, "n_lines", "positions"
    )
    expected = [
        (9_006, "", *row[2:]) if row[0] == 9_006 else row
        for row in dict.fromkeys(edge_case_rows())
    ]
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    assert_rows_equal(
        result.select(*odd.columns, "positions"),
        [] if is_empty else [(*row, "mine") for row in expected],
    )
