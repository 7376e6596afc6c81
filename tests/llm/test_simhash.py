"""Test SimHash grouping and union-find against brute-force reference implementations."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from custody_ledger.llm import queries
from custody_ledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from custody_ledger.llm.staging import Workspace
from custody_ledger.llm.union_find import find_roots
from tests.llm.corpus import (
    reference_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(texts: dict[int, str], radius: int) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ),
    )
    return [
        (doc_id, fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize(
    ("radius", "shard_rows", "tile_rows"), [(3, 10_000, 1_000), (3, 20, 2), (7, 50, 5)]
)
def test_groups_match_brute_force_for_any_shard_and_tile_size(
    spark, radius, shard_rows, tile_rows
):
    rng = Random(1)
    texts = [None, "", "One", "one TWO", "ONE\ttwo", "É a b", "é a b", "a b c d"]
    for _ in range(8):
        words = generate_text(rng, lines=12).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = reference_groups(dict(enumerate(texts)), radius)
    actual = to_sorted_tuples(
        near_duplicate_groups(
            documents(spark, enumerate(texts)), 3, radius, shard_rows, tile_rows
        )
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == expected
    assert any(
        (fingerprint ^ expected[component_id][1]).bit_count() > radius
        for _, fingerprint, component_id in expected
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        to_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(texts, 3)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_handles_edge_case_rows(odd, nothing):
    docs_df = with_conflicting_columns(odd, "fingerprint", "component_id", "first")
    expected = [
        (None, None),
        (None, 9_001),
        (-9_008, -9_008),
        (9_001, 9_001),
        (9_002, 9_001),
        (9_003, 9_001),
    ]
    expected += [
        (9_004, 9_004),
        (9_005, 9_005),
        (9_005, 9_005),
        (9_006, 9_005),
        (9_007, 9_007),
        (9_007, 9_007),
    ]
    assert (
        to_sorted_tuples(near_duplicate_groups(docs_df).drop("fingerprint")) == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [
        None,
        -9_008,
        9_001,
        9_004,
        9_005,
        9_007,
        9_007,
    ]
    assert drop_near_duplicates(nothing).count() == 0


def test_union_find_handles_chains_stars_and_random_graphs(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(1_000, 1_100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_100, node) for node in range(2_000, 2_101)),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]
    expected_roots = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        roots_df = find_roots(spark.createDataFrame(edges, "a long, b long"), workspace)
        assert_rows_equal(
            roots_df,
            [(node, root) for node, root in expected_roots.items() if node != root],
        )
