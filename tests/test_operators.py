"""Test the generic operators against brute-force references, with hot keys split into many slices."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product
from random import Random

import numpy
import pytest
from pyspark.sql.functions import spark_partition_id

from custody_ledger.operators import ranges
from custody_ledger.operators.components import connected_components
from custody_ledger.operators.cooccurrence import frequent_pairs
from custody_ledger.operators.quantiles import exact_quantiles
from custody_ledger.operators.similarity import fuzzy_self_join
from custody_ledger.operators.skew import (
    MIN_SLICE_ROWS_SETTING,
    find_hot_keys,
    salted_join,
)
from custody_ledger.operators.timeline import (
    Timeline,
    next_non_null,
    forward_fill,
    overall,
    position,
    previous_non_null,
    running_max,
    running_sum,
)
from custody_ledger.schemas import Table
from tests.support import assert_rows_equal, create_df, to_sorted_tuples, settings

SERIES = Table("series", {"key": "string", "tick": "bigint", "value": "int"})

WINDOW_EXPRESSIONS = {
    "before": previous_non_null("value"),
    "filled": forward_fill("value"),
    "after": next_non_null("value"),
    "number": position(),
    "so_far": running_sum("value"),
    "highest": running_max("value"),
    "total": overall("sum", "value"),
    "least": overall("min", "value"),
}


def series(seed: int) -> list[tuple]:
    """Generate rows with two hot keys (one null), a few small keys and a run of null values spanning whole slices."""
    rng = Random(seed)
    ticks = [-(2**63), *sorted(rng.sample(range(10**12), 400)), 2**63 - 1]
    keys = ["hot"] * 10 + [None] * 5 + ["", "a", "b"]
    values = [None, None, 1, 2, 3]
    return [
        (rng.choice(keys), t, None if 100 < n < 220 else rng.choice(values))
        for n, t in enumerate(ticks)
    ]


def compute_expected_window_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for key, tick, value in rows:
        partition = [(t, v) for k, t, v in rows if k == key]
        preceding = [v for t, v in partition if t < tick and v is not None]
        through_current = [v for t, v in partition if t <= tick and v is not None]
        following = [v for t, v in partition if t > tick and v is not None]
        nearest_values = (
            [None, *preceding][-1],
            [None, *through_current][-1],
            [*following, None][0],
        )
        row_number = sum(t <= tick for t, _ in partition)
        all_values = through_current + following
        aggregates = (sum(all_values), min(all_values)) if all_values else (None, None)
        expected.append(
            (
                key,
                tick,
                value,
                *nearest_values,
                row_number,
                sum(through_current),
                max(through_current, default=None),
                *aggregates,
            )
        )
    return expected


@pytest.mark.parametrize("slice_rows", ["1", "40", "100000"])
def test_window_results_are_independent_of_slice_size(spark, slice_rows):
    df = create_df(spark, SERIES, series(1))
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        timeline = Timeline(df, ["key"], ["tick"])
    assert bool(timeline.hot) == (slice_rows != "100000")
    assert_rows_equal(
        timeline.annotate(df, **WINDOW_EXPRESSIONS),
        compute_expected_window_rows(series(1)),
    )


@pytest.mark.parametrize("copies", [0, 300])
def test_distinct_deduplicates_even_when_one_row_dominates(spark, sliced, copies):
    rows = series(2)
    df = create_df(spark, SERIES, rows + rows[::3] + [rows[50]] * copies)
    assert_rows_equal(
        Timeline(df, ["key"], ["tick"]).annotate(
            df, distinct=True, **WINDOW_EXPRESSIONS
        ),
        compute_expected_window_rows(rows),
    )


def test_slice_boundaries_are_reusable_across_tables(spark, sliced):
    timeline = Timeline(create_df(spark, SERIES, series(3)[:200]), ["key"], ["tick"])
    assert_rows_equal(
        timeline.annotate(create_df(spark, SERIES, series(4)), **WINDOW_EXPRESSIONS),
        compute_expected_window_rows(series(4)),
    )


def get_largest_task_share(df) -> float:
    partition_ids = (
        df.select(spark_partition_id().alias("task"), "*").toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_hot_key_is_distributed_across_many_tasks(spark):
    skew_conf = {
        MIN_SLICE_ROWS_SETTING: "200",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**skew_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # The hot key's ticks are highly non-uniform, so equal-width slices would not fix the skew.
        df = spark.range(90_000).selectExpr(
            "if(id % 3 = 0, -1, id % 5000) AS key", "id * id * id AS tick"
        )
        lookup_df = df.groupBy("key").count()
        assert get_largest_task_share(df.join(lookup_df, "key")) > 1 / 3
        assert get_largest_task_share(salted_join(df, lookup_df, ["key"])) < 0.07
        assert (
            get_largest_task_share(
                Timeline(df, ["key"], ["tick"]).annotate(
                    df, before=previous_non_null("tick")
                )
            )
            < 0.07
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, sliced, how):
    facts_df = create_df(spark, SERIES, series(5))
    labels = [
        ("hot", "x"),
        ("hot", "y"),
        ("a", "z"),
        (None, "never"),
        ("unused", "never"),
    ]
    lookup_df = create_df(
        spark, Table("lookup", {"key": "string", "label": "string"}), labels
    )
    assert find_hot_keys(facts_df, ["key"])
    assert_rows_equal(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_quantiles_are_exact(spark, sliced):
    rng = Random(6)
    rows = [("hot", n, rng.randrange(60)) for n in range(301)] + [
        ("one", 0, 7),
        ("two", 0, 1),
        ("two", 1, 2),
    ]
    fractions = {"low": 0.0, "quarter": 0.25, "middle": 0.5, "most": 0.99, "high": 1.0}
    expected = [
        (
            key,
            *numpy.quantile(
                [value for k, _, value in rows if k == key], list(fractions.values())
            ),
        )
        for key in ("hot", "one", "two")
    ]
    df = create_df(spark, SERIES, [*rows, ("two", 2, None), ("none", 0, None)])
    assert_rows_equal(exact_quantiles(df, ["key"], "value", **fractions), expected)


def test_explode_range_crosses_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK", 4)
    intervals = [(1, 0), (5, 5), (-2, 1), (0, 4), (10, 22), (None, 3)]
    df = create_df(spark, Table("spans", {"low": "int", "high": "int"}), intervals)
    expected = [
        (low, high, n) for low, high in intervals[:-1] for n in range(low, high + 1)
    ]
    assert_rows_equal(ranges.explode_range(df, "low", "high", "n"), expected)


def test_overlapping_pairs_returns_each_pair_once(spark, sliced):
    rng = Random(7)
    starts = [rng.randrange(80) for _ in range(200)]
    lengths = [1, 1, 2, 5, 60]
    intervals = [
        (rng.choice("aaaab"), n, start, start + rng.choice(lengths))
        for n, start in enumerate(starts)
    ]
    df = create_df(
        spark,
        Table("spans", {"key": "string", "n": "int", "since": "int", "until": "int"}),
        intervals,
    )
    pairs_df = ranges.overlapping_pairs(df, ["key"], "since", "until")
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert_rows_equal(
        pairs_df.selectExpr(
            "least(earlier.n, later.n)", "greatest(earlier.n, later.n)"
        ),
        expected,
    )


def test_connected_components_of_chains_rings_and_stars(spark):
    nodes = Random(8).sample(range(1000), 130)
    chain = nodes[:70]
    ring = nodes[70:80]
    star = nodes[80:129]
    isolated = nodes[129]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((max(star), node) for node in star),
    ]
    edges_df = create_df(
        spark,
        Table("edges", {"a": "int", "b": "int"}),
        [*edges, edges[0][::-1], (isolated, isolated)],
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
    ]
    assert_rows_equal(connected_components(edges_df, "a", "b"), expected)


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b}).union(
                components.get(a, ()), components.get(b, ())
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_fuzzy_self_join_matches_brute_force_for_every_strategy(spark, crowded):
    rng = Random(9)
    samples = {
        (rng.choice([1, 1, 2]), "".join(rng.choices("AB𝔸", k=rng.randrange(11))))
        for _ in range(260)
    }
    rows = [(block, node, text) for node, (block, text) in enumerate(sorted(samples))]
    df = create_df(
        spark, Table("texts", {"part": "int", "id": "int", "word": "string"}), rows
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and edit_distance(a[2], b[2]) <= 2
    ]
    assert_rows_equal(
        fuzzy_self_join(df, "part", "id", "word", crowded=crowded), expected
    )

    spanning_pairs = to_sorted_tuples(
        fuzzy_self_join(df, "part", "id", "word", crowded=crowded, spanning=True)
    )
    assert set(spanning_pairs) <= set(expected) and find_connected_components(
        spanning_pairs
    ) == find_connected_components(expected)


@pytest.mark.parametrize("crowded", [0, 1000])
def test_fuzzy_self_join_by_kind_preserves_clusters_for_any_match_rule(spark, crowded):
    rng = Random(10)
    words = sorted(
        {"".join(rng.choices("ABC", k=rng.randrange(3, 9))) for _ in range(200)}
    )
    rows = [
        (node, word, rng.randrange(3), rng.choice([1, 2, None]))
        for node, word in enumerate(words)
    ]
    df = create_df(
        spark,
        Table("texts", {"id": "int", "word": "string", "sort": "int", "team": "int"}),
        rows,
    )
    actual_pairs = to_sorted_tuples(
        fuzzy_self_join(
            df, "1", "id", "word", kind="sort", side="team", crowded=crowded
        )
    )
    all_pairs = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if a[3] is None or a[3] != b[3]
    ]

    def find_clusters(pairs: list[tuple], max_edits: int, kinds: set) -> set[frozenset]:
        matching_pairs = (
            pair for pair in pairs if {rows[node][2] for node in pair} == kinds
        )
        return find_connected_components(
            [
                (a, b)
                for a, b in matching_pairs
                if edit_distance(words[a], words[b]) <= max_edits
            ]
        )

    for rule in product((1, 2), ({0}, {0, 1}, {1, 2})):
        assert find_clusters(actual_pairs, *rule) == find_clusters(all_pairs, *rule)


def test_spanning_pair_count_is_bounded_for_dense_cluster(spark):
    df = spark.range(2_000).selectExpr(
        "1 AS part", "id", "format_string('PERSON %04d', id) AS word"
    )
    pairs = to_sorted_tuples(
        fuzzy_self_join(df, "part", "id", "word", spanning=True, crowded=1)
    )
    assert len(find_connected_components(pairs)) == 1 and len(pairs) < 20 * 2_000


@pytest.mark.parametrize("part_items", [3, 256])
def test_frequent_pairs_counts_every_basket(spark, sliced, part_items):
    rng = Random(10)
    basket_items = [(0, item) for item in range(0, 200, 2)]
    basket_items += [(rng.randrange(1, 12), rng.randrange(40)) for _ in range(150)]
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    df = create_df(spark, Table("held", {"owner": "int", "thing": "int"}), basket_items)
    assert_rows_equal(frequent_pairs(df, "owner", "thing", part_items), expected)
