"""Exact string similarity join for edit distances up to two, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import salted_join
from custody_ledger.sources.scratch import materialize

MAX_EDITS = 2

# A segment shared by more texts than this is not used to generate candidate pairs.
LARGE_BUCKET_THRESHOLD = 64

_NUM_SEGMENTS = MAX_EDITS + 1

# Positions to probe in a text for the segments of a match that has `length_diff` fewer characters. The shift
# of segment `segment_idx` is bounded by `segment_idx` edits from the left and the remaining edits from the right
# (Li et al., "PASS-JOIN", 2011).
_PROBES = [
    (length_diff, segment_idx, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment_idx in range(_NUM_SEGMENTS)
    for shift in range(-segment_idx, segment_idx + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment_idx
]
_INDEX_SEGMENTS = [(0, segment_idx, 0) for segment_idx in range(_NUM_SEGMENTS)]

# Bitmask of the characters present in a text. An edit flips at most two bits, which prunes most candidates
# far more cheaply than computing their edit distance.
_CHAR_BITMASK_SQL = "aggregate(split(text, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 64))"


def fuzzy_self_join(
    df: DataFrame,
    block: str,
    node: str,
    text: str,
    *,
    kind: str | None = None,
    side: str = "int(NULL)",
    spanning: bool = False,
    crowded: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``node_a < node_b`` in the same block whose texts are within edit distance two.

    Texts should be distinct within a block. Two edits leave one of a text's three segments unchanged, so
    only texts that share a segment are compared. Buckets larger than ``crowded``, such as a common surname, are
    matched by wildcard patterns instead, which cost more per text but produce no false positives.
    Neither strategy misses a pair, except that rows with the same non-null ``side`` are not paired.

    Two options keep the cost linear even when thousands of texts are near-duplicates. With ``spanning``,
    transitively connected pairs may be omitted, which is sufficient for clustering. With ``kind``, pairs are
    omitted only via rows of the same kind, and the connecting pairs have no greater edit distance. Any linkage
    rule based on the two kinds and a maximum edit distance therefore produces the same clusters.
    """
    texts = df.selectExpr(
        f"{block} AS block",
        f"{node} AS node",
        f"{text} AS text",
        f"{kind or node} AS kind",
        f"{side} AS side",
    )
    texts = texts.selectExpr(
        "*",
        "xxhash64(block, node) AS handle",
        f"coalesce({_CHAR_BITMASK_SQL}, 0) AS letters",
    )
    segments = _segment_keys(texts, _INDEX_SEGMENTS)
    probes = _segment_keys(texts, _PROBES)
    large_buckets = materialize(
        segments.groupBy("key").count().filter(f"count > {crowded}").select("key")
    )
    if large_buckets.isEmpty():
        return _compare_by_segment(texts, probes, segments).distinct()
    large_bucket_probes = materialize(
        salted_join(probes, large_buckets, ["key"], "semi")
    )
    bucket_sides = large_bucket_probes.groupBy("key").agg(
        *named_exprs(several="count(side) < count(*) OR min(side) < max(side)")
    )
    large_bucket_texts = (
        salted_join(
            large_bucket_probes, bucket_sides.filter("several"), ["key"], "semi"
        )
        .drop("key")
        .distinct()
    )
    small_bucket_pairs = _compare_by_segment(
        texts, probes, salted_join(segments, large_buckets, ["key"], "anti")
    )
    return small_bucket_pairs.union(
        _match_by_wildcard_pattern(large_bucket_texts, spanning)
    ).distinct()


def _segment_keys(
    texts: DataFrame, probes: Sequence[tuple[int, int, int]]
) -> DataFrame:
    probes_sql = ", ".join(f"struct{probe}" for probe in probes)
    segment_bounds = texts.selectExpr(
        "*", f"inline(array({probes_sql})) AS (shorter, part, shift)"
    ).selectExpr(
        "*",
        "length(text) - shorter AS size",
        f"int(size * part div {_NUM_SEGMENTS}) AS start",
        f"int(size * (part + 1) div {_NUM_SEGMENTS}) AS stop",
    )
    key_sql = "xxhash64(block, size, part, substring(text, start + shift + 1, stop - start)) AS key"
    return segment_bounds.filter("size >= 0 AND start + shift >= 0").selectExpr(
        *texts.columns, key_sql
    )


def _compare_by_segment(
    texts: DataFrame, probes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Match on segment keys, shuffling a ``handle`` instead of the text; join texts back to verify candidates."""
    # Keys multiply the rows after the scan, so force a sort-merge join: file sizes could wrongly trigger a broadcast.
    segment_index = segments.selectExpr(
        "key",
        "handle AS other_handle",
        "letters AS other_letters",
        "side AS other_side",
    )
    joined = salted_join(
        probes.select("key", "handle", "letters", "side"),
        segment_index.hint("merge"),
        ["key"],
    )
    joined = joined.filter("(side = other_side) IS NOT TRUE")
    candidates = joined.filter(
        f"handle <> other_handle AND bit_count(letters ^ other_letters) <= {2 * MAX_EDITS}"
    )
    pairs = candidates.selectExpr(
        "least(handle, other_handle) AS handle_a",
        "greatest(handle, other_handle) AS handle_b",
    )
    pairs = pairs.distinct()
    for suffix in "ab":
        pairs = pairs.join(
            texts.selectExpr(
                f"handle AS handle_{suffix}", f"struct(block, node, text) AS {suffix}"
            ),
            f"handle_{suffix}",
        )
    matches = pairs.filter(
        f"a.block = b.block AND levenshtein(a.text, b.text, {MAX_EDITS}) >= 0"
    )
    return matches.selectExpr(
        "least(a.node, b.node) AS node_a", "greatest(a.node, b.node) AS node_b"
    )


def _match_by_wildcard_pattern(texts: DataFrame, spanning: bool) -> DataFrame:
    """Pair texts that match the same pattern of two wildcards, each matching zero or one character.

    Two texts share such a pattern if and only if they are within edit distance two, and share a one-wildcard
    pattern if they are one edit apart. A text's odd slots are its characters and its even slots are the gaps around
    them; the slot past the end means no second wildcard. The number of distinct texts per pattern is bounded by
    the alphabet size, not the table size. Each is paired with the first text of every kind that matches the pattern.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(num_partitions, "node").selectExpr(
        "*", "2 * length(text) AS last"
    )
    first_slots = texts.selectExpr("*", "explode(sequence(0, last)) AS first")
    slot_pairs = first_slots.selectExpr(
        "*", "explode(sequence(first + first % 2, last + 1)) AS second"
    )
    remaining_text_sql = "overlay(overlay(text, '', int(second / 2) + 1, second % 2), '', int(first / 2) + 1, first % 2)"
    pattern_sql = f"concat_ws(' ', first div 2, if(second > last, -1, second div 2 - first % 2), {remaining_text_sql}) AS pattern"
    patterns = slot_pairs.selectExpr("block", "node", "kind", "side", pattern_sql)
    if spanning:
        star_edges = patterns.selectExpr(
            "min(node) OVER (PARTITION BY block, pattern) AS lowest", "node"
        )
        return star_edges.filter("node > lowest")
    shared_patterns = patterns.selectExpr(
        "*", "count(*) OVER (PARTITION BY block, pattern) AS size"
    ).filter("size > 1")
    groups = shared_patterns.groupBy("block", "pattern").agg(
        *named_exprs(fit="sort_array(collect_list(struct(kind, side, node)))")
    )
    # Texts that are one edit apart share dozens of patterns, so deduplicate identical groups.
    groups = groups.select("fit").distinct()
    is_first_sql = "NOT (one.kind <=> get(fit, k - 1).kind AND one.side <=> get(fit, k - 1).side) OR k = 0"
    representatives = groups.selectExpr(
        "fit", f"explode(filter(fit, (one, k) -> {is_first_sql})) AS a"
    )
    pairs = representatives.selectExpr("a", "explode(fit) AS b").filter(
        "a.node <> b.node AND (a.side = b.side) IS NOT TRUE"
    )
    return pairs.selectExpr("least(a.node, b.node)", "greatest(a.node, b.node)")
