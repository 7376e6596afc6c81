"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

1. Compute a MinHash signature from each line's character shingles and split it into LSH bands.
2. Treat lines that share a band as candidates, and add an edge if their exact Jaccard similarity meets the threshold.
3. Find connected components with union-find and keep the first line of each.

To avoid expanding a bucket with thousands of variants into all pairs, its lines are first compared with its
most frequent line, the pivot. Each pair that no pivot has connected is then either pruned by an exact bound
or compared, so the components are the same as if all candidate pairs had been compared.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode_outer,
    expr,
    greatest,
    inline,
    length,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from custody_ledger.functions.sql import named_exprs
from custody_ledger.llm.columns import (
    WORD,
    first_per_key,
    let,
    metadata_sort_key,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from custody_ledger.llm.staging import Workspace, materialize_for_app
from custody_ledger.llm.union_find import find_roots
from custody_ledger.operators.skew import find_hot_keys

# The top bits of a 32-bit shingle hash select its bin, and the remaining bits are its rank within that bin.
_BIN_BITS, _RANK_BITS = 5, 27
_BINS = 1 << _BIN_BITS
# Buckets are salted to spread them across tasks, with about this many lines per salt value (``lane``).
_LANE_LINES = 256
_SKETCH_WORDS = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate matching settings. The default bands recall about 99% of pairs at Jaccard 0.8, 99.9% at 0.85."""

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4

    def shingle_starts(self, encoded: Column, char_bytes: int) -> Column:
        """Return the 1-based byte position of each shingle in an encoded line. A short line is a single shingle."""
        last_offset = greatest(
            length(encoded) - char_bytes * self.shingle_chars, lit(0)
        )
        return sequence(lit(1), last_offset + 1, lit(char_bytes))

    def shingle_hash(self, encoded: Column, char_bytes: int, start: Column) -> Column:
        return xxhash64(substring(encoded, start, lit(char_bytes * self.shingle_chars)))

    def shingles(self, line_col: str) -> Column:
        """Return the shingle hashes of ``line_col``, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self.shingle_starts(encoded, 4),
                lambda start: self.shingle_hash(encoded, 4, start),
            )

        return let(_encode_fixed_width(line_col, 4), hash_shingles)

    def band_bins(self) -> list[list[int]]:
        """Return the bin indices of each band, shuffled because adjacent bins of a short line are correlated."""
        rng = random.Random(1)
        total_rows = self.bands * self.band_rows
        shuffled_bins = [
            bin_index
            for _ in range(0, total_rows, _BINS)
            for bin_index in rng.sample(range(_BINS), _BINS)
        ]
        return [
            shuffled_bins[start : start + self.band_rows]
            for start in range(0, total_rows, self.band_rows)
        ]


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Texts are split on line feeds. The first occurrence is kept, ordering by ``doc_id`` (nulls last), text hash
    and line position. Lines and shingles are identified by 64-bit hashes. Blank lines are neither counted nor
    removed. A null text stays null, and a document keeps its row even if all its lines are removed. Rows with
    the same ID and text are deduplicated. Other columns are preserved unless they share a name with an output
    column. Empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.table(_compute_minhash_buckets(docs, similarity))
        members = workspace.table(_bucket_members(lines))
        # Few lines are candidates, so a shuffle hash join is much cheaper than a sort-merge join over all lines.
        candidates = lines.join(
            members.select("node").hint("shuffle_hash"), "node", "semi"
        )
        texts = workspace.table(_candidate_texts(docs, candidates))
        roots = find_roots(
            _find_similarity_edges(members, texts, similarity, workspace), workspace
        )
        retained_lines = lines.join(
            _find_duplicate_nodes(roots, texts).hint("shuffle_hash"), "node", "anti"
        ).select("place.*")
        # Repartition first: a row's lines are spread across all tasks, so map-side aggregation would be wasted.
        retained_positions = materialize_for_app(
            retained_lines.repartition("row")
            .groupBy("row")
            .agg(collect_list("position"))
        )
    return _rebuild_texts(docs, retained_positions)


def _encode_fixed_width(line_col: str, char_bytes: int) -> Column:
    """Encode a line with ``char_bytes`` bytes per character, so shingles can be sliced without scanning the line.

    With two bytes, a character above U+FFFF counts as two. This is cheaper and accurate enough to select candidates.
    """
    return encode(line_col, {2: "UTF-16LE", 4: "UTF-32"}[char_bytes])


def _compute_minhash_buckets(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's first occurrence (``place``), LSH ``buckets`` and ``node`` ID.

    More frequent lines get lower node IDs. Signatures use one-permutation MinHash (Li et al., 2012). Every shingle
    is hashed and compared with its bin's minimum in one code-generated loop in the task that reads the line, so a
    signature depends only on the line's shingle set.
    """
    # Codegen evaluates a column at its first use, which for these keys is inside the shingle loop. Passing them
    # through a generator ensures that each text and line is hashed only once.
    split_docs = docs.select(
        inline(array(row_key())), split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        "*", posexplode_outer("lines").alias("position", "line")
    ).filter(col("line").rlike(WORD))
    lines = lines.withColumn("line_hash", explode_outer(array(xxhash64("line"))))
    keys = ["no_id", "doc_id", "text_hash", "position", "line_hash"]
    lines = lines.withColumn("characters", _encode_fixed_width("line", 2))
    starts = lines.withColumn(
        "start", explode_outer(similarity.shingle_starts(col("characters"), 2))
    )
    shingle = shiftright(
        similarity.shingle_hash(col("characters"), 2, col("start")), 32
    ).cast("int")

    bin_aggs = {
        f"bin_{k}": f"min(shingle) FILTER (WHERE shingle >>> {_RANK_BITS} = {k})"
        for k in range(_BINS)
    }
    signatures = _densify_bins(
        starts.withColumn("shingle", shingle)
        .groupBy(*keys)
        .agg(*named_exprs(**bin_aggs))
    )
    minima = [
        col(f"bin_{k}").bitwiseXOR((k << _RANK_BITS) - 2**31) for k in range(_BINS)
    ]
    buckets = (
        xxhash64(lit(band), *(minima[k] for k in bins))
        for band, bins in enumerate(similarity.band_bins())
    )
    bucketed = signatures.select(*keys, array(*buckets).alias("buckets"))
    bucketed = bucketed.withColumn(
        "place", expr("struct(struct(no_id, doc_id, text_hash) AS row, position)")
    )
    distinct_lines = bucketed.groupBy("line_hash").agg(
        *named_exprs(first="min(struct(place, buckets))", n="count(*)")
    )
    return distinct_lines.selectExpr(
        "monotonically_increasing_id() - shiftleft(floor(log2(n)), 56) AS node",
        "first.*",
    )


def _densify_bins(minima: DataFrame) -> DataFrame:
    """Fill each empty bin from the non-empty bin whose index is nearest by XOR distance."""
    for bit in range(_BIN_BITS):
        minima = minima.withColumns(
            {
                f"bin_{k}": coalesce(f"bin_{k}", f"bin_{k ^ 1 << bit}")
                for k in range(_BINS)
            }
        )
    return minima


def _bucket_members(lines: DataFrame) -> DataFrame:
    """Return the members of every bucket with multiple lines, with its ``pivot`` and salt count (``lanes``).

    A window needs only one shuffle. Hot buckets too large for one task use map-side aggregation instead.
    """
    entries = lines.select("node", explode_outer("buckets").alias("bucket"))
    aggs = {"pivot": "min(node)", "size": "count(*)"}
    hot_keys = find_hot_keys(entries, ["bucket"])
    window_exprs = named_exprs(
        **{name: f"{agg} OVER (PARTITION BY bucket)" for name, agg in aggs.items()}
    )
    members = entries.filter(
        f"NOT {hot_keys.condition}" if hot_keys else "true"
    ).select("*", *window_exprs)
    if hot_keys:
        hot_entries = entries.filter(hot_keys.condition)
        # Safe to broadcast: one row per hot bucket, and there are at most MAX_SLICES of those.
        hot_stats = broadcast(hot_entries.groupBy("bucket").agg(*named_exprs(**aggs)))
        members = members.unionByName(hot_entries.join(hot_stats, "bucket"))
    return members.filter("size > 1").selectExpr(
        "bucket", "node", "pivot", f"ceil(size / {_LANE_LINES}) AS lanes"
    )


def _candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Look up the text of each candidate, returning ``node``, ``place`` and ``line``."""
    by_row = (
        candidates.select("place.row", "node", "place")
        .repartition("row")
        .groupBy("row")
    )
    row_candidates = by_row.agg(collect_list(struct("node", "place")).alias("wanted"))
    joined = first_per_key(
        docs.select(row_key().alias("row"), "text"), "row", col("row")
    ).join(row_candidates, "row")
    lookup_sql = "transform(wanted, one -> struct(one.node AS node, one.place AS place, lines[one.place.position] AS line))"
    return joined.select("wanted", split("text", "\n").alias("lines")).selectExpr(
        f"inline({lookup_sql})"
    )


def _find_similarity_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges that connect every similar candidate pair, directly or transitively."""
    non_pivots = members.filter("node <> pivot")
    pivot_edges = workspace.table(
        _verify_pairs(
            non_pivots.selectExpr("node AS a", "pivot AS b"), texts, similarity
        )
    )
    hubs = pivot_edges.groupBy("a").agg(F.min("b")).toDF("node", "hub")
    with_hubs = non_pivots.join(hubs, "node", "left").withColumn(
        "hub", coalesce("hub", "node")
    )
    hub_sizes = with_hubs.groupBy("bucket", "hub").count().groupBy("bucket")
    multi_hub_buckets = hub_sizes.agg(
        *named_exprs(main="max(struct(count, hub)).hub", hubs="count(*)")
    ).filter("hubs > 1")
    unresolved = workspace.table(
        with_hubs.join(workspace.table(multi_hub_buckets), "bucket")
    )
    sketched = workspace.table(
        unresolved.join(
            _compute_sketches(texts.join(unresolved, "node", "semi"), similarity),
            "node",
        )
    )
    return pivot_edges.unionByName(
        _verify_pairs(
            _find_cross_hub_pairs(sketched, similarity.threshold), texts, similarity
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Keep the pairs whose full shingle sets have a Jaccard similarity at or above the threshold."""
    lines = texts.select("node", "line")
    line_pairs = (
        pairs.distinct()
        .join(lines.toDF("b", "other"), "b")
        .join(lines.toDF("a", "line"), "a")
    )
    shingled = with_struct_fields(
        line_pairs,
        struct(*(similarity.shingles(side).alias(side) for side in ("line", "other"))),
    )
    shingled = with_struct_fields(
        shingled, struct(size(array_union("line", "other")).alias("either"))
    )
    # Counting duplicate shingles gives an upper bound on the overlap, which rejects most pairs without an intersection.
    max_overlap = "size(line) + size(other) - either"
    overlap = "size(array_intersect(line, other))"
    jaccard = f"CASE WHEN ({max_overlap}) / either >= {similarity.threshold}D THEN {overlap} / either END"
    return shingled.filter(expr(jaccard) >= similarity.threshold).select("a", "b")


def _compute_sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's shingle set ``size`` and a bitmap sketch in which each distinct shingle flips one bit."""
    shingles = texts.select(
        "node",
        explode_outer(array_distinct(similarity.shingles("line"))).alias("shingle"),
    )
    bits = shingles.selectExpr(
        "node",
        f"pmod(shingle >> 6, {_SKETCH_WORDS}) AS word",
        "1L << int(shingle & 63) AS bit",
    )
    bitmap_words = bits.groupBy("node", "word").agg(
        *named_exprs(bits="bit_xor(bit)", size="count(*)")
    )
    sketch_aggs = {
        f"sketch_{k}": f"bit_or(if(word = {k}, bits, 0L))" for k in range(_SKETCH_WORDS)
    }
    return bitmap_words.groupBy("node").agg(
        *named_exprs(size="sum(size)", **sketch_aggs)
    )


def _find_cross_hub_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find possibly similar pairs in the same bucket but different hubs, probing from outside the largest hub.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference,
    which prunes most pairs in the join condition (Sandes et al., "Bitmap filter", 2020).
    """
    replicated = (
        members.filter("hub <> main")
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        .alias("x")
    )
    salted = members.withColumn("lane", expr("pmod(xxhash64(node), lanes)")).alias("y")
    hamming_distance = " + ".join(
        f"bit_count(x.sketch_{k} ^ y.sketch_{k})" for k in range(_SKETCH_WORDS)
    )
    max_distance = f"(x.size + y.size) * {(1 - threshold) / (1 + threshold) + 1e-9}D"
    join_condition = f"""x.bucket = y.bucket AND x.lane = y.lane AND (y.hub = y.main OR y.hub < x.hub)
        AND abs(x.size - y.size) <= {max_distance} AND {hamming_distance} <= {max_distance}"""
    pairs = salted.join(replicated, expr(join_condition))
    return pairs.selectExpr(
        "greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b"
    )


def _find_duplicate_nodes(roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every node except the first occurrence in each connected component."""
    components = texts.join(roots, "node", "left").selectExpr(
        "node", "place", "coalesce(root, node) AS root"
    )
    canonical_nodes = components.groupBy("root").agg(
        min_by("node", "place").alias("node")
    )
    return texts.select("node").join(canonical_nodes, "node", "anti")


def _rebuild_texts(docs: DataFrame, retained_positions: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed for its row in ``retained_positions``."""
    key_col = unique_column_name(docs, "row")
    positions_col = unique_column_name(docs, "positions")
    distinct_docs = first_per_key(
        docs.withColumn(key_col, row_key()), key_col, metadata_sort_key(docs)
    )
    retained = coalesce(col(positions_col), array())

    def rebuild_text(lines: Column) -> Column:
        def build_result(blank_positions: Column) -> Column:
            text = array_join(
                transform(
                    sort_array(concat(retained, blank_positions)), lambda k: lines[k]
                ),
                "\n",
            )
            n_lines = coalesce(
                array_size(lines) - array_size(blank_positions), lit(0)
            ).cast("long")
            n_removed = n_lines - size(retained)
            return struct(
                text.alias("text"),
                n_lines.alias("n_lines"),
                n_removed.alias("n_removed_lines"),
            )

        return let(
            array_compact(transform(lines, lambda line, k: when(~line.rlike(WORD), k))),
            build_result,
        )

    joined = distinct_docs.join(
        retained_positions.toDF(key_col, positions_col), key_col, "left"
    )
    return with_struct_fields(joined, let(split("text", "\n"), rebuild_text)).drop(
        key_col, positions_col
    )
