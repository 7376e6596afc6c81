"""Near-duplicate detection with SimHash (Charikar, 2002) and exact tile-by-tile comparison.

Distinct fingerprints are grouped into tiles by popcount (number of set bits). Each pair of tiles is compared
exhaustively by Hamming distance. Tile pairs whose popcounts differ by more than the radius are skipped, since
they cannot contain a match.

To keep the cost proportional to the corpus size, tiles are built within shards of a fixed expected size. The
bits are split into ``radius + 1`` blocks, and each fingerprint is assigned to one shard per block by hashing
that block's value. Matching fingerprints agree on at least one block and share a shard, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from custody_ledger.llm.batches import map_texts
from custody_ledger.llm.columns import (
    first_per_key,
    metadata_sort_key,
    row_key,
    unique_column_name,
)
from custody_ledger.llm.staging import Workspace, materialize_for_app
from custody_ledger.llm.union_find import find_roots

SEED = 42
SHARD_ROWS = 32_768
TILE_ROWS = 4_096
_CHUNK_ROWS = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    shard_rows: int = SHARD_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its group).

    Fingerprints match when their Hamming distance is at most ``radius``, and groups are the connected
    components of those matches. ``shard_rows`` and ``tile_rows`` only affect performance. Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, radius, shard_rows, tile_rows
    )
    return fingerprints_df.join(representatives_df, "fingerprint").selectExpr(
        "row.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by hashes of the text and other columns. Exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(docs, "row")
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), radius, SHARD_ROWS, TILE_ROWS
    )
    deduplicated_df = first_per_key(
        docs.withColumn(key_col, row_key()), key_col, metadata_sort_key(docs)
    )
    return deduplicated_df.join(
        representatives_df.select(col("first").alias(key_col)).distinct(),
        key_col,
        "semi",
    ).drop(key_col)


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the 64-bit SimHash of a text: the bits set in more than half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    tokens = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(tokens[k:] for k in range(min(shingle_words, len(tokens)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = docs.select(
        row_key().alias("row"),
        map_texts(col("text"), fingerprint_batch, "long").alias("fingerprint"),
    )
    return materialize_for_app(fingerprints_df)


def _find_group_representatives(
    fingerprints_df: DataFrame, radius: int, shard_rows: int, tile_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the lowest row key in its group, returned as ``first``."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    with Workspace(fingerprints_df.sparkSession) as workspace:
        distinct_df = workspace.table(
            fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("first"))
        )
        num_shards = max(1, math.ceil(distinct_df.count() / shard_rows))
        tiles_df = workspace.table(
            _build_tiles(distinct_df, radius, num_shards, tile_rows, workspace)
        )
        roots_df = find_roots(
            _find_similarity_edges(_pair_tiles(tiles_df, radius), radius), workspace
        ).toDF("fingerprint", "root")
        components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        components_df = workspace.table(components_df)
        representatives_df = workspace.table(
            components_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        return materialize_for_app(
            components_df.drop("first")
            .join(representatives_df, "root")
            .select("fingerprint", "first")
        )


def _build_tiles(
    distinct_df: DataFrame,
    radius: int,
    num_shards: int,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Group fingerprints by shard and popcount, then hash-partition each group into tiles of about ``tile_rows``."""
    num_blocks = radius + 1
    block_masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    shard_ids = [
        block * num_shards
        + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_shards))
        for block, mask in enumerate(block_masks.view(np.int64).tolist())
    ]
    popcount = bit_count("fingerprint").alias("ones")
    sharded_df = distinct_df.select(
        "fingerprint", popcount, explode(array(*shard_ids)).alias("shard")
    )
    tile_counts_df = workspace.table(
        sharded_df.groupBy("shard", "ones").agg(
            ceil(count("*") / tile_rows).alias("parts")
        )
    )
    tile_index = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    grouped_by_tile = sharded_df.join(tile_counts_df, ["shard", "ones"]).groupBy(
        "shard", "ones", tile_index
    )
    return grouped_by_tile.agg(collect_list("fingerprint").alias("members"))


def _pair_tiles(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Self-join tiles within each shard, returning each pair whose popcounts differ by at most ``radius`` once."""
    right_tiles_df = tiles_df.toDF("shard", "other_ones", "other_part", "others")
    left_keys_df = tiles_df.selectExpr(
        "shard",
        "ones",
        "part",
        f"explode(sequence(ones, ones + {radius})) AS other_ones",
    )
    pair_keys_df = left_keys_df.join(
        right_tiles_df.drop("others"), ["shard", "other_ones"]
    ).filter("ones < other_ones OR part <= other_part")
    tile_pairs_df = pair_keys_df.join(tiles_df, ["shard", "ones", "part"]).join(
        right_tiles_df, ["shard", "other_ones", "other_part"]
    )
    return tile_pairs_df.select("members", "others")


def _find_similarity_edges(tile_pairs_df: DataFrame, radius: int) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(batch["members"], batch["others"])
            edges = [
                _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in tile_pairs
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    return tile_pairs_df.mapInArrow(compare_tiles, "a long, b long")


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles exhaustively and return at most one edge per fingerprint, enough to connect all matches."""
    nodes = np.concatenate([np.sort(left), np.sort(right)])
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = bits[start : min(start + _CHUNK_ROWS, len(left))]
        distances = np.bitwise_count(chunk[:, None] ^ bits[len(left) :])
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            _union_components(roots, rows + start, columns + len(left))
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
