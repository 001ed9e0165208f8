"""Compute link counts and clusters from near-duplicate buckets without materializing all pairs.

Pairs exist only within a tile: two bounded-size blocks that one task compares as matrices. Large
buckets are split into many tiles, and each tile returns at most one row per item, so a large group
of near duplicates neither overloads a task nor produces quadratic output.

1. Screening compares compact sketches within each bucket's tiles. Items that may match form
   candidate groups; all others are filtered out.
2. Candidates are reassigned to blocks, colocating related items. Each is sent with its full data
   to the tiles that pair its block with every block in its candidate groups. A pair is therefore
   compared in only one tile, however many buckets it shared, and its link is counted once.
3. Each tile emits a spanning forest of its linked items, and the forests are merged into clusters.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.batches import release_memory
from marginkit.llm.corpus import materialize_and_release_shuffles
from marginkit.operators.combine import lookup
from marginkit.operators.components import connected_components

# Compares two blocks and returns a boolean matrix of matching row pairs.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Upper bounds on the average block size, in items and in bytes of full item data.
BLOCK_ITEMS = 256
BLOCK_BYTES = 8 << 20


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return the smallest `id` and the number of `copies` for each non-null `fingerprint`."""
    groups = items.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialize_and_release_shuffles(
        groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def screen_candidates(
    bucket_members: DataFrame, screen_fn: Comparison, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return candidates for exact comparison: `id`, `block` and the `partners` blocks to check.

    Args:
        bucket_members: Rows with `bucket`, the bucket's `size`, `id`, the item's full data size in
            `bytes`, and the columns that `screen_fn` reads.
    """
    num_blocks = F.ceil(F.col("size") / block_items)
    blocked_members = bucket_members.withColumns(
        {
            "block": F.pmod(F.xxhash64("id"), num_blocks),
            "partners": F.sequence(F.lit(0), num_blocks - 1),
        }
    )
    candidate_groups = materialize_and_release_shuffles(
        _compare_tiles(
            blocked_members.withColumn("copies", F.lit(1)), "bucket", screen_fn
        )
    )

    effective_bytes = F.greatest(F.max("bytes"), F.lit(BLOCK_BYTES // block_items))
    primary_groups = candidate_groups.groupBy("id").agg(
        F.min("root").alias("home"), effective_bytes.alias("load")
    )
    block_counts = primary_groups.groupBy("home").agg(
        F.ceil(F.sum("load") / BLOCK_BYTES).alias("blocks")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), "blocks"))
    block_assignments = materialize_and_release_shuffles(
        lookup(primary_groups, block_counts, "home").select("id", block.alias("block"))
    )
    return (
        candidate_groups.join(block_assignments, "id")
        .groupBy("tile", "root")
        .agg(
            F.collect_list(F.struct("id", "block")).alias("items"),
            F.sort_array(F.collect_set("block")).alias("reached"),
        )
        .select(F.inline("items"), "reached")
        .groupBy("id", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("reached"))).alias("partners"))
    )


def verify(candidates: DataFrame, verify_fn: Comparison) -> DataFrame:
    """Verify candidates and return `n_links` and `class_id` for each `id` with a match.

    `class_id` is the smallest id in the item's connected component.

    Args:
        candidates: Output of `screen_candidates`, plus `bytes`, the number of `copies` each item
            represents, and the columns that `verify_fn` reads.
    """
    matches = materialize_and_release_shuffles(
        _compare_tiles(candidates, F.lit(0), verify_fn)
    )
    components = connected_components(matches.selectExpr("id AS a", "root AS b"))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    classes = lookup(components, class_ids, "component").selectExpr(
        "node AS id", "class_id"
    )
    return materialize_and_release_shuffles(
        matches.groupBy("id").agg(F.sum("links").alias("n_links")).join(classes, "id")
    )


def propagate_to_duplicates(
    items: DataFrame, duplicate_groups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Derive `n_links` and `class_id` for every `id` from its duplicate group's representative."""
    by_fingerprint = duplicate_groups.join(matches, "id", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
    return (
        items.select("id", "fingerprint")
        .transform(lookup, by_fingerprint.where("n_links > 0"), "fingerprint", "left")
        .selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
    )


def _compare_tiles(
    items: DataFrame, scope: Column | str, compare_fn: Comparison
) -> DataFrame:
    """Compare items within each `tile` and return the `links` count and `root` of matched items.

    The root is the smallest id in the item's connected component within that tile.
    """
    block, partner = F.col("block"), F.col("partner")
    tiled_items = (
        items.withColumn("partner", F.explode("partners"))
        .withColumn(
            "tile",
            F.xxhash64(scope, F.least(block, partner), F.greatest(block, partner)),
        )
        .withColumn(
            "side", F.when(block < partner, -1).when(block > partner, 1).otherwise(0)
        )
        .drop("block", "partner", "partners", "bucket", "size")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _group_batches_by_tile(batches):
            results = [
                matches
                for tile in tiles
                if (matches := _compare_tile(tile, compare_fn)) is not None
            ]
            if results:
                yield pa.concat_batches(results)
        release_memory()

    # Set the partition count explicitly: tiles need far more compute than their size suggests.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_items.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(
            compare_partition,
            "tile bigint, id bigint, bytes bigint, root bigint, links bigint",
        )
    )


def _group_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Split batches sorted by `tile` into one batch per tile, merging tiles that span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        tile_starts = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1)]
        yield [batch[start:end] for start, end in pairwise(tile_starts)]
        pending = [batch[tile_starts[-1] :]]
    yield pending


def _compare_tile(
    tile: pa.RecordBatch, compare_fn: Comparison
) -> pa.RecordBatch | None:
    sides = tile["side"].to_numpy()
    if not sides.any():
        src, dst = np.nonzero(np.triu(compare_fn(tile, tile), 1))
    elif sides.min() < sides.max():
        left = np.flatnonzero(sides < 0)
        right = np.flatnonzero(sides > 0)
        src, dst = np.nonzero(compare_fn(tile.take(left), tile.take(right)))
        src, dst = left[src], right[dst]
    else:
        return None
    if not src.size:
        return None
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = tile["id"].to_numpy()[_component_roots(len(tile), src, dst)]
    result = tile.select(["tile", "id", "bytes"]).append_column("root", roots)
    return result.append_column("links", link_counts.astype(np.int64)).filter(
        link_counts > 0
    )


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (`src`, `dst`)."""
    parent = np.arange(num_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
