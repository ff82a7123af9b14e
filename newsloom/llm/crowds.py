"""Find the edges that neighbour comparisons may have missed in the dense regions of an LSH forest.

A dense region is either one large cluster of near duplicates, already connected by neighbour comparisons, or many texts
that share a passage but little else. Either way, few of its shingle sets remain candidates, and those are compared
exactly:

1. A shingle unique to one set across the dense regions cannot add to an overlap. Sets with too many of them are pruned.
2. In each region, the component with the most candidates is the leader. Comparisons within it are unnecessary.
3. Sets outside the leader are compared with all candidates, in tiles of bounded size. Each tile comparison emits only
   edges that connect two components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.shingles import Shingles, SimilarityConfig
from newsloom.llm.words import is_run_start, counts_to_run_indices, slice_batches
from newsloom.operators.skew import join_aggregate
from newsloom.storage import materialize

# Target shingles per tile, and the minimum weight of a set in shingles, which also bounds the sets per tile.
TILE_SHINGLES = 250_000
LEAST_SET_WEIGHT = 250


def find_missing_edges(
    dense_regions: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough component pairs to merge all components that are connected by an edge within a region.

    ``dense_regions`` has the columns ``region``, ``node`` and ``n_shingles``. ``texts`` has the ``text`` of each of
    these nodes. ``roots`` maps each node to the ``root`` of its current component, omitting the roots themselves.
    """
    texts = texts.join(dense_regions.select("node").distinct(), "node", "left_semi")
    candidates = (
        _filter_linkable_sets(dense_regions, texts, similarity)
        .join(roots, "node", "left")
        .select(
            "region", "node", "n_shingles", coalesce("root", "node").alias("component")
        )
    )
    members = materialize(
        _merge_regions_by_leader(materialize(candidates, "crowds")), "crowds"
    )
    return (
        _assign_tiles(members)
        .join(texts, "node")
        .select(
            "leader", "component", "tile", "text", explode("meets").alias("other_tile")
        )
        .groupBy("leader", least("tile", "other_tile"), greatest("tile", "other_tile"))
        .applyInArrow(
            lambda table: _compare_tiles(table, similarity),
            "component long, other long",
        )
    )


def _filter_linkable_sets(
    dense_regions: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets with enough shared shingles to potentially match the smallest candidate in their region."""
    unique_shingle_counts = (
        texts.mapInArrow(
            partial(_find_shingle_owners, similarity.shingle_words),
            "shingle long, node long",
        )
        .groupBy("shingle")
        .agg(count("*").alias("batches"), F.min("node").alias("node"))
        .filter((col("batches") == 1) & col("node").isNotNull())
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    size = col("n_shingles")
    n_shared = col("n_shingles") - coalesce("n_own", lit(0))
    candidates = dense_regions.join(unique_shingle_counts, "node", "left").filter(
        similarity.links(n_shared, size, n_shared)
    )
    candidates = materialize(candidates, "crowds")
    min_sizes = candidates.groupBy("region").agg(F.min(size).alias("smallest"))
    return join_aggregate(candidates, min_sizes, "region").filter(
        similarity.links(n_shared, size, col("smallest"))
    )


def _find_shingle_owners(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles per batch, each with the node that contains it, or null if several nodes do."""
    for batch in slice_batches(batches):
        shingles = Shingles.of(batch["text"], width)
        order = np.argsort(shingles.hashes)
        is_first = is_run_start(shingles.hashes[order])
        first_indices = order[is_first]
        is_shared = ~np.roll(is_first, -1)[is_first]
        owners = pa.array(
            batch["node"].to_numpy()[
                counts_to_run_indices(shingles.sizes)[first_indices]
            ],
            mask=is_shared,
        )
        yield pa.record_batch(
            {"shingle": shingles.hashes[first_indices].view(np.int64), "node": owners}
        )


def _merge_regions_by_leader(candidates: DataFrame) -> DataFrame:
    """Keep the sets in regions that have multiple components, and merge regions with the same leader.

    Merging avoids duplicate comparisons, since the same dense region can appear in several LSH trees.
    """
    leaders = (
        candidates.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            count("*").alias("components"),
            F.max(struct("count", "component"))["component"].alias("leader"),
        )
        .filter(col("components") > 1)
    )
    return (
        join_aggregate(candidates, leaders, "region")
        .select("leader", "node", "component", "n_shingles")
        .distinct()
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each set a ``tile`` and the tiles to compare it with (``meets``). Non-leader sets fill the first tiles."""
    is_non_leader = col("component") != col("leader")

    def count_tiles(condition: Column) -> Column:
        weight = when(
            condition, greatest("n_shingles", lit(LEAST_SET_WEIGHT))
        ).otherwise(0)
        return ceil(F.sum(weight) / TILE_SHINGLES)

    tile_counts = members.groupBy("leader").agg(
        count_tiles(is_non_leader).alias("outer"),
        count_tiles(~is_non_leader).alias("inner"),
    )
    n_non_leader_tiles = col("outer")
    n_leader_tiles = col("inner")
    node_hash = xxhash64("node")
    return join_aggregate(members, tile_counts, "leader").withColumns(
        {
            "tile": when(is_non_leader, pmod(node_hash, n_non_leader_tiles)).otherwise(
                n_non_leader_tiles + pmod(node_hash, n_leader_tiles)
            ),
            "meets": sequence(
                lit(0),
                n_non_leader_tiles
                - 1
                + when(is_non_leader, n_leader_tiles).otherwise(0),
            ),
        }
    )


def _compare_tiles(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tiles = table["tile"].to_numpy()
    components = table["component"].to_numpy()
    other_tiles = table["other_tile"].to_numpy()
    left = np.flatnonzero(tiles <= other_tiles)
    right = np.flatnonzero(tiles >= other_tiles)
    shingles = Shingles.of(table["text"].combine_chunks(), similarity.shingle_words)
    adjacency = similarity.links(
        shingles.overlap_matrix(left, right),
        shingles.sizes[left, None],
        shingles.sizes[right],
    )

    merged = components.copy()
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merged[np.isin(merged, merged[right[adjacency[row]]])] = merged[left[row]]
    edges = np.unique(np.stack([components, merged])[:, components != merged], axis=1)
    return pa.table({"component": edges[0], "other": edges[1]})
