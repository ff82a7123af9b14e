"""An LSH forest (Bawa, Condie and Ganesan, 2005) represented as sorted MinHash signatures.

Each tree has its own MinHash values. The first few are hashed together into a set's ``region``, its LSH bucket in that
tree. One byte of each remaining value forms its ``path`` within the region. Sorting a region by path flattens its
subtree so that the sets with the longest common prefix are adjacent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.shingles import Shingles, SimilarityConfig
from newsloom.llm.words import GOLDEN_GAMMA, mix64
from newsloom.operators.running import (
    RANGE_ID,
    repartition_by_range_id,
    assign_range_ids,
)
from newsloom.operators.skew import join_aggregate

PATH_LEVELS = 7


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate pair generation.

    Two sets with similarity ``s`` share no region with probability ``(1 - s ** min_depth) ** trees``, or 8e-7 at 0.85.
    A region with more than ``leaf_size`` sets is oversized (``is_crowded``). In such regions the prefix is extended
    until the leaf fits that size, and each set keeps its top ``crowd_neighbours`` by prefix length across all trees.
    """

    trees: int = 24
    min_depth: int = 5
    leaf_size: int = 6
    crowd_neighbours: int = 2

    def locate(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and path of each shingle set in each tree."""
        num_levels = self.min_depth + PATH_LEVELS
        minhashes = shingles.minhashes(self.trees * num_levels).reshape(
            -1, self.trees, num_levels
        )
        regions = np.arange(self.trees, dtype=np.uint64)
        paths = np.uint64(0)
        for level in range(self.min_depth):
            regions = mix64(regions * GOLDEN_GAMMA + minhashes[:, :, level])
        for level in range(self.min_depth, num_levels):
            paths = paths << 8 | mix64(minhashes[:, :, level]) >> 56
        return regions.astype(np.int64), paths.astype(np.int64)

    def shared_regions(self, shingle_sets: DataFrame) -> DataFrame:
        """Return one row per set and region, for regions that contain more than one set.

        ``shingle_sets`` has ``node``, ``n_shingles``, ``copies``, ``regions`` and ``paths``. Each output row includes
        the ``region_size`` and the region's ``anchor``: its most duplicated set, which tends to be the original.
        """
        entries = shingle_sets.select(
            "node", "n_shingles", "copies", inline(arrays_zip("regions", "paths"))
        )
        entries = entries.withColumnsRenamed({"regions": "region", "paths": "path"})
        region_stats = entries.groupBy("region").agg(
            count("*").alias("region_size"), max_by("node", "copies").alias("anchor")
        )
        return join_aggregate(
            entries.drop("copies"),
            region_stats.filter(col("region_size") > 1),
            "region",
        )

    def is_crowded(self) -> Column:
        return col("region_size") > self.leaf_size

    def candidates(self, entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Generate distinct candidate pairs (``node``, ``other``) from the output of ``shared_regions``.

        Includes every size-compatible pair that shares a region of at most ``leaf_size`` sets, plus a few pairs per
        set from oversized regions.
        """
        sizes = col("n_shingles"), col("other_size")
        neighbours = (
            self._leaf_neighbours(entries)
            .filter(similarity.links(least(*sizes), *sizes))
            .groupBy("node", "other")
            .agg(
                F.max("prefix").alias("prefix"),
                bool_and(self.is_crowded()).alias("crowded"),
            )
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("node").orderBy(desc("prefix"), "other")
                ),
            )
            .filter(~col("crowded") | (col("place") <= self.crowd_neighbours))
        )
        anchors = (
            entries.filter(self.is_crowded())
            .groupBy("node")
            .agg(max_by("anchor", "region_size").alias("other"))
        )
        pairs = (
            neighbours.select("node", "other")
            .unionByName(anchors)
            .filter(col("node") != col("other"))
        )
        return (
            pairs.select(greatest("node", "other"), least("node", "other"))
            .toDF("node", "other")
            .distinct()
        )

    def _leaf_neighbours(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with the next one in sort order and with all later entries in its leaf.

        A prefix is too short if ``leaf_size + 1`` consecutive entries share it, so an entry's leaf is one level below
        the longest prefix of any such run containing the entry. Entries are range-partitioned evenly across tasks,
        with boundaries between regions or inside an oversized one.
        """
        sort_key = struct("path", xxhash64("region", "node"))
        ranged_entries = assign_range_ids(
            entries, "region", when(self.is_crowded(), sort_key)
        )
        window = Window.partitionBy(RANGE_ID, "region").orderBy("place")

        def prefix_length_at(offset: int) -> Column:
            return _common_prefix_length(col("path"), lead("path", offset).over(window))

        def neighbour_at(offset: int) -> Column:
            other, size = (
                lead(name, offset).over(window) for name in ("node", "n_shingles")
            )
            return struct(
                other.alias("other"),
                size.alias("other_size"),
                prefix_length_at(offset).alias("prefix"),
            )

        next_neighbours = array(*map(neighbour_at, range(1, max(self.leaf_size, 2))))
        leaf_depth = coalesce(
            F.max("run_prefix").over(window.rowsBetween(-self.leaf_size, 0)) + 1, lit(0)
        )
        return (
            repartition_by_range_id(ranged_entries.withColumn("place", sort_key))
            .withColumns(
                {
                    "run_prefix": prefix_length_at(self.leaf_size),
                    "ahead": next_neighbours,
                }
            )
            .withColumn("leaf_depth", leaf_depth)
            .select(
                "node",
                "n_shingles",
                "region_size",
                "leaf_depth",
                posexplode("ahead").alias("gap", "next"),
            )
            .filter((col("gap") == 0) | (col("next.prefix") >= col("leaf_depth")))
            .select("node", "n_shingles", "region_size", "next.*")
        )


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    """Return the number of leading bytes two paths share, or null if either is null."""
    diff_bits = path.bitwiseXOR(other_path)
    return sum(
        (shiftright(diff_bits, 8 * level) == 0).cast("int")
        for level in range(PATH_LEVELS)
    )
