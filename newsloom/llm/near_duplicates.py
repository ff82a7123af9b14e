"""Near-duplicate detection with a MinHash LSH forest.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost. The forest
generates a bounded number of candidate pairs per node (``lsh_forest``), each pair is verified on the full sets, and an
exact search recovers edges missed in oversized regions (``crowds``). An edge is therefore only missed if its two sets
share no region in any tree. The duplicate groups are the connected components of the resulting graph.

Text that is null or has no words has an empty shingle set and matches nothing; long texts are not truncated. Every row
gets a result, including repeated rows. Rows are matched on text only, never on a shared id. Null ids sort last, so a
group's id is null only if all its members' ids are. Other columns may have any name and are either passed through or
ignored. Empty input returns an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from newsloom.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    text_or_empty,
    row_as_struct,
)
from newsloom.llm.crowds import find_missing_edges
from newsloom.llm.lsh_forest import LshForest
from newsloom.llm.shingles import Shingles, SimilarityConfig
from newsloom.llm.words import as_lists, slice_batches
from newsloom.operators.components import find_component_roots
from newsloom.operators.skew import join_aggregate
from newsloom.storage import materialize, materialize_with_metric

_SIGNATURE_SCHEMA = "doc_id long, row_key long, n_shingles long, digest binary, regions array<long>, paths array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``."""
    grouped = _with_group_representatives(docs, similarity, forest)
    component_id = col("head.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns."""
    duplicate_keys = (
        _with_group_representatives(docs, similarity, forest)
        .groupBy("row_key", (col("row_key") == col("head.row_key")).alias("is_head"))
        .count()
        .filter(~col("is_head") | (col("count") > 1))
    )
    duplicate_keys, num_repeated_representatives = materialize_with_metric(
        duplicate_keys, "surplus", count_if("is_head")
    )
    rows = docs.select(row_as_struct(), _row_key())
    deduped = rows.join(duplicate_keys, "row_key", "left_anti")
    if num_repeated_representatives:
        deduped = deduped.unionByName(
            deduplicate_by_key(
                rows.join(duplicate_keys.filter("is_head"), "row_key", "left_semi"),
                "row_key",
            )
        )
    return deduped.select("row.*")


def _with_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and group representative (the ``head`` struct)."""
    keyed_docs = select_id_and_text(docs).select("*", _row_key())
    signatures = keyed_docs.mapInArrow(
        partial(_compute_signatures, similarity, forest), _SIGNATURE_SCHEMA
    )
    signatures = materialize(
        signatures.withColumn("row_id", monotonically_increasing_id()), "signatures"
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "row_id"
    )
    by_digest = signatures.filter(col("n_shingles") > 0).groupBy("digest", "n_shingles")

    nodes = by_digest.agg(F.min(sort_key).alias("first")).select(
        "digest", "first", col("first.row_id").alias("node")
    )
    nodes = materialize(nodes, "sets")
    shingle_sets = by_digest.agg(
        F.min(sort_key)["row_id"].alias("node"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("regions", "paths")),
    )
    roots = _find_duplicate_roots(
        shingle_sets,
        nodes.select("node", "first.row_key"),
        keyed_docs,
        similarity,
        forest,
    )

    nodes = nodes.join(roots, "node", "left").select(
        "digest", "first", coalesce("root", "node").alias("root")
    )
    representatives = join_aggregate(
        nodes, nodes.groupBy("root").agg(F.min("first").alias("head")), "root"
    )
    grouped = signatures.join(
        representatives.select("digest", "head"), "digest", "left"
    )
    return grouped.select(
        "doc_id", "row_key", "n_shingles", coalesce("head", sort_key).alias("head")
    )


def _find_duplicate_roots(
    shingle_sets: DataFrame,
    row_keys: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForest,
) -> DataFrame:
    """Return the connected component ``root`` of every matched ``node`` that is not itself a root."""
    entries = materialize(forest.shared_regions(shingle_sets), "forest")
    # Force a sort-merge join: the candidate keys grow with the corpus, so they must not be broadcast.
    candidate_keys = row_keys.join(entries.select("node").distinct(), "node").hint(
        "merge"
    )
    texts = materialize(
        deduplicate_by_key(
            keyed_docs.join(candidate_keys, "row_key"), "row_key"
        ).select("node", "text"),
        "texts",
    )

    edges = (
        materialize(forest.candidates(entries, similarity), "candidates")
        .join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(
            partial(_verify_candidate_pairs, similarity), "node long, other long"
        )
    )
    roots = find_component_roots(edges)
    oversized_regions = entries.filter(forest.is_crowded()).select(
        "region", "node", "n_shingles"
    )
    if oversized_regions.isEmpty():
        return roots
    missing_edges, num_missing = materialize_with_metric(
        find_missing_edges(oversized_regions, texts, roots, similarity),
        "links",
        count("*"),
    )
    return find_component_roots(roots.union(missing_edges)) if num_missing else roots


def _compute_signatures(
    similarity: SimilarityConfig, forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        regions, paths = forest.locate(shingles)
        row_offsets = np.arange(len(batch) + 1) * forest.trees
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": shingles.sizes,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingles.sets()), pa.binary()
                ),
                "regions": as_lists(regions.ravel(), row_offsets),
                "paths": as_lists(paths.ravel(), row_offsets),
            }
        )


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        left, right = (
            Shingles.of(batch[name], similarity.shingle_words)
            for name in ("text", "other_text")
        )
        yield batch.select(["node", "other"]).filter(
            similarity.links(left.overlaps_with(right), left.sizes, right.sizes)
        )


def _row_key() -> Column:
    """Build a join key that is stable across reads of the table, even if ``doc_id`` is null or not unique."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("row_key")
