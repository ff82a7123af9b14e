"""PageRank with a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from newsloom.operators.skew import salted_left_join
from newsloom.storage import IterationMaterializer, materialize

DAMPING = 0.85
STEPS_PER_CHECK = 8

# Relative row size: an edge is only three numbers, so a task can hold ten for each regular row.
EDGE_SIZE = 0.1


def page_rank(
    links: DataFrame, damping: float = DAMPING, tolerance: float = 0.01
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and ``score`` for each ``node``. Scores are normalized to a mean of 1.

    ``links`` has distinct pairs of ``source`` and ``target``; a null target only declares its source as a node.

    Dangling nodes distribute their score evenly across all nodes. That only scales the solution, so the iterations skip
    it and the scores are normalized once at the end. If an iteration changes no score by more than
    ``e * (1 - damping)``, each score's relative error is at most ``e``. Iteration stops once this bound guarantees
    ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    links = materialize(links, "links")
    nodes = materialize(
        _with_degrees(links).withColumn("id", monotonically_increasing_id()), "nodes"
    )
    edges = materialize(_build_weighted_edges(links, nodes, damping), "weighted-edges")
    # Spark would otherwise infer this null filter in all iterations but the last, preventing reuse of the edge shuffle.
    edges = edges.filter(col("target_id").isNotNull())
    join_edges = salted_left_join(
        edges, "id", spread_by="target_id", row_size=EDGE_SIZE, strategy="shuffle_hash"
    )
    # Normalizing by the mean can add the mean's error to each score's own error.
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)
    metrics = array(F.max(F.abs(col("score") - col("previous"))), avg("score"))

    scores = nodes.select("id", lit(1.0 - damping).alias("score"))
    materializer = IterationMaterializer("scores")
    while True:
        for _ in range(STEPS_PER_CHECK):
            scores = _update_scores(join_edges(scores), damping)
        scores, (max_delta, mean_score) = materializer.store_measured(scores, metrics)
        if (max_delta or 0) <= convergence_threshold:
            normalized_score = (col("score") / mean_score).alias("score")
            return nodes.join(scores, "id").select(
                "node", "in_links", "out_links", normalized_score
            )


def _with_degrees(links: DataFrame) -> DataFrame:
    is_link = col("target").isNotNull()
    endpoints = array(
        struct(
            col("source").alias("node"),
            lit(False).alias("incoming"),
            is_link.alias("outgoing"),
        ),
        struct(
            col("target").alias("node"),
            is_link.alias("incoming"),
            lit(False).alias("outgoing"),
        ),
    )
    return (
        links.select(inline(endpoints))
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            count_if("incoming").alias("in_links"),
            count_if("outgoing").alias("out_links"),
        )
    )


def _build_weighted_edges(
    links: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build weighted edges between numeric node ids.

    Zero-weight self-loops keep every node in each iteration and carry its previous score.
    """
    sources = nodes.select(col("node").alias("source"), "id", "out_links")
    targets = nodes.select(col("node").alias("target"), col("id").alias("target_id"))
    weight = (damping / col("out_links")).alias("weight")
    loops = nodes.select("id", col("id").alias("target_id"), lit(0.0).alias("weight"))
    return (
        links.join(sources, "source")
        .join(targets, "target")
        .select("id", "target_id", weight)
        .unionByName(loops)
    )


def _update_scores(scored_edges: DataFrame, damping: float) -> DataFrame:
    return (
        scored_edges.groupBy("target_id")
        .agg(
            (1 - damping + F.sum(col("score") * col("weight"))).alias("score"),
            F.max(when(col("id") == col("target_id"), col("score"))).alias("previous"),
        )
        .withColumnRenamed("target_id", "id")
    )
