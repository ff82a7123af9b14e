"""Unsupervised topic clustering of story text."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.text import terms
from newsloom.operators.documents import list_size
from newsloom.operators.feed import first_received, filter_story_records
from newsloom.sources.tables import read_table
from newsloom.storage import materialize

log = logging.getLogger(__name__)

TERMS_PER_TOPIC = 10
HASHED_TERMS = 2**16

# Document frequency, as a fraction of all stories, at which a term's weight is halved.
HALF_WEIGHT_SHARE = 0.004

# k-means has converged when no centroid moves by a cosine distance of more than the square of this value.
TOLERANCE = 0.01
MAX_ITERATIONS = 1000


def cluster_story_topics(
    spark: SparkSession, data_dir: str, *, topics: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster stories into ``topics`` by their first title and description, and label each topic with its top terms.

    Runs k-means with cosine distance until convergence. All terms are used, weighted by inverse document frequency.
    The rarest are downweighted, since they reflect a story's author more than its subject. A different ``seed``
    changes the initial centroids and may produce different topics.
    """
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    texts = first_received(records, ["story_url"], "title", "description")
    stories = with_computed(texts, all_terms=terms("title", "description")).select(
        "story_url",
        list_size("all_terms").alias("term_count"),
        array_distinct("all_terms").alias("terms"),
    )
    stories = materialize(stories.filter(col("term_count") > 0), "story-terms")
    clustered = _assign_topics(stories, topics, seed)
    # Safe to broadcast: one small row per topic, regardless of the input size.
    labelled = clustered.join(broadcast(_top_topic_terms(clustered)), "topic", "left")
    return labelled.select("story_url", "term_count", "topic", "topic_terms")


def _assign_topics(stories: DataFrame, topics: int, seed: int) -> DataFrame:
    num_stories = stories.count()
    if not num_stories:
        return stories.withColumn("topic", lit(0).cast("bigint"))

    hashed = HashingTF(
        inputCol="terms", outputCol="presence", numFeatures=HASHED_TERMS, binary=True
    ).transform(stories)
    idf = IDF(inputCol="presence", outputCol="rarity").fit(hashed).idf.toArray()
    # Cosine distance needs non-zero vectors; adding 1 / num_stories covers stories whose terms all have zero IDF.
    weights = (1 / num_stories + idf) / (1 + (HALF_WEIGHT_SHARE * np.exp(idf)) ** 2)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="presence", outputCol="features"
    )
    vectors = scaler.transform(hashed)
    model = KMeans(
        k=topics,
        distanceMeasure="cosine",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    ).fit(vectors)
    if model.summary.numIter == MAX_ITERATIONS:
        log.warning(
            "The topics were still changing after %d iterations", MAX_ITERATIONS
        )
    return model.transform(vectors).select(
        *stories.columns, col("prediction").cast("bigint").alias("topic")
    )


def _top_topic_terms(clustered: DataFrame) -> DataFrame:
    """Return each topic's most representative terms: those frequent in its stories and rare in other topics."""
    term_counts = (
        clustered.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    term_score = (
        col("count") / F.sum("count").over(Window.partitionBy("term")) * col("count")
    )
    top_terms = (
        term_counts.withColumn("typicality", term_score)
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("topic").orderBy(desc("typicality"), "term")
            ),
        )
        .filter(col("rank") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("rank", "term")))["term"].alias(
                "topic_terms"
            )
        )
    )
    return materialize(top_terms, "topic-terms")
