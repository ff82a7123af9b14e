"""Ingestion volume reports: articles per site and day, and posts per user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from newsloom.functions.bylines import is_known
from newsloom.functions.text import char_count, fingerprint, word_count
from newsloom.functions.times import truncate_to_day
from newsloom.operators.feed import filter_session_records, filter_story_records
from newsloom.operators.rollup import site_period_rollup
from newsloom.schemas import SESSION_KEY
from newsloom.sources.tables import read_table


def site_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed per site and day received, per site, per day and overall.

    Distinct session and story counts are exact at every level. Records, sessions and stories are pre-aggregated per
    site and day, so the four grouping sets expand the aggregates rather than the raw feed.
    """
    feed = read_table(spark, data_dir, "article_records").withColumn(
        "day", truncate_to_day("received_at")
    )
    title = coalesce("title", lit(""))
    measures = feed.select(
        "record_id",
        "site_id",
        "day",
        is_known("author").alias("known"),
        char_count(title).alias("length"),
        word_count(title).alias("words"),
    )
    daily_sums = (
        measures.distinct()
        .groupBy("site_id", "day")
        .agg(
            count("*").alias("records"),
            count_if("known").alias("known"),
            F.sum("length").alias("length"),
            F.sum("words").alias("words"),
        )
    )
    totals = site_period_rollup(
        daily_sums,
        "day",
        F.sum("records").alias("records"),
        F.sum("known").alias("known_authors"),
        (F.sum("length") / F.sum("records")).alias("avg_title_length"),
        (F.sum("words") / F.sum("records")).alias("avg_title_words"),
    )

    def rollup_distinct_count(df: DataFrame, key: Column, alias: str) -> DataFrame:
        distinct_keys = df.select("site_id", "day", key.alias("member")).distinct()
        return site_period_rollup(
            distinct_keys, "day", count_distinct("member").alias(alias)
        )

    session_counts = rollup_distinct_count(
        filter_session_records(feed), concat_ws(":", *SESSION_KEY), "sessions"
    )
    story_counts = rollup_distinct_count(
        filter_story_records(feed), col("story_url"), "stories"
    )
    metric_columns = (
        "records",
        "sessions",
        "stories",
        "known_authors",
        "avg_title_length",
        "avg_title_words",
    )
    return (
        totals.unionByName(session_counts, allowMissingColumns=True)
        .unionByName(story_counts, allowMissingColumns=True)
        .groupBy("level", "site_id", "day")
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in metric_columns))
    )


def post_stats_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number and size of each user's posts. Duplicate rows count once; edits count as new versions.

    Versions are identified by a hash of their text, so bodies are measured map-side and never shuffled.
    """
    versions = read_table(spark, data_dir, "posts").select(
        "post_id",
        "user_id",
        fingerprint("title", "body").alias("text"),
        char_count("title").alias("title_length"),
        char_count("body").alias("body_length"),
        word_count("body").alias("body_words"),
    )
    length_sort_key = when(
        col("body_length").isNotNull(), struct(-col("body_length"), "post_id")
    )
    return (
        versions.distinct()
        .groupBy("user_id")
        .agg(
            count_distinct("post_id").alias("posts"),
            count("*").alias("versions"),
            count_if(col("body_length").isNull()).alias("null_bodies"),
            zeroifnull(F.sum("body_words")).alias("body_words"),
            avg("title_length").alias("avg_title_length"),
            F.max("body_length").alias("max_body_length"),
            F.min(length_sort_key)["post_id"].alias("longest_post_id"),
        )
    )
