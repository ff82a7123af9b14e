"""Approximate distinct counts, quantiles, frequent stories and URL membership using mergeable sketches."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from newsloom.functions.text import char_count, word_count
from newsloom.functions.times import truncate_to_day, time_literal, truncate_to_week
from newsloom.operators.bloom import build_filter, probe_filter
from newsloom.operators.feed import filter_story_records
from newsloom.operators.rollup import site_period_rollup
from newsloom.sinks.warehouse import Warehouse
from newsloom.sources.tables import read_table

SUMMARIES_SCHEMA = "summaries"

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256


def approx_distinct_stories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct story counts per site and week, per site, per week and overall.

    The feed is aggregated to one HyperLogLog sketch per site and day, stored in ``summaries.daily_stories``. Every
    rollup level is a union of those sketches, so a story seen on multiple days is counted once.
    """
    daily_table = Warehouse(spark, output_dir).table(SUMMARIES_SCHEMA, "daily_stories")
    sketches = (
        filter_story_records(read_table(spark, data_dir, "article_records"))
        .groupBy("site_id", truncate_to_day("received_at").alias("day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("story_url", SKETCH_PRECISION).alias("stories"),
        )
    )
    daily_table.load(sketches, "replace")
    return site_period_rollup(
        daily_table.read().withColumn("week", truncate_to_week("day")),
        "week",
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("stories")).alias("approx_stories"),
    )


def approx_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of title and description lengths per site, with one row for each of the ``percents``.

    The relative rank error is at most about ``1 / accuracy``.
    """
    lengths = read_table(spark, data_dir, "article_records").select(
        "site_id",
        char_count("title").alias("title_length"),
        char_count("description").alias("description_length"),
        word_count("title").alias("title_word_count"),
    )
    quantiles = percentile_approx(
        "size", [percent / 100 for percent in percents], accuracy
    )
    quantiles_by_percent = map_from_arrays(
        lit(list(percents)).cast("array<bigint>"), "quantiles"
    )
    return (
        lengths.unpivot("site_id", None, "measure", "size")
        .groupBy("site_id", "measure")
        .agg(count("size").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", explode(quantiles_by_percent).alias("percent", "approx_value"))
        .select("site_id", "measure", "percent", "value_count", "approx_value")
    )


def approx_frequent_stories(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the stories that make up at least ``share`` of the feed, in one pass and without a counter per URL.

    The frequent-items sketch is sized for an error below ``share / 4``, and the reporting threshold is
    ``0.75 * share``. No story at or above ``share`` is missed, and none below ``share / 2`` is reported.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    sketches = (
        filter_story_records(read_table(spark, data_dir, "article_records"))
        .select("story_url", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("story_url"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that an empty feed returns no rows; combining zero sketches would raise an error.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / share))
    )
    return merged.select(
        inline(candidates).alias("story_url", "approx_count"), "total_rows"
    ).filter(col("approx_count") >= 0.75 * share * col("total_rows"))


def seen_url_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 4, 14)
) -> DataFrame:
    """Flag whether each URL received at or after ``cutoff`` may also have been received before it.

    Lookups use only a Bloom filter of the earlier URLs, stored in ``summaries.seen_urls`` at just over two bytes per
    URL. There are no false negatives, and the false positive rate is about 0.1%.
    """
    records = read_table(spark, data_dir, "article_records").filter(
        col("url").isNotNull()
    )
    is_historical = col("received_at") < time_literal(cutoff)
    bloom_table = Warehouse(spark, output_dir).table(SUMMARIES_SCHEMA, "seen_urls")
    bloom_table.load(build_filter(records.filter(is_historical), "url"), "replace")
    incoming_urls = (
        records.filter(~is_historical)
        .groupBy("url")
        .agg(count_distinct("record_id").alias("records"))
    )
    return probe_filter(incoming_urls, "url", bloom_table.read(), "maybe_seen")
