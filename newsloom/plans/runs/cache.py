"""Extract cache analysis: cache hits per run and stories missed because of stale entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    explode,
    floor,
    min_by,
    struct,
    transform,
    when,
)

from newsloom.functions.text import fingerprint
from newsloom.functions.times import MICROS_PER_SECOND, epoch_micros
from newsloom.functions.urls import story_of
from newsloom.operators.documents import effective_limit, list_size
from newsloom.operators.expiry import compute_fill_times
from newsloom.plans.runs.loads import build_run_extracts
from newsloom.sources.tables import read_table
from newsloom.storage import materialize

CACHE_SECONDS = 3600


def extract_cache_reuse(
    spark: SparkSession, data_dir: str, *, cache_seconds: int = CACHE_SECONDS
) -> DataFrame:
    """Classify each requested run as a fetch, a cache hit or a failure.

    Extracts are cached by URL and row limit with a TTL of ``cache_seconds`` from the fetch; hits do not extend the TTL.
    A hit is ``stale`` if the source was serving a different file at request time.
    """
    if cache_seconds < 1:
        raise ValueError("cache_seconds must be positive")
    ttl_micros = cache_seconds * MICROS_PER_SECOND
    runs = read_table(spark, data_dir, "flow_runs").select(
        "run_id",
        "file_id",
        fingerprint("api_url", effective_limit("row_limit").cast("string")).alias(
            "entry"
        ),
        epoch_micros("requested_at").alias("at"),
    )
    fetch_candidates = (
        runs.filter(col("file_id").isNotNull())
        .groupBy("entry", "at")
        .agg(
            F.min("run_id").alias("run_id"),
            min_by("file_id", "run_id").alias("file_id"),
        )
    )

    # A cached extract spans at most two TTL-sized buckets, so the join compares each run with at most two extracts.
    time_bucket = floor(col("at") / ttl_micros)
    fetches = fetch_candidates.join(
        compute_fill_times(fetch_candidates, ttl_micros), ["entry", "at"]
    ).select(
        struct("entry", "at", "run_id", "file_id").alias("fetch"),
        explode(array(time_bucket, time_bucket + 1)).alias("live_period"),
    )
    join_condition = (
        (col("entry") == col("fetch.entry"))
        & (time_bucket == col("live_period"))
        & (struct("fetch.at", "fetch.run_id") <= struct("at", "run_id"))
        & (col("at") < col("fetch.at") + ttl_micros)
    )
    outcome = when(col("fetch").isNull(), "failed").when(
        col("fetch.run_id") == col("run_id"), "fetched"
    )
    return runs.join(fetches, join_condition, "left").select(
        "run_id",
        outcome.otherwise("hit").alias("outcome"),
        col("fetch.run_id").alias("source_run_id"),
        col("fetch.file_id").alias("served_file_id"),
        (col("file_id") != col("fetch.file_id")).eqNullSafe(True).alias("stale"),
    )


def stale_extract_losses(
    spark: SparkSession, data_dir: str, *, cache_seconds: int = CACHE_SECONDS
) -> DataFrame:
    """For each stale cache hit, count the stories that are in the fresh extract but missing from the cached one.

    Compare several values of ``cache_seconds`` to measure the cost of a longer TTL.
    """
    stale_hits = extract_cache_reuse(
        spark, data_dir, cache_seconds=cache_seconds
    ).filter("stale")
    runs = materialize(
        stale_hits.join(read_table(spark, data_dir, "flow_runs"), "run_id"),
        "stale-runs",
    )
    run_files = runs.withColumn("file_id", explode(array("file_id", "served_file_id")))
    extracts = build_run_extracts(
        run_files, read_table(spark, data_dir, "session_files"), "struct<url: string>"
    )

    stories = coalesce(
        array_distinct(array_compact(transform("records.url", story_of))), array()
    )
    is_served = col("file_id") == col("served_file_id")
    served_stories = F.max(when(is_served, stories))
    fresh_stories = F.max(when(~is_served, stories))
    return extracts.groupBy("run_id").agg(
        list_size(served_stories).alias("served_stories"),
        list_size(fresh_stories).alias("fresh_stories"),
        list_size(array_except(fresh_stories, served_stories)).alias("missed_stories"),
    )
