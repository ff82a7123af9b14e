"""Crawler fetch health metrics and the queue of stories to refetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, min_by

from newsloom.functions.times import truncate_to_day
from newsloom.functions.urls import without_fragment
from newsloom.operators.pages import (
    ARTICLE_PAGE,
    CATEGORY,
    HOME,
    extract_story_links,
    filter_loaded_pages,
    with_story_pattern,
)
from newsloom.schemas import STORY_KEY
from newsloom.sources.tables import read_pages, read_sites, read_table


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, retried, recovered and lost pages per site, day and page kind.

    All fetches of a URL within a crawl are attempts at the same page, which is attributed to the day of its first
    attempt. A page is recovered if the first attempt failed and a retry succeeded, and lost if all attempts failed.
    """
    pages = (
        read_table(spark, data_dir, "crawl_pages")
        .withColumn("failed", col("html").isNull())
        .groupBy("site_id", "crawl_id", "page_kind", without_fragment("url"))
        .agg(
            truncate_to_day(F.min("fetched_at")).alias("day"),
            count("*").alias("tries"),
            count_if("failed").alias("failures"),
            min_by("failed", "fetch_id").alias("first_failed"),
        )
    )
    is_lost = col("failures") == col("tries")
    return pages.groupBy("site_id", "day", "page_kind").agg(
        count("*").alias("pages"),
        F.sum("tries").alias("fetches"),
        F.sum("failures").alias("failed_fetches"),
        count_if(col("tries") > 1).alias("retried_pages"),
        count_if(col("first_failed") & ~is_lost).alias("recovered_pages"),
        count_if(is_lost).alias("lost_pages"),
        (count_if(is_lost) / count("*")).alias("loss_rate"),
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stories that are linked from home or category pages but were never fetched successfully.

    Links and fetches are unioned and aggregated instead of joined, so a story that is linked from every page does not
    cause join skew.
    """
    index_pages = filter_loaded_pages(read_pages(spark, data_dir), HOME, CATEGORY)
    links = with_story_pattern(index_pages, read_sites(spark, data_dir)).select(
        "site_id",
        explode(extract_story_links()).alias("story_url"),
        "crawl_id",
        "fetched_at",
    )
    article_pages = read_table(spark, data_dir, "crawl_pages").filter(
        col("page_kind") == ARTICLE_PAGE
    )
    fetches = article_pages.select(
        "site_id",
        without_fragment("url").alias("story_url"),
        col("html").isNull().alias("failed"),
    )
    return (
        links.unionByName(fetches, allowMissingColumns=True)
        .groupBy(STORY_KEY)
        .agg(
            count_distinct("crawl_id").alias("linking_crawls"),
            F.min("fetched_at").alias("first_linked"),
            F.max("fetched_at").alias("last_linked"),
            count_if("failed").alias("failed_fetches"),
            count("failed").alias("fetches"),
        )
        .filter((col("linking_crawls") > 0) & (col("failed_fetches") == col("fetches")))
        .drop("fetches")
    )
