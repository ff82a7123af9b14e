"""Story link graph analysis: click depth and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode_outer, max_by, when

from newsloom.functions.binding import with_computed
from newsloom.functions.urls import without_fragment
from newsloom.operators.feed import filter_story_records
from newsloom.operators.pagerank import DAMPING, page_rank
from newsloom.operators.pages import (
    ARTICLE_PAGE,
    HOME,
    is_story,
    extract_link_targets,
    extract_story_links,
    filter_loaded_pages,
    with_story_pattern,
)
from newsloom.operators.reachability import START, compute_link_depths
from newsloom.sources.tables import read_crawls_with_sites, read_pages, read_sites


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each story's click depth from the home page of a crawl.

    The scraper only reads index pages, so it misses stories at a depth greater than 1. Uses the latest successful
    fetch of each page and excludes category pages.
    """
    node_url = when(col("page_kind") == HOME, START).otherwise(without_fragment("url"))
    latest_fetches = (
        filter_loaded_pages(read_pages(spark, data_dir), HOME, ARTICLE_PAGE)
        .transform(with_computed, targets=extract_link_targets())
        .groupBy("crawl_id", node_url.alias("story_url"))
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            max_by("targets", "fetch_id").alias("targets"),
        )
    )
    pages = latest_fetches.join(read_crawls_with_sites(spark, data_dir), "crawl_id")
    return compute_link_depths(
        pages.select(
            "crawl_id",
            "story_url",
            "fetch_id",
            F.filter("targets", is_story).alias("links"),
        )
    )


def story_link_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = DAMPING,
    tolerance: float = 0.01
) -> DataFrame:
    """Score stories by PageRank over the links between article pages, to prioritize fetches.

    Links are deduplicated across all crawls and sites, and self-links are excluded. ``damping`` is the fraction of its
    score that a story propagates, and ``tolerance`` is the maximum relative error of each score.
    """
    pages = filter_story_records(
        filter_loaded_pages(read_pages(spark, data_dir), ARTICLE_PAGE)
    )
    targets = array_remove(extract_story_links(), col("story_url"))
    links = with_story_pattern(pages, read_sites(spark, data_dir)).select(
        col("story_url").alias("source"), explode_outer(targets).alias("target")
    )
    return page_rank(links.distinct(), damping, tolerance).withColumnRenamed(
        "node", "story_url"
    )
