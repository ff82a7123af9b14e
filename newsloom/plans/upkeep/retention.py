"""Retention policy for the archive of landed pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from newsloom.functions.times import time_literal
from newsloom.functions.urls import without_fragment
from newsloom.operators.skew import join_aggregate
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import ARCHIVE_SCHEMA, Warehouse
from newsloom.sources.tables import read_pages
from newsloom.storage import materialize, materialize_with_metric

CUTOFF = datetime(2025, 4, 14)


def raw_page_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF
) -> DataFrame:
    """Purge the HTML of old, superseded fetches from ``archive.crawl_pages`` and report each fetch's outcome.

    Crawls with a fetch at or after ``cutoff`` are retained in full, as is the latest copy of every page. If the archive
    does not exist, it is initialized from the landed pages, which are never modified.
    """
    archive = Warehouse(spark, output_dir).table(ARCHIVE_SCHEMA, "crawl_pages")
    if not archive.exists():
        archive.load(
            read_pages(spark, data_dir).withColumn(
                "superseded_by", lit(None).cast("bigint")
            )
        )
    return apply_retention(archive, cutoff)


def apply_retention(archive: Table, cutoff: datetime) -> DataFrame:
    """Rewrite the archive, purging the HTML of expired fetches and setting ``superseded_by`` to the newer fetch.

    Returns each fetch's ``outcome``, the bytes still stored and the bytes freed by this run.
    """
    pages = archive.read()
    should_purge = (col("outcome") == "expired") & col("bytes").isNotNull()
    outcomes, purge_count = materialize_with_metric(
        _classify_retention(pages, cutoff), "retention", count_if(should_purge)
    )
    if purge_count:
        expiring = outcomes.filter(should_purge).select("fetch_id", "superseded_by")
        purged = pages.drop("html", "superseded_by").join(expiring, "fetch_id")
        is_recent = col("fetched_at") >= time_literal(cutoff)
        retained = pages.filter(is_recent).unionByName(
            pages.filter(~is_recent).join(expiring, "fetch_id", "left_anti")
        )
        archive.load(retained.unionByName(purged, allowMissingColumns=True), "replace")
        archive.discard_replaced()

    stored_sizes = archive.read().select(
        "fetch_id", octet_length("html").cast("bigint").alias("stored_bytes")
    )
    freed_bytes = when(should_purge, col("bytes")).otherwise(0).alias("freed_bytes")
    return outcomes.join(stored_sizes, "fetch_id").select(
        "fetch_id", "outcome", "stored_bytes", freed_bytes, "superseded_by"
    )


def _classify_retention(pages: DataFrame, cutoff: datetime) -> DataFrame:
    """Determine the retention outcome of each fetch. Only HTML sizes are shuffled, not the HTML itself."""
    page_key = ["site_id", "page_kind", "url"]
    fetches = pages.withColumns(
        {"url": without_fragment("url"), "bytes": octet_length("html").cast("bigint")}
    )
    fetches = materialize(fetches.drop("html"), "fetches")
    loaded_by_page = fetches.filter(col("bytes").isNotNull()).groupBy(page_key)
    latest_fetches = loaded_by_page.agg(
        F.max(struct("fetched_at", "fetch_id"))["fetch_id"].alias("latest_id")
    )
    recent_crawls = fetches.filter(col("fetched_at") >= time_literal(cutoff)).select(
        "crawl_id", lit(True).alias("recent")
    )
    outcome = (
        when(col("superseded_by").isNotNull(), "expired")
        .when(col("bytes").isNull(), "failed")
        .when(col("recent"), "recent")
        .when(col("fetch_id") == col("latest_id"), "latest")
        .otherwise("expired")
    )
    superseded_by = when(outcome == "expired", coalesce("superseded_by", "latest_id"))
    enriched_fetches = join_aggregate(
        join_aggregate(fetches, latest_fetches, page_key, "left"),
        recent_crawls.distinct(),
        "crawl_id",
        "left",
    )
    return enriched_fetches.select(
        "fetch_id",
        "bytes",
        outcome.alias("outcome"),
        superseded_by.alias("superseded_by"),
    )
