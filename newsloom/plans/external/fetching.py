"""Ingest raw data from the network into the landing tables that other jobs read."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, when, xxhash64, zeroifnull

from newsloom.functions.times import time_literal
from newsloom.functions.urls import without_fragment
from newsloom.operators.documents import effective_limit
from newsloom.operators.pages import ARTICLE_PAGE, CATEGORY, HOME
from newsloom.operators.scraper import FETCH_CAP, MINIMUM_ARTICLES, discover_links
from newsloom.plans.runs.cache import CACHE_SECONDS
from newsloom.sources.browser import open_browser
from newsloom.sources.files import UNKNOWN_SITE
from newsloom.sources.http import Download, download_json, download_text, fetch_urls
from newsloom.sources.tables import read_table
from newsloom.storage import SharedPath, new_folder

# Timeouts for index pages, article pages and session APIs, and the delays between API retries, all in seconds.
INDEX_TIMEOUT = 15
ARTICLE_TIMEOUT = 10
API_TIMEOUT = 30
API_RETRY_DELAYS = (2, 5, 10)

# Base URL for runs that do not specify a session API, and the endpoint where every session API serves its document.
DEFAULT_API_URL = "http://api"
ARTICLES_ENDPOINT = "/api/v1/articles?_limit="


def live_page_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
    render: bool = False,
    download: Download = download_text,
) -> DataFrame:
    """Crawl every site once, append to ``crawls`` and ``crawl_pages`` in ``output_dir``, and return the new pages.

    Only pages the scraper will use are fetched: the category page if the home page has fewer than ``minimum`` links,
    and the pages of the first ``cap`` links. Failed fetches are written with null ``html``. With ``render``, all pages
    are loaded and scrolled in a browser.
    """
    output_dir = output_dir or new_folder(spark, "landing")
    crawls = read_table(spark, data_dir, "sites").withColumn(
        "started_at", time_literal(datetime.now())
    )
    crawls = crawls.withColumn("crawl_id", xxhash64("site_id", "started_at"))

    def fetch_pages(page_kind: str, df: DataFrame, url_col: str) -> DataFrame:
        requests = df.select(
            "crawl_id", "site_id", without_fragment(url_col).alias("url")
        ).distinct()
        timeout = ARTICLE_TIMEOUT if page_kind == ARTICLE_PAGE else INDEX_TIMEOUT
        responses = fetch_urls(
            requests,
            timeout,
            download=download,
            browser=open_browser if render else None,
        )
        return responses.select(
            xxhash64("crawl_id", lit(page_kind), "url").alias("fetch_id"),
            "crawl_id",
            "site_id",
            lit(page_kind).alias("page_kind"),
            "url",
            "fetched_at",
            col("text").alias("html"),
        )

    home_pages = fetch_pages(HOME, crawls, "home_url")
    link_counts = discover_links(crawls, home_pages).groupBy("crawl_id").count()
    crawls_below_minimum = crawls.join(link_counts, "crawl_id", "left").filter(
        zeroifnull("count") < minimum
    )
    index_pages = home_pages.unionByName(
        fetch_pages(CATEGORY, crawls_below_minimum, "category_url")
    )
    links = discover_links(crawls, index_pages, minimum).filter(col("pos") < cap)
    pages = index_pages.unionByName(fetch_pages(ARTICLE_PAGE, links, "url"))

    pages.write.parquet(f"{output_dir}/crawl_pages.parquet", mode="append")
    finished = crawls.select(
        "crawl_id",
        "site_id",
        "started_at",
        time_literal(datetime.now()).alias("finished_at"),
    )
    finished.write.parquet(f"{output_dir}/crawls.parquet", mode="append")
    return pages


def api_fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    default_url: str = DEFAULT_API_URL,
    timeout: float = API_TIMEOUT,
    retry_delays: Sequence[float] = API_RETRY_DELAYS,
    cache_seconds: int = CACHE_SECONDS,
    download: Download = download_text,
) -> DataFrame:
    """Fetch the document from each run's API and append it to ``session_files`` in ``output_dir``.

    Runs without an API URL use ``default_url``. Requests are deduplicated by URL and limit, and skipped if a response
    was landed within the last ``cache_seconds``. A request times out after ``timeout`` seconds, and is retried after
    each of the ``retry_delays`` if it fails or returns incomplete or invalid JSON. Runs do not record which site an
    API serves, so files are written with ``UNKNOWN_SITE``. Returns each run's attempt count, and either its file ID
    or the last error.
    """
    output_dir = output_dir or new_folder(spark, "landing")
    landing_dir = SharedPath(spark, f"{output_dir}/session_files.parquet")
    landing_dir.make_folder()
    cached = (
        read_table(spark, output_dir, "session_files")
        .filter(
            col("landed_at")
            > time_literal(datetime.now() - timedelta(seconds=cache_seconds))
        )
        .groupBy(col("file_path").alias("url"))
        .agg(max_by("file_id", "landed_at").alias("file_id"), lit(0).alias("attempts"))
    )

    base_url = when(col("api_url") != "", col("api_url")).otherwise(default_url)
    url = concat(base_url, lit(ARTICLES_ENDPOINT), effective_limit("row_limit"))
    runs = read_table(spark, data_dir, "flow_runs").select("run_id", url.alias("url"))
    requests = runs.select("url").distinct().join(cached, "url", "anti")
    responses = fetch_urls(
        requests, timeout, retry_delays, partial(download_json, download)
    )
    responses = responses.withColumn(
        "file_id", when(col("error").isNull(), xxhash64("url", "fetched_at"))
    )
    responses.filter(col("file_id").isNotNull()).select(
        "file_id",
        lit(UNKNOWN_SITE).cast("bigint").alias("site_id"),
        col("url").alias("file_path"),
        col("fetched_at").alias("landed_at"),
        col("text").alias("payload"),
    ).write.parquet(landing_dir.path, mode="append")

    all_responses = responses.unionByName(cached, allowMissingColumns=True)
    return runs.join(all_responses, "url").select(
        "run_id", "url", "attempts", "file_id", "error"
    )
