"""Scrape landed pages into article records, session documents and the silver table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
)

from newsloom.functions.bylines import UNKNOWN_BYLINE, is_known
from newsloom.functions.urls import without_fragment
from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS
from newsloom.operators.documents import list_size
from newsloom.operators.pages import ARTICLE_PAGE, with_metadata
from newsloom.operators.scraper import (
    FETCH_CAP,
    MINIMUM_ARTICLES,
    discover_links,
    scrape,
    scrape_sessions,
    select_session_links,
)
from newsloom.plans.loading.steps import (
    build_audited_silver_rows,
    parse_and_validate_files,
    store_audited_rows,
)
from newsloom.schemas import SESSION_HEADER
from newsloom.sinks.documents import read_documents, write_documents
from newsloom.sinks.warehouse import ARTICLES_TABLE, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_crawls_with_sites, read_pages, read_sites
from newsloom.storage import new_folder


def story_links(
    spark: SparkSession, data_dir: str, *, minimum: int = MINIMUM_ARTICLES
) -> DataFrame:
    """List the distinct story links of each crawl in discovery order.

    Each link includes its source page and matching selector. The category page is only used when the home page yields
    fewer than ``minimum`` links.
    """
    links = discover_links(
        read_crawls_with_sites(spark, data_dir), read_pages(spark, data_dir), minimum
    )
    return links.select("crawl_id", "pos", "url", "title", "page_kind", "selector")


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author, the tag it came from and the description for every article page fetch."""
    article_pages = read_pages(spark, data_dir).filter(col("page_kind") == ARTICLE_PAGE)
    return with_metadata(article_pages).select(
        "fetch_id", "author_tag", "author", "description"
    )


def link_backfill(
    spark: SparkSession, data_dir: str, *, minimum: int = 70, cap: int = FETCH_CAP
) -> DataFrame:
    """List the links that backfill a session to ``minimum`` articles after ``cap`` pages have been read.

    The linked pages are never read, so these links get the default author and description.
    """
    links = discover_links(
        read_crawls_with_sites(spark, data_dir), read_pages(spark, data_dir), minimum
    )
    return (
        select_session_links(links, minimum, cap)
        .withColumn("session_size", count("*").over(Window.partitionBy("crawl_id")))
        .filter("backfilled")
        .withColumns({"author": lit(UNKNOWN_BYLINE), "description": lit("")})
        .select(
            "crawl_id", "pos", "url", "title", "author", "description", "session_size"
        )
    )


def capped_out_stories(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
) -> DataFrame:
    """List the stories that were discovered but never fetched because their links always ranked beyond ``cap``.

    ``best_pos`` is the story's minimum position across crawls, so any cap above it would have included the story.
    """
    links = discover_links(
        read_crawls_with_sites(spark, data_dir), read_pages(spark, data_dir), minimum
    )
    stories = links.groupBy("site_id", without_fragment("url").alias("story_url")).agg(
        count_distinct("crawl_id").alias("crawls"),
        F.min("pos").alias("best_pos"),
        F.max("started_at").alias("last_found"),
    )
    return stories.filter(col("best_pos") >= cap)


def scrape_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
) -> DataFrame:
    """Extract article records from the pages of every crawl, including unfinished ones, and write them as Parquet.

    The first ``cap`` story links are enriched with the author and description from their pages; further links are only
    added to reach ``minimum``. Failed or missing pages fall back to default values and never fail the job.
    """
    path = f"{output_dir or new_folder(spark, 'scrape')}/articles"
    articles = scrape(
        read_crawls_with_sites(spark, data_dir),
        read_pages(spark, data_dir),
        minimum,
        cap,
    )
    articles.write.parquet(path)
    return spark.read.schema(articles.schema).parquet(path)


def scrape_session_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
) -> DataFrame:
    """Export each finished crawl as a JSON session document.

    Returns each exported document's header, URLs and count of articles with a known author.
    """
    path = f"{output_dir or new_folder(spark, 'scrape')}/sessions"
    pages = read_pages(spark, data_dir)
    sessions = scrape_sessions(
        read_crawls_with_sites(spark, data_dir), pages, minimum, cap
    )
    write_documents(sessions, path)
    return read_documents(spark, path, sessions.schema).select(
        "crawl_id",
        *SESSION_HEADER,
        list_size(F.filter("articles.author", is_known)).alias("known_authors"),
        col("articles.url").alias("urls"),
    )


def scrape_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from landed pages through session documents to the silver table.

    The documents go through the same validation, cleaning and metrics as any landed file, so a crawl without links is
    rejected as empty. Each document is loaded with its ``crawl_id`` as ``file_id``. Returns the rows this run inserted.
    """
    warehouse = Warehouse(spark, output_dir)
    path = warehouse.folder("sessions")
    pages = read_pages(spark, data_dir)
    write_documents(
        scrape_sessions(read_crawls_with_sites(spark, data_dir), pages, minimum, cap),
        path,
    )

    ids = from_json("value", "crawl_id bigint, site_id bigint")
    files = (
        spark.read.text(path)
        .select(inline(array(ids)), "value")
        .toDF("file_id", "site_id", "payload")
    )
    rows = build_audited_silver_rows(
        parse_and_validate_files(files), read_sites(spark, data_dir), run_time
    )
    loaded = store_audited_rows(rows, warehouse, warehouse.table(schema, table)).read()
    return loaded.select(
        col("file_id").alias("crawl_id"),
        "url",
        "title",
        "source",
        *TITLE_METRIC_COLUMNS,
        *SESSION_HEADER,
    )
