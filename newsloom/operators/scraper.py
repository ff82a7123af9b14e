"""Extract story links, article records and session documents from crawled pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from newsloom.functions.bylines import UNKNOWN_BYLINE
from newsloom.functions.times import format_iso, format_compact_timestamp
from newsloom.functions.urls import without_fragment
from newsloom.operators.documents import list_size
from newsloom.operators.pages import (
    ARTICLE_PAGE,
    CATEGORY,
    HOME,
    is_headline,
    is_story,
    filter_loaded_pages,
    page_links,
    with_metadata,
)
from newsloom.schemas import ARTICLE

# A session targets at least MINIMUM_ARTICLES articles, of which at most FETCH_CAP have their article page fetched.
# Titles are truncated to TITLE_LENGTH characters.
MINIMUM_ARTICLES = 50
FETCH_CAP = 55
TITLE_LENGTH = 200


def discover_links(
    crawls: DataFrame, pages: DataFrame, minimum: int = MINIMUM_ARTICLES
) -> DataFrame:
    """Return the distinct story links of each crawl, numbered by ``pos`` in discovery order.

    ``crawls`` must include ``story_pattern``, and all its columns are kept. Links are ordered by page (home before
    category), then selector, then document position; the first usable anchor of a URL provides its ``title``.
    The category page is used only if the home page has fewer than ``minimum`` links.

    Each crawl is first reduced to two pages, which bounds each window partition to the anchors of those pages.
    The windows reuse the same shuffle by crawl.
    """
    links = (
        _latest_index_pages(pages)
        .join(crawls, "crawl_id")
        .select(*crawls.columns, "page_kind", inline("links"))
    )
    candidates = links.filter(
        col("selector").isNotNull() & is_story("url") & is_headline("text")
    )

    is_home = col("page_kind") == HOME
    sort_keys = [is_home.desc(), "selector", "anchor_pos"]
    crawl_window = Window.partitionBy("crawl_id")
    return (
        candidates.withColumn(
            "sighting",
            row_number().over(Window.partitionBy("crawl_id", "url").orderBy(sort_keys)),
        )
        .filter(col("sighting") == 1)
        .select(
            *crawls.columns,
            (row_number().over(crawl_window.orderBy(sort_keys)) - 1)
            .cast("bigint")
            .alias("pos"),
            "url",
            substring("text", 1, TITLE_LENGTH).alias("title"),
            "page_kind",
            "selector",
            count_if(is_home).over(crawl_window).alias("home_links"),
        )
        .filter(is_home | (col("home_links") < minimum))
        .drop("home_links")
    )


def _latest_index_pages(pages: DataFrame) -> DataFrame:
    """Return the ``links`` of each crawl's latest loaded home page and category page, partitioned by crawl."""
    fetches = filter_loaded_pages(pages, HOME, CATEGORY).withColumn(
        "page", struct("page_kind", page_links().alias("links"))
    )
    latest = [
        max_by("page", when(col("page_kind") == kind, col("fetch_id")))
        for kind in (HOME, CATEGORY)
    ]
    return (
        fetches.groupBy("crawl_id")
        .agg(array(*latest).alias("pages"))
        .select("crawl_id", inline("pages"))
    )


def select_session_links(
    links: DataFrame, minimum: int = MINIMUM_ARTICLES, cap: int = FETCH_CAP
) -> DataFrame:
    """Select the first ``cap`` links per session, plus any needed to reach ``minimum``, flagged as ``backfilled``."""
    return links.filter(col("pos") < max(cap, minimum)).withColumn(
        "backfilled", col("pos") >= cap
    )


def scrape(
    crawls: DataFrame,
    pages: DataFrame,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
) -> DataFrame:
    """Extract the article records of each crawl. ``crawls`` must include the site settings.

    Author, description and timestamp come from the latest successful fetch of the link's page in the same crawl.
    Backfilled links and links without such a fetch get default values and the crawl's start time.
    """
    links = select_session_links(discover_links(crawls, pages, minimum), minimum, cap)
    article_pages = (
        with_metadata(filter_loaded_pages(pages, ARTICLE_PAGE))
        .groupBy("crawl_id", without_fragment("url").alias("story_url"))
        .agg(
            max_by(struct("author", "description", "fetched_at"), "fetch_id").alias(
                "page"
            )
        )
    )
    return (
        links.withColumn("story_url", when(~col("backfilled"), without_fragment("url")))
        .join(article_pages, ["crawl_id", "story_url"], "left")
        .select(
            "crawl_id",
            "pos",
            "url",
            "title",
            coalesce("page.author", lit(UNKNOWN_BYLINE)).alias("author"),
            coalesce("page.description", lit("")).alias("description"),
            format_iso(coalesce("page.fetched_at", "started_at")).alias("scraped_at"),
            col("source_name").alias("source"),
        )
    )


def collect_ordered_articles() -> Column:
    """Return an aggregate expression that collects a session's articles into an array ordered by ``pos``."""
    return sort_array(
        collect_list(struct("pos", struct(*ARTICLE.fields).alias("article")))
    )["article"]


def scrape_sessions(
    crawls: DataFrame,
    pages: DataFrame,
    minimum: int = MINIMUM_ARTICLES,
    cap: int = FETCH_CAP,
) -> DataFrame:
    """Build one session document per finished crawl, with an ID derived from its site prefix and finish time."""
    finished = crawls.filter(col("finished_at").isNotNull())
    articles = (
        scrape(finished, pages, minimum, cap)
        .groupBy("crawl_id")
        .agg(collect_ordered_articles().alias("articles"))
    )
    return finished.join(articles, "crawl_id", "left").select(
        "crawl_id",
        "site_id",
        concat(
            "session_prefix", lit("_session_"), format_compact_timestamp("finished_at")
        ).alias("session_id"),
        format_iso("finished_at").alias("timestamp"),
        list_size("articles").alias("articles_count"),
        coalesce("articles", array()).alias("articles"),
    )
