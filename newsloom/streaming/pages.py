"""Matching story links to article pages while a crawl is still running.

A stream-stream join would compare every link to a story with every fetch of it. Instead, links and pages become
*events* on one timeline per crawl and story, and each link is matched only to the next page (a forward as-of join).
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from newsloom.functions.times import epoch_micros
from newsloom.functions.urls import without_fragment
from newsloom.operators.pages import (
    ARTICLE_PAGE,
    CATEGORY,
    HOME,
    extract_story_links,
    filter_loaded_pages,
    with_metadata,
    with_story_pattern,
)
from newsloom.operators.running import with_preceding_max
from newsloom.sinks.staging import Load
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_sites
from newsloom.streaming.holding import BufferingSink
from newsloom.streaming.runner import REPLAY_BATCHES, StreamJob

WAIT_SECONDS = 600

_FETCH_COLUMNS = ["fetch_id", "crawl_id", "fetched_at"]


def stream_link_page_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    wait_seconds: int = WAIT_SECONDS,
    disorder_seconds: int = 0,
) -> DataFrame:
    """Append each story link on an index page to ``silver.matched_links``, with its article page's description.

    A link matches the first successful fetch of its page in the same crawl within ``wait_seconds`` after the index
    page. It is written once the watermark passes that fetch, or as unmatched when it times out or a replay ends.
    Returns the written links plus a snapshot of those still pending in ``operations.waiting_events``.
    """
    timeout = timedelta(seconds=wait_seconds)

    def finalize_links(
        events_df: DataFrame, watermark: Column
    ) -> tuple[Load, DataFrame]:
        """Stage finalized links and split off pending links and unexpired pages for buffering, in a single pass."""
        is_expired = col("fetched_at") + timeout < watermark
        is_final = is_expired | (col("page_fetched_at") < watermark).eqNullSafe(True)
        is_pending = when(_is_link(), ~is_final).otherwise(~is_expired)
        timeline_df = _match_links_to_pages(events_df, timeout).filter(
            is_pending | (_is_link() & is_final)
        )
        output_df = _select_output_columns(
            timeline_df, when(is_pending, struct(*events_df.columns)).alias("held")
        )
        final_load, pending_load = output.stage_parts(
            output_df, [col("held").isNull(), col("held").isNotNull()]
        )
        return final_load.without("held"), pending_load.read().select("held.*")

    warehouse = Warehouse(spark, output_dir)
    output = warehouse.table(SILVER_SCHEMA, "matched_links")
    buffer = warehouse.table(OPERATIONS_SCHEMA, "waiting_events")
    sink = BufferingSink(
        output,
        buffer,
        "fetched_at",
        finalize_links,
        timedelta(seconds=disorder_seconds),
    )
    StreamJob(
        warehouse,
        name="matched_links",
        table="crawl_pages",
        columns=["*"],
        order="fetched_at",
        plan=partial(_extract_events, sites=read_sites(spark, data_dir)),
        store=sink.store,
        flush=sink.flush,
    ).run(data_dir, inbox_dir, batches)
    df = output.read()
    if buffer.total():
        df = df.unionByName(
            _select_output_columns(
                _match_links_to_pages(buffer.read(), timeout).filter(_is_link())
            )
        )
    return df.drop("fetched_at")


def _extract_events(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one event per story link on an index page, and one with a ``description`` per loaded article page.

    Both come from a single scan of the HTML, and each page is parsed only for the fields its type requires.
    Every fetch also emits a timestamp-only heartbeat row, so that failed fetches still advance the watermark.
    """
    is_article = col("page_kind") == ARTICLE_PAGE
    html = col("html")
    metadata_df = with_metadata(
        filter_loaded_pages(fetches, HOME, CATEGORY, ARTICLE_PAGE),
        when(is_article, html),
    )
    # Left join to keep articles from unconfigured sites. Null out article HTML first in case the join shuffles.
    pages_df = with_story_pattern(
        metadata_df.withColumn("html", when(~is_article, html)), sites, "left"
    )
    links = when(col("story_pattern").isNotNull(), extract_story_links())
    story_urls = when(is_article, array(without_fragment("url"))).otherwise(links)
    description = when(is_article, col("description")).alias("description")
    events_df = pages_df.select(
        *_FETCH_COLUMNS, explode(story_urls).alias("story_url"), description
    )
    return events_df.unionByName(fetches.select("fetched_at"), allowMissingColumns=True)


def _is_link() -> Column:
    return col("description").isNull()


def _match_links_to_pages(events_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Match each link and page event to the next page on its timeline within ``timeout``.

    The next page is found with a running maximum over events in descending timestamp and fetch ID order.
    """
    is_link = _is_link()
    time_desc = -epoch_micros("fetched_at")
    fetch_id_desc = bitwise_not("fetch_id")
    timeline_df = with_preceding_max(
        events_df.filter(col("story_url").isNotNull() | ~is_link),
        "next_page",
        when(
            ~is_link,
            struct(time_desc, fetch_id_desc, "fetched_at", "fetch_id", "description"),
        ),
        keys=["crawl_id", "story_url"],
        order=[time_desc, is_link, fetch_id_desc],
    )
    matched_page = when(
        col("next_page.fetched_at") <= col("fetched_at") + timeout, col("next_page")
    )
    page_columns = (
        matched_page[name].alias(f"page_{name}")
        for name in ("fetch_id", "fetched_at", "description")
    )
    return timeline_df.select(*events_df.columns, *page_columns)


def _select_output_columns(links_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return links_df.select(
        col("fetch_id").alias("index_fetch_id"),
        "story_url",
        "page_fetch_id",
        coalesce("page_description", lit("")).alias("description"),
        "fetched_at",
        *extra_columns,
    )
