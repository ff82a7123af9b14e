"""Link extraction diagnostics: selector matches, resolved targets and drop reasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    size,
    struct,
    transform,
)

from newsloom.functions import html
from newsloom.functions.binding import with_computed
from newsloom.functions.times import truncate_to_day
from newsloom.functions.urls import resolve_url, without_fragment
from newsloom.operators.documents import list_size
from newsloom.operators.pages import (
    CATEGORY,
    HOME,
    SELECTOR_ATTRIBUTES,
    SELECTORS,
    explode_anchors,
    is_headline,
    is_story,
    filter_loaded_pages,
    matching_selectors,
    page_links,
    with_story_pattern,
)
from newsloom.sources.tables import read_pages, read_sites


def _read_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_loaded_pages(read_pages(spark, data_dir), HOME, CATEGORY)


def selector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per anchor and matching selector on home and category pages, with the raw href and text."""
    return explode_anchors(
        _read_index_pages(spark, data_dir), *SELECTOR_ATTRIBUTES, html.TEXT
    ).select(
        "fetch_id",
        "anchor_pos",
        explode(matching_selectors("anchor")).alias("selector"),
        "anchor.href",
        col("anchor")[html.TEXT].alias("link_text"),
    )


def resolve_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all links on loaded pages to absolute URLs, and flag those that point to the site's stories."""
    anchors = explode_anchors(filter_loaded_pages(read_pages(spark, data_dir)), "href")
    links = with_computed(anchors, target=resolve_url("url", "anchor.href")).filter(
        col("target").isNotNull()
    )
    return links.join(read_sites(spark, data_dir), "site_id", "left").select(
        "fetch_id",
        "anchor_pos",
        col("target").alias("url"),
        is_story("target").eqNullSafe(True).alias("is_story"),
    )


def link_drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched anchors removed by each scraper filter, per home or category page.

    An anchor is attributed to the first filter that rejects it, so the counts sum to ``matched``. All counts are
    computed within the page's row, which avoids a shuffle.
    """
    pages = with_computed(_read_index_pages(spark, data_dir), links=page_links())
    matched_links = F.filter("links", lambda link: link["selector"].isNotNull())
    story_links = F.filter(matched_links, lambda link: is_story(link["url"]))
    pages = with_computed(
        with_story_pattern(pages, read_sites(spark, data_dir)),
        matched=list_size(matched_links),
        with_href=list_size(array_compact(matched_links["url"])),
        to_stories=list_size(story_links),
        usable=F.filter(story_links, lambda link: is_headline(link["text"]))["url"],
    )
    distinct_url_count = list_size(array_distinct("usable"))
    return pages.select(
        "fetch_id",
        list_size("links").alias("anchors"),
        "matched",
        (col("matched") - col("with_href")).alias("no_href"),
        (col("with_href") - col("to_stories")).alias("not_story"),
        (col("to_stories") - list_size("usable")).alias("short_text"),
        (list_size("usable") - distinct_url_count).alias("repeated"),
        distinct_url_count.alias("kept"),
        list_size(array_distinct(transform("usable", without_fragment))).alias(
            "kept_stories"
        ),
    )


def selector_yield_daily(
    spark: SparkSession, data_dir: str, *, drop_factor: int = 4
) -> DataFrame:
    """Count matches per selector, site and day to detect selectors broken by a site redesign.

    A selector is flagged as ``dropped`` when its matches per page fall by a factor of more than ``drop_factor`` from
    the site's previous day with pages. ``sole_matches`` counts the anchors that no other selector matches.
    """

    def count_matches(selector: Column) -> Column:
        matches = F.filter("hits", lambda hit: array_contains(hit, selector))
        exclusive_matches = F.filter("hits", lambda hit: hit == array(selector))
        return struct(
            selector.alias("selector"),
            size(matches).alias("all"),
            size(exclusive_matches).alias("sole"),
        )

    selectors_per_anchor = transform(
        html.anchors("html", *SELECTOR_ATTRIBUTES), matching_selectors
    )
    daily_counts = (
        with_computed(_read_index_pages(spark, data_dir), hits=selectors_per_anchor)
        .select(
            "site_id",
            "fetched_at",
            inline(
                transform(lit(list(SELECTORS)).cast("array<bigint>"), count_matches)
            ),
        )
        .groupBy("site_id", truncate_to_day("fetched_at").alias("day"), "selector")
        .agg(
            count("*").alias("pages"),
            F.sum("all").alias("matches"),
            F.sum("sole").alias("sole_matches"),
        )
    )
    day_window = Window.partitionBy("site_id", "selector").orderBy("day")
    daily_counts = daily_counts.withColumns(
        {
            f"previous_{name}": lag(name).over(day_window)
            for name in ("matches", "pages")
        }
    )
    # Compare the two rates by cross-multiplying. Decimals keep the comparison exact and prevent overflow.
    current_scaled = col("matches").cast("decimal(19)") * col("previous_pages")
    previous_scaled = col("previous_matches").cast("decimal(19)") * col("pages")
    return daily_counts.withColumn(
        "dropped", (current_scaled * drop_factor < previous_scaled).eqNullSafe(True)
    )
