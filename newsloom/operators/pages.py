"""Extract links, selector matches, author and description from a fetched page.

All expressions are row-level and read the ``html`` and ``url`` columns of a fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    get,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)

from newsloom.functions import html
from newsloom.functions.binding import ColumnOrName, as_column, with_computed
from newsloom.functions.bylines import format_byline
from newsloom.functions.text import trim
from newsloom.functions.urls import resolve_url, without_fragment

HOME = "home"
CATEGORY = "category"
ARTICLE_PAGE = "article"

# The three selectors that identify a story link on an index page, in priority order.
SUMMARY_TEST_ID = "SummaryItemWrapper"
SUMMARY_CLASS = "summary-item__href"
STORY_PATH = "/story/"

SELECTORS = (1, 2, 3)
SELECTOR_ATTRIBUTES = ("data-testid", "class", "href")

# Link texts of up to this many characters ("More", an image without text) are not headlines.
SHORT_TEXT_MAX_LENGTH = 5


def filter_loaded_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Keep the fetches that returned HTML, optionally restricted to the given page kinds."""
    loaded = pages.filter(col("html").isNotNull())
    return loaded.filter(col("page_kind").isin(*kinds)) if kinds else loaded


def with_story_pattern(
    df: DataFrame, sites: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``story_pattern``, the substring in the site's story URLs. Use a left join to keep rows of unknown sites."""
    return df.join(sites.select("site_id", "story_pattern"), "site_id", how)


def is_story(url: ColumnOrName) -> Column:
    """Check whether a URL contains the ``story_pattern`` of the row's site."""
    return as_column(url).contains(col("story_pattern"))


def is_headline(text: ColumnOrName) -> Column:
    return length(text) > SHORT_TEXT_MAX_LENGTH


def explode_anchors(pages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per anchor, adding a zero-based ``anchor_pos`` and an ``anchor`` struct with the given fields."""
    exploded = pages.select(
        "*", posexplode(html.anchors("html", *fields)).alias("anchor_pos", "anchor")
    )
    return exploded.withColumn("anchor_pos", col("anchor_pos").cast("bigint"))


def matching_selectors(anchor: ColumnOrName) -> Column:
    """Return the sorted ids of the selectors that match an anchor. The anchor must have the ``SELECTOR_ATTRIBUTES``."""
    test_id, classes, href = (as_column(anchor)[name] for name in SELECTOR_ATTRIBUTES)
    conditions = (
        test_id == SUMMARY_TEST_ID,
        html.has_class(classes, SUMMARY_CLASS),
        href.contains(STORY_PATH),
    )
    matches = array(
        *(
            when(condition, selector_id)
            for selector_id, condition in zip(SELECTORS, conditions)
        )
    )
    return array_compact(matches.cast("array<bigint>"))


def page_links() -> Column:
    """Parse each anchor as the scraper does: first matching ``selector`` if any, ``anchor_pos``, ``url``, ``text``."""

    def build_link(anchor: Column, position: Column) -> Column:
        return struct(
            array_min(matching_selectors(anchor)).alias("selector"),
            position.alias("anchor_pos"),
            resolve_url("url", anchor["href"]).alias("url"),
            anchor[html.TEXT].alias("text"),
        )

    return transform(html.anchors("html", *SELECTOR_ATTRIBUTES, html.TEXT), build_link)


def extract_link_targets() -> Column:
    """Return the distinct target URLs of the page's anchors, without fragments."""
    hrefs = array_compact(html.anchors("html", "href")["href"])
    return array_distinct(
        transform(hrefs, lambda href: without_fragment(resolve_url("url", href)))
    )


def extract_story_links() -> Column:
    """Return the story URLs from ``extract_link_targets``. The row must have its site's ``story_pattern``."""
    return F.filter(extract_link_targets(), is_story)


def with_metadata(pages: DataFrame, markup: ColumnOrName = "html") -> DataFrame:
    """Add ``author_tag``, ``author`` and ``description`` from the meta tags in a page's ``markup``.

    Falls back to the ``article:author`` property only when the ``author`` tag is missing, not when it is empty.
    A failed fetch gets the same defaults as a page without tags.
    """

    def find_first_tag(key: str, value: str) -> Column:
        return get(F.filter("_tags", lambda tag: tag[key] == value), 0)

    by_name = find_first_tag("name", "author")
    by_property = find_first_tag("property", "article:author")
    author_tag = (
        when(by_name.isNotNull(), "name")
        .when(by_property.isNotNull(), "property")
        .otherwise("none")
    )
    author_name = nullif(coalesce(by_name, by_property)["content"], lit(""))
    return with_computed(
        pages, _tags=html.meta_tags(markup, "name", "property", "content")
    ).select(
        *pages.columns,
        author_tag.alias("author_tag"),
        format_byline(trim(author_name)).alias("author"),
        coalesce(find_first_tag("name", "description")["content"], lit("")).alias(
            "description"
        ),
    )
