"""Story URL normalization and RFC 3986 link resolution."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from newsloom.functions.binding import ColumnOrName, as_column, let
from newsloom.functions.text import trim

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"{_SCHEME}(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = rf"(?s)\A({_ORIGIN})(/[^?#]*+)(.*)"


def without_fragment(url: ColumnOrName) -> Column:
    return substring_index(url, "#", 1)


def story_of(url: ColumnOrName) -> Column:
    """Return the story key: the URL without its fragment, or null if that is empty."""
    return nullif(without_fragment(url), lit(""))


def resolve_url(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL, preserving case and percent-encoding.

    Links such as ``mailto:`` are left unchanged, as are all links when ``base_url`` is not absolute.
    """
    base_url = as_column(base_url)
    base_without_fragment = without_fragment(base_url)
    base_without_query = substring_index(base_without_fragment, "?", 1)
    origin = regexp_extract(base_url, rf"\A{_ORIGIN}", 0)
    base_dir = regexp_extract(base_without_query, rf"(?s)\A({_ORIGIN}(?:.*(?=/))?)", 1)

    def resolve(link: Column) -> Column:
        merged = (
            when(
                link.startswith("//"),
                concat(substring_index(base_url, ":", 1), lit(":"), link),
            )
            .when(link.startswith("/"), concat(origin, link))
            .when(link.rlike(rf"\A{_SCHEME}"), link)
            .otherwise(concat(base_dir, lit("/"), link))
        )
        return (
            when(~base_url.rlike(rf"\A{_SCHEME}"), link)
            .when(
                (link == "") | link.startswith("#"), concat(base_without_fragment, link)
            )
            .when(link.startswith("?"), concat(base_without_query, link))
            .otherwise(let(merged, _remove_dot_segments))
        )

    return let(trim(href), resolve)


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )
    normalized_path = aggregate(
        segments,
        lit(""),
        lambda acc, segment: when(
            segment == "/..", regexp_replace(acc, r"/[^/]*+\z", "")
        )
        .when(segment == "/.", acc)
        .otherwise(concat(acc, segment)),
    )
    return when(
        url.contains("/.") & url.rlike(_ORIGIN_PATH_REST),
        concat(origin, normalized_path, suffix),
    ).otherwise(url)
