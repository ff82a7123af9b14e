"""Format bylines such as ``By Ka Lo`` and parse author names from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    split,
)

from newsloom.functions.binding import ColumnOrName, as_column
from newsloom.functions.text import collapse_whitespace

# The byline prefix that scrapers use, and their placeholders for a page with no author.
BYLINE_PREFIX = "By "
UNKNOWN_NAME = "Unknown"
UNKNOWN_BYLINE = "By Unknown"


def format_byline(name: ColumnOrName) -> Column:
    """Format a name as a byline, falling back to ``UNKNOWN_BYLINE`` for null."""
    return coalesce(concat(lit(BYLINE_PREFIX), name), lit(UNKNOWN_BYLINE))


def is_known(author: ColumnOrName) -> Column:
    """Return whether the byline differs from the exact ``UNKNOWN_BYLINE`` placeholder, or null for null input."""
    return as_column(author) != UNKNOWN_BYLINE


def author_name(author: ColumnOrName) -> Column:
    """Collapse whitespace and strip one leading ``By``. Return null if the result is empty or ``Unknown``."""
    name = regexp_replace(
        collapse_whitespace(author), rf"\A(?:By ?)?+(?:{UNKNOWN_NAME}\z)?", ""
    )
    return nullif(name, lit(""))


def parse_authors(author: ColumnOrName) -> Column:
    """Split a byline on commas into distinct author names. Return null if it has no name."""
    return array_except(split(author_name(author), " ?, ?"), lit(["", UNKNOWN_NAME]))
