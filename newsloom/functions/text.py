"""Unicode-aware text functions. Spark's built-in ``trim`` and ``\\s`` only handle ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    split,
    unhex,
    when,
)

from newsloom.functions.binding import ColumnOrName, as_column

# All whitespace characters; the ideographic space U+3000 is the highest. The zero-width space is not included.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# The same set for use in a regex. Java matches single characters and a category several times faster than ranges.
_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"


def trim(text: ColumnOrName) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and replace each internal run of whitespace with a single space."""
    return F.trim(regexp_replace(text, f"[{_SPACE}]+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or whitespace-only, or null for null input."""
    return ~as_column(text).rlike(f"[^{_SPACE}]")


def char_count(text: ColumnOrName) -> Column:
    """Return the length in code points, or null for null input."""
    return length(text).cast("bigint")


def word_count(text: ColumnOrName) -> Column:
    """Return the number of whitespace-separated words, or null for null input.

    Single-spaced printable ASCII, which covers most titles, takes a much faster path that just counts spaces.
    """
    text, space = as_column(text), lit(" ")
    needs_regex = concat(space, text, space).contains("  ") | text.rlike("[^ -~]")
    n_spaces = octet_length(text) - octet_length(replace(text, space))
    return (
        when(needs_regex, regexp_count(text, lit(f"[^{_SPACE}]+")))
        .otherwise(n_spaces + 1)
        .cast("bigint")
    )


def terms(*texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase runs of letters and digits, keeping duplicates. Null texts are skipped."""
    return array_remove(
        split(lower(concat_ws(" ", *texts)), r"\P{javaLetterOrDigit}+"), ""
    )


def normalize_title(title: ColumnOrName) -> Column:
    """Normalize a title for comparison by collapsing whitespace and lowercasing."""
    return lower(collapse_whitespace(title))


def fingerprint(*texts: ColumnOrName) -> Column:
    """Compute a SHA-256 digest as a compact shuffle key for long texts. Null and empty strings hash differently."""
    length_prefixed = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return unhex(sha2(concat(*length_prefixed), 256))
