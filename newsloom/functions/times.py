"""Functions for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps that
fall in a daylight saving gap. The functions here are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    rpad,
    substring_index,
    translate,
    trunc,
    when,
)

from newsloom.functions.binding import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def time_literal(moment: datetime) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` timestamp. Return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``, omitting the fraction when it is zero."""
    text = translate(as_column(timestamp).cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, as used in session ids and checkpoint names."""
    return translate(
        substring_index(as_column(timestamp).cast("string"), ".", 1), " -:", "_"
    )


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(time_literal(datetime(1970, 1, 1)), timestamp)
