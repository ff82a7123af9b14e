"""Helpers for evaluating an expensive expression only once.

Catalyst inlines an expression everywhere it is referenced, including pushed-down filters. For JSON parsing and regular
expressions over whole pages, the repeated evaluation multiplies the cost of a job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that downstream filters and projections reuse instead of recomputing."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))
