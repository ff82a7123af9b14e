"""Pre-load validation of whole tables and individual documents."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, get, lit, size, when

from newsloom.functions.binding import with_computed
from newsloom.operators.documents import is_readable, list_size, missing_keys
from newsloom.schemas import ARTICLE, POST, RecordShape

log = logging.getLogger(__name__)

UNREADABLE = "unreadable"
EMPTY = "empty"
MISSING_REQUIRED = "missing_required"
MISSING_COLUMNS = "missing_columns"
VALID = "valid"


class ValidationError(ValueError):
    """Raised when the input fails validation and must not be loaded."""


def validate(df: DataFrame, shape: RecordShape = POST) -> dict[str, int]:
    """Raise if the table is empty or missing columns. Null counts of critical columns are only logged and returned."""
    missing_columns = [name for name in shape.expected if name not in df.columns]
    if missing_columns:
        raise ValidationError(
            f"The input lacks the columns {', '.join(missing_columns)}"
        )
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(name) for name in shape.critical)
    ).first()
    if row_count == 0:
        raise ValidationError("The input has no rows")
    null_counts = {
        name: row_count - count for name, count in zip(shape.critical, non_null_counts)
    }
    warn_about_nulls(null_counts)
    return null_counts


def warn_about_nulls(null_counts: Mapping[str, int]) -> None:
    for name, count in null_counts.items():
        if count:
            log.warning("Critical column %s is null in %d rows", name, count)


def check_documents(documents: DataFrame, shape: RecordShape = ARTICLE) -> DataFrame:
    """Add each document's validation ``status`` and ``missing_columns``, the expected keys absent from all its records.

    Each document is an independent batch, so an invalid one is flagged without failing the others.
    """
    status = (
        when(~is_readable(), UNREADABLE)
        .when(list_size("records") == 0, EMPTY)
        .when(first_missing_required(shape).isNotNull(), MISSING_REQUIRED)
        .when(size("missing_columns") > 0, MISSING_COLUMNS)
        .otherwise(VALID)
    )
    checked_df = with_computed(
        documents, missing_columns=missing_keys("records", shape.expected)
    )
    return checked_df.withColumn("status", status)


def first_missing_required(shape: RecordShape = ARTICLE) -> Column:
    required = lit(list(shape.required)).cast("array<string>")
    return get(array_intersect(required, "missing_columns"), 0)


def is_valid() -> Column:
    """Return whether a checked document passed validation and can be loaded."""
    return col("status") == VALID


def is_cleanable() -> Column:
    """Return whether a checked document has the required fields, even if others are missing."""
    return col("status").isin(VALID, MISSING_COLUMNS)


def null_records(field: str) -> Column:
    """Count the records in a document where ``field`` is null."""
    return list_size(F.filter("records", lambda record: record[field].isNull()))
