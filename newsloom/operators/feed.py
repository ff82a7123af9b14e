"""Common views of the flat article feed.

The feed delivers some rows more than once. Rows with the same ``record_id`` are exact duplicates, so jobs deduplicate
with ``distinct()`` on only the columns they need, which keeps the shuffle small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from newsloom.functions.binding import ColumnOrName, with_computed
from newsloom.functions.times import parse_iso
from newsloom.functions.urls import without_fragment


def filter_story_records(records: DataFrame) -> DataFrame:
    """Add ``story_url`` (the URL without its fragment) and keep the records where it is not null or empty."""
    return records.withColumn("story_url", without_fragment("url")).filter(
        col("story_url") != ""
    )


def filter_timestamped_records(records: DataFrame) -> DataFrame:
    """Keep the records with a valid ``scraped_at``, parsed as ``scraped_time``."""
    return with_computed(records, scraped_time=parse_iso("scraped_at")).filter(
        col("scraped_time").isNotNull()
    )


def filter_session_records(records: DataFrame) -> DataFrame:
    """Keep the records that belong to a session."""
    return records.filter(col("session_id").isNotNull())


def with_dedup_weight(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``weight`` whose sum per key is the number of distinct records.

    Every row has weight 1. Each duplicated record also gets a correction row, null except for its id and keys, whose
    negative weight cancels the duplicates. Unlike ``distinct()``, this allows map-side aggregation of the wide rows.
    """
    corrections = (
        records.groupBy("record_id", *keys)
        .agg((1 - count("*")).alias("weight"))
        .filter(col("weight") < 0)
    )
    return records.withColumn("weight", lit(1)).unionByName(
        corrections, allowMissingColumns=True
    )


def first_received(
    records: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the ``columns`` of the record with the lowest id per key. Rows are pre-aggregated before the shuffle."""
    return (
        records.groupBy(*keys)
        .agg(min_by(struct(*columns), "record_id").alias("row"))
        .select(*keys, "row.*")
    )


def last_received(
    records: DataFrame, keys: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the ``columns`` of the record with the highest id per key."""
    return (
        records.groupBy(*keys)
        .agg(max_by(struct(*columns), "record_id").alias("row"))
        .select(*keys, "row.*")
    )
