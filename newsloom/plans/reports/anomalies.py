"""Anomaly detection on each site's daily record volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from newsloom.functions.binding import let
from newsloom.functions.times import truncate_to_day
from newsloom.sources.tables import read_table
from newsloom.storage import materialize_with_metric


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, *, window_days: int = 14, factor: float = 4.5
) -> DataFrame:
    """Compare each site's daily record count, including days with no records, with the preceding ``window_days``.

    A day is low or high if it differs from the rolling median by more than ``factor`` times the median absolute
    deviation (MAD). The MAD is robust to a single outlier and is floored at 1 for this comparison.
    """
    records = read_table(spark, data_dir, "article_records").groupBy(
        "site_id", truncate_to_day("received_at").alias("day")
    )
    daily_counts = records.agg(count_distinct("record_id").alias("records"))
    daily_counts, last_day = materialize_with_metric(
        daily_counts, "daily-records", F.max("day").cast("string")
    )

    site_window = Window.partitionBy("site_id").orderBy("day")
    gap_end = coalesce(lead("day").over(site_window) - 1, lit(last_day).cast("date"))
    date_spine = daily_counts.withColumn("days", sequence("day", gap_end)).select(
        "site_id", "records", posexplode("days").alias("days_later", "day")
    )
    records = col("records")
    median = col("usual")
    history = col("before")
    threshold = factor * greatest("spread", lit(1))
    status = (
        when(zeroifnull(median) == 0, "no_baseline")
        .when(records < median - threshold, "low")
        .when(records > median + threshold, "high")
        .otherwise("normal")
    )
    return (
        date_spine.withColumn(
            "records", when(col("days_later") == 0, records).otherwise(0)
        )
        .withColumn(
            "before",
            collect_list(records).over(site_window.rowsBetween(-window_days, -1)),
        )
        .withColumn("usual", when(size(history) == window_days, _median(history)))
        .withColumn(
            "spread",
            when(
                median.isNotNull(),
                _median(transform(history, lambda x: F.abs(x - median))),
            ),
        )
        .select("site_id", "day", "records", "usual", "spread", status.alias("status"))
    )


def _median(values: Column) -> Column:
    def median_of_sorted(array: Column) -> Column:
        return (
            array[shiftright(size(array) - 1, 1)] + array[shiftright(size(array), 1)]
        ) / 2

    return let(sort_array(values), median_of_sorted)
