"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, floor, log1p, signum, when


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one column per named quantile ``q``: each group's value at rank ``q * (n - 1)``, linearly interpolated.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This instead builds a histogram to find
    the narrow buckets that contain the target ranks, and sorts only the distinct values in those buckets.
    """
    bucketed = df.select(*keys, column, _log_bucket(column).alias("_range"))
    ranks = {name: quantile * (col("size") - 1) for name, quantile in quantiles.items()}

    def contains_rank(rank: Column) -> Column:
        return (col("before") <= rank) & (rank < col("before") + col("count"))

    window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "_range").count()
    histogram = histogram.withColumns(
        {
            "before": F.sum("count").over(window.orderBy("_range")) - col("count"),
            "size": F.sum("count").over(window),
        }
    )
    adjacent_ranks = array(
        *(round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil))
    )
    target_buckets = histogram.filter(exists(adjacent_ranks, contains_rank)).drop(
        "count"
    )

    bucket_window = Window.partitionBy(*keys, "before").orderBy(column)
    values = (
        bucketed.join(target_buckets, [*keys, "_range"])
        .groupBy(*keys, "size", "before", column)
        .count()
    )
    values = values.withColumn(
        "before", col("before") + F.sum("count").over(bucket_window) - col("count")
    )

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(rank)), col(column)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return values.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )


def _log_bucket(column: str) -> Column:
    """Return an order-preserving log-scale bucket id. Buckets are about 1% wide, so under 9,000 cover all bigints."""
    value = col(column).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * 100)
