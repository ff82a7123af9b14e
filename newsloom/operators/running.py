"""Window functions for groups that may be too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one site or story can hold a large part of the
data. These operators split such a group into ranges, apply the window within each range, and pass only one summary
row per range through the window over the whole group. Keys must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from newsloom.functions.binding import ColumnOrName
from newsloom.operators.skew import apply_by_group_size
from newsloom.session import shuffle_partitions
from newsloom.storage import materialize

RANGE_ID = "_piece"
VALUES_PER_RANGE = 4096


def assign_range_ids(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Range-partition rows by ``order`` and add the partition ID as ``RANGE_ID``. Tied rows share a range.

    Spark resamples range boundaries on every execution, so the result is materialized to keep the IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id()),
        "pieces",
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition directly by range ID. Hash partitioning would give some tasks several ranges and others none."""
    return ranged_df.repartitionById(
        shuffle_partitions(ranged_df.sparkSession), RANGE_ID
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, or over all preceding rows without ``keys``."""
    scan = _PrefixScan(
        output_col, value, keys, order, F.sum, lambda *sums: sum(map(zeroifnull, sums))
    )
    return (
        apply_by_group_size(df, keys, ordinary=scan.whole, hot=scan.in_pieces)
        if keys
        else scan.in_pieces(df)
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows of each group.

    With a struct that starts with the ordering columns, this is the latest non-null value: an as-of lookup.
    """
    scan = _PrefixScan(output_col, value, keys, order, F.max, greatest)

    def scan_deduplicated(hot_df: DataFrame) -> DataFrame:
        """Scan distinct rows, since identical rows cannot span ranges, then restore duplicates as subsequent rows."""
        scanned = scan.in_pieces(
            hot_df.groupBy(hot_df.columns).agg(count("*").alias("_copies"))
        )
        chunk_starts = sequence(lit(0), col("_copies") - 1, lit(VALUES_PER_RANGE))
        copy_indices = sequence(
            "_first", least(col("_first") + VALUES_PER_RANGE, "_copies") - 1
        )
        expanded = scanned.withColumn("_first", explode(chunk_starts)).withColumn(
            "_copy", explode(copy_indices)
        )
        return expanded.select(
            *hot_df.columns,
            greatest(output_col, when(col("_copy") > 0, value)).alias(output_col)
        )

    return apply_by_group_size(df, keys, ordinary=scan.whole, hot=scan_deduplicated)


class _PrefixScan(NamedTuple):
    """An exclusive prefix scan using ``aggregate``. ``combine`` merges two partial results, which may be null."""

    name: str
    value: Column
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def whole(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.name,
            self.combine(lit(None), self._before(self.value, self.keys, self.order)),
        )

    def in_pieces(self, df: DataFrame) -> DataFrame:
        range_keys = [*self.keys, RANGE_ID]
        ranged_df = assign_range_ids(df, *self.keys, *self.order)
        totals = ranged_df.groupBy(range_keys).agg(
            self.aggregate(self.value).alias("_total")
        )
        prefixes = totals.select(
            *range_keys,
            self._before(col("_total"), self.keys, [RANGE_ID]).alias("_carried")
        )
        # Only a range's first group can start in an earlier range, so at most one row per partition is broadcast.
        joined = ranged_df.join(
            broadcast(prefixes.dropna(subset="_carried")), range_keys, "left"
        )
        result = self.combine(
            col("_carried"), self._before(self.value, range_keys, self.order)
        )
        return repartition_by_range_id(joined).select(
            *df.columns, result.alias(self.name)
        )

    def _before(
        self, value: Column, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(preceding_window)


def with_group_min(
    df: DataFrame, output_col: str, value: Column, *, keys: Sequence[str]
) -> DataFrame:
    """Add the minimum ``value`` of each row's group. Hot keys use partial aggregation and a join, not a window."""

    def min_via_join(hot_df: DataFrame) -> DataFrame:
        group_mins = materialize(
            hot_df.groupBy(*keys).agg(F.min(value).alias(output_col)), "group-minima"
        )
        return hot_df.join(group_mins, list(keys))

    def min_via_window(ordinary_df: DataFrame) -> DataFrame:
        return ordinary_df.withColumn(
            output_col, F.min(value).over(Window.partitionBy(*keys))
        )

    return apply_by_group_size(df, keys, ordinary=min_via_window, hot=min_via_join)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    lowest: str,
    values_per_range: int = VALUES_PER_RANGE,
) -> DataFrame:
    """Find the maximal runs of consecutive ``sequence_col`` values in each group (gaps and islands).

    Values must be distinct within a group. Each run has its ``first`` and ``last`` value and the minimum of the column
    ``lowest``. Runs are found within fixed-width ranges; only those that touch a range boundary, at most two per
    range, are then merged in one task.
    """

    def merge_adjacent_runs(runs: DataFrame, range_id: Column) -> DataFrame:
        cum_len = F.sum(col("last") - col("first") + 1).over(
            Window.partitionBy(*keys, RANGE_ID).orderBy("first")
        )
        return (
            runs.withColumn(RANGE_ID, range_id)
            .withColumn("_skipped", col("last") - cum_len)
            .groupBy(*keys, RANGE_ID, "_skipped")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min(lowest).alias(lowest),
            )
            .drop(RANGE_ID, "_skipped")
        )

    unit_runs = df.select(
        *keys, col(sequence_col).alias("first"), col(sequence_col).alias("last"), lowest
    )
    range_id = floor(col("first") / values_per_range)
    is_interior = (col("first") % values_per_range != 0) & (
        (col("last") + 1) % values_per_range != 0
    )
    return merge_adjacent_runs(
        merge_adjacent_runs(unit_runs, range_id), when(is_interior, range_id)
    )
