"""Determine which requests fill a cache whose entries have a time to live (TTL)."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sort_array,
    try_element_at,
    when,
)

from newsloom.operators.running import with_preceding_max
from newsloom.operators.skew import apply_by_group_size
from newsloom.storage import materialize_with_metric

# Relative row size: a candidate time is a single number, so a task can hold ten for each regular row.
CANDIDATE_ROW_SIZE = 0.1


def compute_fill_times(chances: DataFrame, lifetime: int) -> DataFrame:
    """Return the times ``at`` which each cache ``entry`` is filled, given the distinct candidate times in ``chances``.

    The earliest candidate fills the entry. The next fill is the first candidate at least ``lifetime`` later, so each
    fill depends on the previous one. Entries that are not hot keys are scanned sequentially within one row. Hot keys
    use pointer doubling: self-joins that double the jump length in every iteration.
    """
    return apply_by_group_size(
        chances.select("entry", "at"),
        ["entry"],
        ordinary=partial(_fill_times_by_scan, lifetime=lifetime),
        hot=partial(_fill_times_by_doubling, lifetime=lifetime),
        row_size=CANDIDATE_ROW_SIZE,
    )


def _fill_times_by_scan(chances: DataFrame, lifetime: int) -> DataFrame:
    def append_on_miss(fills: Column, request_time: Column) -> Column:
        is_cached = request_time < try_element_at(fills, lit(-1)) + lifetime
        return when(is_cached, fills).otherwise(concat(fills, array(request_time)))

    fills = aggregate(
        sort_array(collect_list("at")), array().cast("array<bigint>"), append_on_miss
    )
    return (
        chances.groupBy("entry")
        .agg(fills.alias("fills"))
        .select("entry", explode("fills").alias("at"))
    )


def _fill_times_by_doubling(chances: DataFrame, lifetime: int) -> DataFrame:
    """Find fill times by pointer doubling: joining the first n fills to the n-step jumps yields the next n."""
    fills = chances.groupBy("entry").agg(F.min("at").alias("at"))
    jumps = _find_next_fills(chances, lifetime)
    while True:
        jumps, jump_count = materialize_with_metric(jumps, "jumps", count("*"))
        if not jump_count:
            return fills
        current_and_next = explode(array_compact(array("at", "next"))).alias("at")
        fills = fills.join(jumps, ["entry", "at"], "left").select(
            "entry", current_and_next
        )
        first_hop = jumps.toDF("entry", "at", "via")
        second_hop = jumps.toDF("entry", "via", "next")
        jumps = first_hop.join(second_hop, ["entry", "via"]).drop("via")


def _find_next_fills(chances: DataFrame, lifetime: int) -> DataFrame:
    """For each candidate, find the ``next`` one that would refill the entry, by scanning in reverse time order."""
    negated_time = -col("at")
    is_expiry = col("is_expiry")
    events = chances.withColumn("is_expiry", explode(lit([False, True])))
    timeline = with_preceding_max(
        events.withColumn(
            "moment", when(is_expiry, negated_time - lifetime).otherwise(negated_time)
        ),
        "nearest",
        when(~is_expiry, negated_time),
        keys=["entry"],
        order=["moment", "is_expiry"],
    )
    with_successor = timeline.filter(is_expiry & col("nearest").isNotNull())
    return with_successor.select("entry", "at", (-col("nearest")).alias("next"))
