"""Exact deduplication with separate handling of hot keys, using only DataFrame functions.

Misra-Gries summaries find candidate heavy hitters among the text digests. The candidates are counted exactly, and the
row to keep for each confirmed hot digest is broadcast, so its duplicates are resolved map-side. Only the remaining
digests are shuffled, and none of them accounts for more than ``1 / (num_counters + 1)`` of all rows.

Texts of any length are duplicates if they are identical after removing whitespace; null text is treated as empty. The
row with the most code points is kept, with ties broken by smallest ``doc_id``, nulls last. If rows tie on both, as
repeated rows do, exactly one is kept. Other columns may have any name and are either passed through or ignored. Empty
input returns an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    replace,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from newsloom.llm.corpus import WHITE_SPACE, text_or_empty, row_as_struct
from newsloom.storage import materialize, materialize_with_metric

DEFAULT_NUM_COUNTERS = 1024

# Each initial summary covers 2 ** 16 consecutive rows. They are merged into MERGED_SUMMARIES summaries, then into one.
SUMMARY_ROW_BITS = 16
MERGED_SUMMARIES = 512


def exact_duplicate_groups(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``num_counters`` is the Misra-Gries summary size, which also limits the number of broadcast rows.
    """
    candidates, hot_groups = _build_candidates_and_hot_groups(docs, num_counters)
    cold_candidates = candidates.join(hot_groups, "digest", "left_anti")
    resolved = candidates.join(hot_groups, "digest").unionByName(
        cold_candidates.join(_aggregate_by_digest(cold_candidates), "digest")
    )
    return resolved.select(
        col("claim.rank.doc_id").alias("doc_id"),
        col("winner.rank.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row_id") == col("winner.row_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows with all columns. Duplicates of frequent texts are dropped before the shuffle."""
    _, hot_groups = _build_candidates_and_hot_groups(docs, num_counters)
    return (
        docs.select(row_as_struct(), _text_digest(), _dedup_sort_key())
        .join(hot_groups, "digest", "left")
        .filter(col("winner").isNull() | (col("rank") == col("winner.rank")))
        .withColumn(
            "place", row_number().over(Window.partitionBy("digest").orderBy("rank"))
        )
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_frequent_digests(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` digests, including all that occur in over ``1 / (num_counters + 1)`` of rows.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012) in a three-level tree reduction.
    """
    summaries = digests.select(
        shiftright(monotonically_increasing_id(), SUMMARY_ROW_BITS).alias("summary"),
        "digest",
        lit(1).alias("counter"),
    )
    for merge_key in (
        col("summary"),
        pmod(xxhash64("summary"), lit(MERGED_SUMMARIES)),
        col("summary") * 0,
    ):
        summaries = _merge_summaries(
            summaries.withColumn("summary", merge_key), num_counters
        )
    return summaries.select("digest")


def _merge_summaries(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Sum each summary's counters by digest, subtract the ``num_counters + 1``-th largest, and keep positive counts."""
    summary_window = (
        Window.partitionBy("summary")
        .orderBy(desc("counter"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(
        nth_value("counter", num_counters + 1).over(summary_window), lit(0)
    )
    return (
        summaries.groupBy("summary", "digest")
        .agg(F.sum("counter").alias("counter"))
        .withColumn("counter", col("counter") - decrement)
        .filter(col("counter") > 0)
    )


def _build_candidates_and_hot_groups(
    docs: DataFrame, num_counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and sort key, and the confirmed hot digest groups with a broadcast hint."""
    candidate_key = struct(
        _dedup_sort_key(), monotonically_increasing_id().alias("row_id")
    ).alias("claim")
    candidates, row_count = materialize_with_metric(
        docs.select(_text_digest(), candidate_key), "digests", count("*")
    )
    hot_candidates = candidates.join(
        broadcast(find_frequent_digests(candidates, num_counters)),
        "digest",
        "left_semi",
    )
    hot_groups = _aggregate_by_digest(hot_candidates).filter(
        col("group_size") > max(row_count // (num_counters + 1), 1)
    )
    return candidates, broadcast(materialize(hot_groups, "hot-digests"))


def _aggregate_by_digest(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("digest").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )


def _text_digest() -> Column:
    normalized_text = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    return unhex(sha2(normalized_text, 256)).alias("digest")


def _dedup_sort_key() -> Column:
    """Build a sort key that puts the row to keep first: longest text, then smallest ``doc_id``, nulls last."""
    doc_id = col("doc_id")
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    ).alias("rank")
