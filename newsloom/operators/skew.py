"""Data skew handling for hot keys: keys with too many rows for one task.

Splitting a group across tasks costs extra shuffles. These operators first count the rows per key, shuffling only a
hash and a count, so that only hot keys incur that cost. Results never depend on which keys are hot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsloom.session import shuffle_partitions
from newsloom.storage import materialize, materialize_with_metric

Transform = Callable[[DataFrame], DataFrame]

# Spark config key and default for the row count above which a key is hot.
HOT_KEY_THRESHOLD_SETTING = "spark.newsloom.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 20_000

# Maximum number of hot keys (a hash and a task count each) to broadcast. Above this, a shuffle join is used.
BROADCAST_KEYS = 1_000_000

# Enough salt values to balance the load across all partitions; more bring no benefit.
SALTS_PER_PARTITION = 4


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Transform,
    hot: Transform,
    row_size: Column | float = 1,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``hot`` to the rest. Rows are weighted by ``row_size``."""
    hot_keys = _find_hot_keys(df, keys, row_size)
    if hot_keys is None:
        return ordinary(df)
    sized_df = _with_task_counts(df, keys, hot_keys)
    is_hot = col("_tasks") > 1
    return ordinary(sized_df.filter(~is_hot).drop("_tasks")).unionByName(
        hot(sized_df.filter(is_hot).drop("_tasks"))
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate on its grouping keys. Spark only splits hot keys if the aggregate is materialized first."""
    return df.join(materialize(agg_df, "summary"), keys, how)


def salted_left_join(
    df: DataFrame,
    key: str,
    *,
    spread_by: str,
    row_size: float = 1,
    strategy: str = "merge",
) -> Transform:
    """Return a transform that left-joins a lookup to ``df``, salting each hot key across as many tasks as it needs.

    Adaptive query execution handles skew for a plain join of large partitions, but not when small rows expand to
    ``row_size`` rows after the join, or when the lookup comes directly from an aggregate on the same key. The lookup
    is assumed to grow with the data, so the shuffle join named by ``strategy`` is always used.
    """
    hot_keys = _find_hot_keys(df, [key], row_size)

    def join_lookup(lookup: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.join(lookup.hint(strategy), key, "left")
        num_salts = least(
            "_tasks", lit(SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession))
        )
        salted = _with_task_counts(df, [key], hot_keys).withColumn(
            "_salt", pmod(xxhash64(spread_by), num_salts)
        )
        replicated = _with_task_counts(lookup, [key], hot_keys).withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint(strategy), [key, "_salt"], "left").drop(
            "_tasks", "_salt"
        )

    return join_lookup


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_size: Column | float
) -> DataFrame | None:
    """Return the hash of each hot key and the number of ``_tasks`` it needs, or None if no key is hot."""
    threshold = int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )
    sizes = df.groupBy(xxhash64(*keys).alias("_key")).agg(
        ceil(F.sum(lit(row_size)) / threshold).alias("_tasks")
    )
    hot_keys, num_hot_keys = materialize_with_metric(
        sizes.filter(col("_tasks") > 1), "hot-keys", count("*")
    )
    if not num_hot_keys:
        return None
    return broadcast(hot_keys) if num_hot_keys <= BROADCAST_KEYS else hot_keys


def _with_task_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = df.withColumn("_key", xxhash64(*keys)).join(hot_keys, "_key", "left")
    return joined.select(*df.columns, coalesce("_tasks", lit(1)).alias("_tasks"))
