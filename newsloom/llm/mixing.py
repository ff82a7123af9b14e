"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of shuffled documents, repeated once per epoch. Each queue entry has the virtual finish time
``cumulative words of the source / source target``. Sorting all entries by that time interleaves the sources in
proportion to their targets at every point. The mix is that ordering, truncated at the word budget.

A null source is treated as a separate source and sorts last. Documents with no words, including null text, have size 0
and are never sampled; neither are zero-weight sources. Every row counts as a document, including duplicates and rows
with null ids. A document of any length is sampled whole if its midpoint falls within the budget. Ties are broken by
source, so the order depends only on the rows and the seed and is reproducible. Other columns may have any name and are
either passed through or ignored. Empty input returns an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.llm.corpus import (
    deduplicate_by_key,
    text_or_empty,
    row_as_struct,
    word_count,
)
from newsloom.operators.running import (
    RANGE_ID,
    repartition_by_range_id,
    assign_range_ids,
)
from newsloom.storage import materialize, materialize_with_metric


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping by source name, which excludes unlisted sources, or a sequence assigned cyclically
    to all sources in code point order. The budget is ``budget_share`` of the total word count. A document is sampled at
    most ``max_epochs`` times; any resulting shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A recipe needs weights and a budget that are not negative, and at least one epoch"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return a source's weight, given its name and zero-based index among all sources."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return lit([float(weight) for weight in self.weights])[
            (source_index % len(self.weights)).cast("int")
        ]

    def shuffle_key(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", "source", text_or_empty()).alias(
            "shuffle_key"
        )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``positions`` per document.

    ``taken`` is the number of words the document contributes to the mix; ``positions`` holds each draw's word offset.
    """
    return _plan_draws(docs, config, col("doc_id"))


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), position_column: str | None = None
) -> DataFrame:
    """Return each row of ``docs``, with all columns, once for every time it is sampled.

    Sort by the optional ``position_column`` to get the interleaved order. It replaces any column of the same name.
    """
    other_columns = struct("*").dropFields("text").cast("string")
    row_key = xxhash64(config.shuffle_key(), other_columns).alias("row_key")
    sampled = _plan_draws(docs, config, row_key).filter(col("taken") > 0)
    mix = deduplicate_by_key(docs.select(row_as_struct(), row_key), "row_key").join(
        sampled, "row_key"
    )
    mix = mix.select("row", explode("positions").alias("position"))
    if position_column:
        mix = mix.withColumn(
            "row", col("row").withField(f"`{position_column}`", col("position"))
        )
    return mix.select("row.*")


def _plan_draws(docs: DataFrame, config: MixConfig, id_column: Column) -> DataFrame:
    """Build the sampling plan described in ``plan_mix``, with ``id_column`` as the first column."""
    doc_sizes = docs.select(
        id_column,
        monotonically_increasing_id().alias("row_id"),
        col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"),
        config.shuffle_key(),
    )
    doc_sizes, total_words = materialize_with_metric(doc_sizes, "sizes", F.sum("size"))
    budget = (total_words or 0) * config.budget_share
    sources = _compute_source_targets(doc_sizes, config, budget).withColumnRenamed(
        "source", "name"
    )

    queued = _add_prefix_sums(
        doc_sizes,
        [asc_nulls_last("source"), "shuffle_key", "row_id"],
        queue_start=col("size"),
    )
    cumulative_words = (
        col("epoch") * col("source_size")
        + col("queue_start")
        - col("source_start")
        + col("size")
    )
    doc_columns = [
        doc_sizes.columns[0],
        "row_id",
        "shuffle_key",
        "size",
        "source_size",
        "target",
        "source",
    ]
    schedule = (
        queued.join(sources, col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .select(*doc_columns, try_divide(cumulative_words, "target").alias("finish"))
    )
    order_by = [asc_nulls_last("finish"), "source", "shuffle_key", "row_id"]
    schedule = _add_prefix_sums(
        materialize(schedule, "turns"), order_by, position=col("size")
    )

    is_sampled = (
        (col("size") > 0)
        & (col("target") > 0)
        & (col("position") + col("size") / 2 <= budget)
    )
    return (
        schedule.groupBy(*doc_columns)
        .agg(
            sort_array(collect_list(when(is_sampled, col("position")))).alias(
                "positions"
            )
        )
        .withColumn("taken", col("size") * size("positions"))
        .select(
            doc_columns[0],
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "positions",
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, budget: float
) -> DataFrame:
    """Compute each source's ``source_size``, word offset (``source_start``) and ``target`` by water-filling.

    Sources are exhausted in order of supply per unit weight. For each source, assume all earlier ones are exhausted and
    divide the remaining budget by the remaining weight. The highest of these levels sets the targets, capped at supply.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = _add_prefix_sums(
        sources,
        [asc_nulls_last("source")],
        place=lit(1),
        source_start=col("source_size"),
    )
    sources = sources.withColumns(
        {
            "weight": config.weight(col("source"), col("place")),
            "supply": col("source_size") * config.max_epochs,
        }
    )
    sources, total_weight = materialize_with_metric(sources, "sources", F.sum("weight"))
    levels = _add_prefix_sums(
        sources.filter(col("weight") > 0),
        [col("supply") / col("weight"), "place"],
        dry_supply=col("supply"),
        dry_weight=col("weight"),
    )
    level = try_divide(
        lit(budget) - col("dry_supply"), lit(total_weight or 0.0) - col("dry_weight")
    )
    max_level = levels.agg(F.max(level)).first()[0] or 0.0
    target = least(col("supply").cast("double"), col("weight") * max_level)
    return sources.select(
        "source", "source_size", "source_start", target.alias("target")
    )


def _add_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add one column per keyword argument, holding its exclusive prefix sum over the total order ``order_by``.

    Rows are range-partitioned, so a large source is spread across many tasks. Only the subtotals, one row per range,
    are processed in a single task and broadcast.
    """
    ranged_df = assign_range_ids(df, *order_by)
    preceding_ranges = Window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(value: Column | str, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(value).over(window))

    range_offsets = (
        ranged_df.groupBy(RANGE_ID)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            RANGE_ID,
            struct(
                *(sum_over(name, preceding_ranges).alias(name) for name in values)
            ).alias("start"),
        )
    )
    prefix_sums = {
        name: col("start")[name] + sum_over(value, preceding_rows)
        for name, value in values.items()
    }
    return (
        repartition_by_range_id(ranged_df.join(broadcast(range_offsets), RANGE_ID))
        .withColumns(prefix_sums)
        .drop(RANGE_ID, "start")
    )
