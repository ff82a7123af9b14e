"""Write strategies for the article feed: load modes, numbered batches, and preferred or fallback warehouses."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from newsloom.functions.times import time_literal
from newsloom.operators.running import with_preceding_sum
from newsloom.session import smaller_input_splits
from newsloom.sinks.table import LOAD_MODES, TableExistsError
from newsloom.sinks.warehouse import SILVER_SCHEMA, Warehouse, choose_warehouse
from newsloom.sources.tables import read_table
from newsloom.storage import new_folder

log = logging.getLogger(__name__)

RECORDS_TABLE = "article_records"
CUTOVER = datetime(2025, 4, 1)
BATCH_SIZE = 500


def _split_at_cutover(
    records: DataFrame, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutover = col("received_at") < time_literal(cutover)
    return records.filter(is_before_cutover), records.filter(~is_before_cutover)


def _received_range_aggregates() -> list[Column]:
    return [
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ]


def load_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Report the effect of each load mode on an existing table.

    One table per mode is seeded with the records received before ``cutover``. The remaining records are then loaded:
    ``append`` adds them, ``replace`` overwrites the table, and ``fail`` rejects the load without writing anything.
    """
    warehouse = Warehouse(spark, output_dir)
    pre_cutover, post_cutover = _split_at_cutover(
        read_table(spark, data_dir, "article_records"), cutover
    )

    def load_with_mode(mode: str) -> DataFrame:
        table = warehouse.table(schema, f"{RECORDS_TABLE}_{mode}")
        table.load(pre_cutover, "replace")
        try:
            outcome, rows_inserted = "loaded", table.load(post_cutover, mode).row_count
        except TableExistsError as exc:
            log.info("Load refused: %s", exc)
            outcome, rows_inserted = "refused", 0
        return table.read().agg(
            lit(mode).alias("mode"),
            lit(outcome).alias("outcome"),
            lit(rows_inserted).cast("bigint").alias("rows_inserted"),
            count("*").alias("table_total"),
            *_received_range_aggregates(),
        )

    with smaller_input_splits(spark, 2):
        return reduce(DataFrame.unionByName, map(load_with_mode, LOAD_MODES))


def hybrid_target_load(
    spark: SparkSession,
    data_dir: str,
    *,
    preferred_dir: str | None = None,
    fallback_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = RECORDS_TABLE,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Load the feed across a cutover from the preferred to the fallback warehouse; return per-site counts for both.

    Records received before ``cutover`` are loaded with both warehouses configured, and the remaining records with only
    the fallback configured.
    """
    preferred_dir = preferred_dir or new_folder(spark, "preferred")
    fallback_dir = fallback_dir or new_folder(spark, "fallback")
    pre_cutover, post_cutover = _split_at_cutover(
        read_table(spark, data_dir, "article_records"), cutover
    )

    def append_and_summarise(
        records: DataFrame, preferred_path: str | None
    ) -> DataFrame:
        role, warehouse = choose_warehouse(spark, preferred_path, fallback_dir)
        target = warehouse.table(schema, table)
        target.load(records)
        log.info(
            "Loaded the %s warehouse, whose table now has %d rows", role, target.total()
        )
        per_site = target.read().groupBy(lit(role).alias("target"), "site_id")
        return per_site.agg(
            count("*").alias("row_count"), *_received_range_aggregates()
        )

    with smaller_input_splits(spark, 2):
        return append_and_summarise(pre_cutover, preferred_dir).unionByName(
            append_and_summarise(post_cutover, None)
        )


def batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = RECORDS_TABLE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Append the feed, and summarise it in batches of ``batch_size`` rows ordered by ``record_id``.

    All batches are written in parallel and published atomically, so a failure leaves no partial load. Each batch is
    reported with its id range and the running total, computed from the stored rows.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    load = (
        Warehouse(spark, output_dir)
        .table(schema, table)
        .load(read_table(spark, data_dir, "article_records"))
    )
    return summarise_batches(load.read(), batch_size)


def summarise_batches(records: DataFrame, batch_size: int) -> DataFrame:
    """Number the rows by ``record_id`` without a single-partition sort, and summarise every ``batch_size`` rows."""
    id_counts = records.groupBy("record_id").agg(count("*").alias("copies"))
    id_offsets = with_preceding_sum(
        id_counts, "start", col("copies"), order=["record_id"]
    )

    def get_batch_no(offset: Column) -> Column:
        return call_function("div", offset, lit(batch_size)) + 1

    end = col("start") + col("copies")
    running_total = least(F.max(end), col("batch_no") * batch_size)
    return (
        id_offsets.withColumn(
            "batch_no",
            explode(sequence(get_batch_no(col("start")), get_batch_no(end - 1))),
        )
        .groupBy("batch_no")
        .agg(
            (running_total - (col("batch_no") - 1) * batch_size).alias("row_count"),
            running_total.alias("total_inserted"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
    )
