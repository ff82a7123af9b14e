"""Streaming ingestion into the silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS
from newsloom.plans.loading.steps import (
    build_audited_silver_rows,
    parse_and_validate_files,
    rejected_files_table,
    store_audited_rows,
)
from newsloom.schemas import ARTICLE
from newsloom.sinks.metrics import metrics_table
from newsloom.sinks.table import WriterProgress
from newsloom.sinks.warehouse import ARTICLES_TABLE, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_sites
from newsloom.streaming.runner import REPLAY_BATCHES, StreamJob


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load session files into the silver table as they arrive, exactly once across restarts, and return the table.

    Each micro-batch is an independent load that records its own rejected files and metrics.
    """

    def write_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        store_audited_rows(batch_df, warehouse, target, progress)
        for output_table in (
            target,
            rejected_files_table(warehouse),
            metrics_table(warehouse),
        ):
            output_table.compact()

    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(schema, table)
    sites_df = read_sites(spark, data_dir)
    StreamJob(
        warehouse,
        name=f"load_{schema}_{table}",
        table="session_files",
        columns=["file_id", "site_id", "landed_at", "payload"],
        order="landed_at",
        plan=lambda files_df: build_audited_silver_rows(
            parse_and_validate_files(files_df), sites_df, run_time
        ),
        store=write_batch,
    ).run(data_dir, inbox_dir, batches)
    return target.read().select(
        "file_id", "pos", *ARTICLE.fields, *TITLE_METRIC_COLUMNS, "session_id"
    )
