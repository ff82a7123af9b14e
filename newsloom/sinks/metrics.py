"""Load metrics, stored as one row per run and metric."""

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from newsloom.sinks.table import WriterProgress, Table
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, Warehouse

log = logging.getLogger(__name__)

# Dashboards rely on this prefix to identify load metrics.
LOAD_PREFIX = "api_to_db"


class LoadCounts(NamedTuple):
    """Record counts for each stage of a load."""

    records_fetched: int
    records_transformed: int
    records_inserted: int


def metrics_table(warehouse: Warehouse) -> Table:
    return warehouse.table(OPERATIONS_SCHEMA, "run_metrics")


def build_metric_rows(counts: DataFrame, prefix: str = LOAD_PREFIX) -> DataFrame:
    """Unpivot the ``LoadCounts`` columns into metric rows per ``run_id``. A run succeeds if it inserted any records."""
    return (
        counts.withColumn("success", (col("records_inserted") > 0).cast("bigint"))
        .unpivot("run_id", [*LoadCounts._fields, "success"], "metric", "value")
        .withColumn("metric", concat_ws(".", lit(prefix or None), "metric"))
    )


def emit_metrics(
    warehouse: Warehouse, counts: LoadCounts, progress: WriterProgress | None = None
) -> None:
    """Log a run's metrics and append them to the metrics table. The run ID is the epoch time in microseconds."""
    run_id = time.time_ns() // 1000
    log.info("Run %d: %s", run_id, counts)
    values = {"run_id": run_id, **counts._asdict()}
    columns = [lit(value).cast("bigint").alias(name) for name, value in values.items()]
    run_counts = warehouse.spark.range(1, numPartitions=1).select(*columns)
    metrics_table(warehouse).load(build_metric_rows(run_counts), progress=progress)
