"""Checkpoints of intermediate results between the stages of a flow run."""

import time
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from newsloom.functions.times import format_compact_timestamp, truncate_to_week
from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS, transform_articles
from newsloom.operators.documents import (
    ALL_KEYS,
    is_readable,
    list_size,
    missing_keys,
    unwrap_articles,
)
from newsloom.operators.validation import null_records
from newsloom.plans.runs.loads import build_run_extracts
from newsloom.schemas import ARTICLE
from newsloom.sinks.documents import (
    EXTRACTED,
    TRANSFORMED,
    read_documents,
    write_documents,
)
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import new_folder

_CHECKPOINT_SCHEMA = f"""
    run_id bigint, site_id bigint, requested_at timestamp_ntz, checkpoint_name string, records array<{ALL_KEYS}>,
    saved bigint, stage string, week date"""


def flow_run_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Checkpoint the runs that set ``save_intermediate``, then read each checkpoint back and return its metrics.

    Each run's extract is checkpointed first. If it passes validation, it is transformed from that checkpoint and
    checkpointed again. Checkpoints are JSON documents partitioned by invocation, stage and week, which avoids writing
    a small file per run. Use ``read_run_checkpoint`` to retrieve one.
    """
    base_path = f"{output_dir or new_folder(spark, 'checkpoints')}/run_checkpoints/saved={time.time_ns()}"

    def save_checkpoints(stage: str, runs: DataFrame) -> DataFrame:
        path = f"{base_path}/stage={stage}"
        name = concat(lit(f"{stage}_"), format_compact_timestamp("requested_at")).alias(
            "checkpoint_name"
        )
        documents = runs.select("run_id", "site_id", "requested_at", name, "records")
        write_documents(
            documents.withColumn("week", truncate_to_week("requested_at")),
            path,
            partition_by=["week"],
        )
        return read_documents(spark, path, _CHECKPOINT_SCHEMA)

    runs_to_checkpoint = read_table(spark, data_dir, "flow_runs").filter(
        "save_intermediate"
    )
    extracts = build_run_extracts(
        runs_to_checkpoint, read_table(spark, data_dir, "session_files")
    ).filter(is_readable())
    extracted = save_checkpoints(
        EXTRACTED, extracts.withColumn("records", coalesce("records", array()))
    )

    run_key = ["run_id", "site_id", "requested_at"]
    valid_extracts = extracted.filter(
        size(missing_keys("records", ARTICLE.fields)) == 0
    )
    transformed = transform_articles(
        unwrap_articles(valid_extracts, *run_key), read_sites(spark, data_dir), run_time
    )
    # collect_list is safe here: each run's rows came from a single document, so they fit in one.
    records = sort_array(
        collect_list(
            struct("pos", *ARTICLE.fields, "processed_at", *TITLE_METRIC_COLUMNS)
        )
    )
    save_checkpoints(
        TRANSFORMED, transformed.groupBy(run_key).agg(records.alias("records"))
    )

    title_length_sum = aggregate(
        "records",
        lit(0).cast("bigint"),
        lambda acc, record: acc + record["title_length"].cast("bigint"),
    )
    return read_documents(spark, base_path, _CHECKPOINT_SCHEMA).select(
        "run_id",
        "stage",
        "checkpoint_name",
        list_size("records").alias("row_count"),
        null_records("title").alias("null_titles"),
        when(col("stage") == TRANSFORMED, title_length_sum).alias("title_length_sum"),
    )


def read_run_checkpoint(
    spark: SparkSession, output_dir: str, run_id: int, checkpoint_name: str
) -> DataFrame:
    """Return the records from the latest version of a checkpoint written by ``flow_run_checkpoints``.

    Partition pruning limits the scan to the week derived from the checkpoint name.
    """
    stage, day_text, _ = checkpoint_name.rsplit("_", 2)
    day = date.fromisoformat(day_text)
    checkpoints = read_documents(
        spark, f"{output_dir}/run_checkpoints", _CHECKPOINT_SCHEMA
    )
    return (
        checkpoints.filter(
            (col("stage") == stage)
            & (col("week") == day - timedelta(days=day.weekday()))
        )
        .filter((col("run_id") == run_id) & (col("checkpoint_name") == checkpoint_name))
        .agg(max_by("records", "saved").alias("records"))
        .select(posexplode("records").alias("pos", "record"))
    )
