"""Scheduled incremental load that tracks processed files in a load log and skips duplicate documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from newsloom.functions.text import fingerprint
from newsloom.functions.times import time_literal
from newsloom.operators.documents import parse_documents
from newsloom.operators.running import with_group_min
from newsloom.operators.validation import is_valid
from newsloom.plans.loading.steps import parse_and_validate_files, build_silver_rows
from newsloom.schemas import ARTICLE_TYPE
from newsloom.session import smaller_input_splits
from newsloom.sinks.table import WriterProgress, Table
from newsloom.sinks.warehouse import (
    ARTICLES_TABLE,
    OPERATIONS_SCHEMA,
    SILVER_SCHEMA,
    Warehouse,
)
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import materialize

CUTOFFS = (datetime(2025, 3, 24), datetime(2025, 4, 14), datetime.max)

_LOAD_NUMBER = "load_no"


def warehouse_load_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    cutoffs: Sequence[datetime] = CUTOFFS,
    run_time: datetime | None = None,
) -> DataFrame:
    """For each of the ``cutoffs``, load the new files that landed before it; return the load log.

    A file with the same site and payload as an earlier file is logged as a duplicate and skipped. A scheduler passes
    one cutoff per run; the default backfills an archive in three loads.
    """
    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(schema, table)
    load_log = warehouse.table(OPERATIONS_SCHEMA, f"{schema}_{table}_load_log")
    files = read_table(spark, data_dir, "session_files")
    sites = read_sites(spark, data_dir)
    with smaller_input_splits(spark, len(cutoffs)):
        for cutoff in cutoffs:
            load_new_files(
                files.filter(col("landed_at") < time_literal(cutoff)),
                sites,
                target,
                load_log,
                run_time,
            )

    report = load_log.read().join(
        target.read().groupBy("file_id").count(), "file_id", "left"
    )
    return report.select(
        "file_id",
        "load_no",
        "outcome",
        zeroifnull("count").alias("rows_in_table"),
        "duplicate_of",
    )


def load_new_files(
    files: DataFrame,
    sites: DataFrame,
    table: Table,
    load_log: Table,
    run_time: datetime | None = None,
) -> None:
    """Classify every file that is not yet in the load log, and append those that are valid and not duplicates.

    Outcomes are logged before the rows are appended. If a run fails between the two writes, the next run completes it.
    """

    def append_accepted_files(
        candidates: DataFrame, log_entries: DataFrame, load_no: int
    ) -> None:
        accepted = candidates.join(
            log_entries.filter(col("outcome") == "loaded"), "file_id", "left_semi"
        )
        rows = build_silver_rows(
            parse_documents(accepted, ARTICLE_TYPE), sites, run_time
        )
        table.load(rows, progress=WriterProgress(_LOAD_NUMBER, load_no))

    last_load_no = load_log.position(_LOAD_NUMBER) or 0
    if (table.position(_LOAD_NUMBER) or 0) < last_load_no:
        append_accepted_files(
            files, load_log.read().filter(col("load_no") == last_load_no), last_load_no
        )

    history = load_log.read() if last_load_no else None
    recent_files = (
        files.filter(_incremental_file_filter(files, history))
        if last_load_no
        else files
    )
    log_entries = load_log.load(
        _build_load_log_rows(recent_files, history, last_load_no + 1),
        progress=WriterProgress(_LOAD_NUMBER, last_load_no + 1),
    )
    append_accepted_files(recent_files, log_entries.read(), last_load_no + 1)


def _incremental_file_filter(files: DataFrame, history: DataFrame) -> Column:
    """Return a predicate that keeps all new files, even backdated ones, and lets the scan skip older payloads."""
    (min_landed_at,) = (
        files.join(history, "file_id", "left_anti").agg(F.min("landed_at")).first()
    )
    return col("landed_at") >= time_literal(min_landed_at or datetime.max)


def _build_load_log_rows(
    files: DataFrame, history: DataFrame | None, load_no: int
) -> DataFrame:
    """Build the load log rows for new files. Payloads are compared by digest to avoid rereading earlier files."""
    candidates = parse_and_validate_files(files).select(
        "file_id",
        "site_id",
        "landed_at",
        lit(load_no).cast("bigint").alias("load_no"),
        "status",
        fingerprint("payload").alias("digest"),
    )
    candidates = materialize(candidates, "arrivals")
    if history is not None:
        loaded_files = history.filter(col("outcome") == "loaded").select(
            candidates.columns
        )
        candidates = candidates.join(history, "file_id", "left_anti").unionByName(
            loaded_files
        )

    sort_key = struct("load_no", "landed_at", "file_id")
    files_with_original = with_group_min(
        candidates, "original", sort_key, keys=["site_id", "digest"]
    )
    is_duplicate = is_valid() & (col("original.file_id") != col("file_id"))
    return files_with_original.filter(col("load_no") == load_no).select(
        *candidates.columns,
        when(is_duplicate, "duplicate")
        .when(is_valid(), "loaded")
        .otherwise("rejected")
        .alias("outcome"),
        when(is_duplicate, col("original.file_id")).alias("duplicate_of"),
    )
