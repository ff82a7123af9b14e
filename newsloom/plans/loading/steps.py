"""Steps shared by all session document loads: validate, transform, stage, report and publish.

Data rows and one *audit row* per document are built in a single pass, as one DataFrame that is split during staging.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from newsloom.functions.times import time_literal
from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS, transform_articles
from newsloom.operators.documents import (
    NOTE,
    list_size,
    parse_documents,
    limit_records,
    unwrap_articles,
    unwrap_with_notes,
)
from newsloom.operators.validation import (
    check_documents,
    is_cleanable,
    is_valid,
    null_records,
    warn_about_nulls,
)
from newsloom.schemas import ARTICLE, SESSION_HEADER
from newsloom.sinks.metrics import LoadCounts, emit_metrics
from newsloom.sinks.staging import Load
from newsloom.sinks.table import WriterProgress, Table
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, Warehouse
from newsloom.tally import MetricsObserver

log = logging.getLogger(__name__)

SILVER_COLUMNS = (
    "file_id",
    "site_id",
    "pos",
    *ARTICLE.fields,
    "processed_at",
    *TITLE_METRIC_COLUMNS,
    *SESSION_HEADER,
)


class LoadStopped(RuntimeError):
    """Raised when a load is deliberately interrupted for a recovery drill."""


def parse_and_validate_files(files: DataFrame, limit: int | None = None) -> DataFrame:
    """Parse the files, keep the first ``limit`` records of each, and add their validation ``status``."""
    return check_documents(limit_records(parse_documents(files), limit))


def build_silver_rows(
    documents: DataFrame,
    sites: DataFrame,
    run_time: datetime | None,
    *passthrough_cols: str,
) -> DataFrame:
    """Explode parsed documents into cleaned and enriched silver rows that include the session header."""
    articles = unwrap_articles(
        documents, "file_id", "site_id", *SESSION_HEADER, *passthrough_cols
    )
    return transform_articles(articles, sites, run_time).select(
        *SILVER_COLUMNS, *passthrough_cols
    )


def file_audit_struct(*passthrough_cols: str) -> Column:
    """Build a validated document's audit struct: status, per-stage record counts and critical-field null counts."""
    return struct(
        *passthrough_cols,
        "file_id",
        "site_id",
        "status",
        "missing_columns",
        list_size("records").alias("records_fetched"),
        when(is_cleanable(), list_size("records"))
        .otherwise(0)
        .alias("records_transformed"),
        when(
            is_valid(),
            struct(*(null_records(name).alias(name) for name in ARTICLE.critical)),
        ).alias("nulls"),
    )


def build_audited_silver_rows(
    documents: DataFrame,
    sites: DataFrame,
    run_time: datetime | None,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the silver rows of documents that passed validation, plus a ``file_audit_struct`` row for every document."""
    header_cols = ["file_id", "site_id", *SESSION_HEADER, *passthrough_cols]
    articles = unwrap_with_notes(
        documents, is_valid(), file_audit_struct(*passthrough_cols), *header_cols
    )
    return transform_articles(articles, sites, run_time).select(
        *SILVER_COLUMNS, *passthrough_cols, NOTE
    )


def stage_and_split_audits(rows: DataFrame, target: Table) -> tuple[Load, DataFrame]:
    """Stage the rows for ``target``, and return the staged articles and the flattened audit rows separately."""
    articles, audits = target.stage_parts(
        rows, [col(NOTE).isNull(), col(NOTE).isNotNull()]
    )
    return articles.without(NOTE), audits.read().select(f"{NOTE}.*")


def with_rows_written(
    audits: DataFrame, articles: Load, join_key: str, count_col: str
) -> DataFrame:
    """Add the row count per ``join_key`` to each audit row, computed from the written files."""
    counts = articles.read().groupBy(join_key).agg(count("*").alias(count_col))
    return audits.join(counts, join_key, "left").fillna({count_col: 0})


def store_audited_rows(
    rows: DataFrame,
    warehouse: Warehouse,
    target: Table,
    progress: WriterProgress | None = None,
) -> Load:
    """Append the articles from ``build_audited_silver_rows`` to a table, and record rejected files and metrics.

    With ``progress``, the call is idempotent across all three tables.
    """
    articles, audits = stage_and_split_audits(rows, target)
    counts = report_files(audits, articles, warehouse, progress)
    target.publish(articles, progress=progress)
    emit_metrics(warehouse, counts, progress)
    return articles


def rejected_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table(OPERATIONS_SCHEMA, "rejected_files")


def report_files(
    audits: DataFrame,
    articles: Load,
    warehouse: Warehouse,
    progress: WriterProgress | None = None,
) -> LoadCounts:
    """Record the rejected files, warn about nulls in critical fields, and return the load's counts."""
    count_cols = [
        "records_fetched",
        "records_transformed",
        *(f"nulls.{name}" for name in ARTICLE.critical),
    ]
    observer = MetricsObserver(
        audits, *(zeroifnull(F.sum(name)) for name in count_cols)
    )

    rejected_table = rejected_files_table(warehouse)
    reasons = observer.rows.filter(~is_valid()).select(
        "file_id", "site_id", "status", "missing_columns"
    )
    rejected = rejected_table.load(
        reasons.withColumn("rejected_at", time_literal(datetime.now())),
        progress=progress,
    )
    if rejected.row_count:
        log.warning(
            "Rejected %d files; the reasons are in %s",
            rejected.row_count,
            rejected_table.path,
        )
    fetched_count, transformed_count, *null_counts = observer.values()
    warn_about_nulls(dict(zip(ARTICLE.critical, null_counts)))
    return LoadCounts(fetched_count, transformed_count, articles.row_count)
