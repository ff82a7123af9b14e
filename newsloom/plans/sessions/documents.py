"""Read landed session documents as full documents, headers or article counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, json_object_keys, when

from newsloom.operators.documents import (
    ENVELOPE,
    NO_KEYS,
    is_readable,
    list_size,
    parse_documents,
)
from newsloom.schemas import ARTICLE_TYPE, SESSION_HEADER
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, Warehouse
from newsloom.sources.files import read_session_files

log = logging.getLogger(__name__)


def serve_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None
) -> DataFrame:
    """Return one typed row per readable session document, with its articles unmodified.

    Unreadable files are skipped and recorded in ``operations.unreadable_files``. Pass ``source`` to read standalone
    JSON files instead of the landed table.
    """
    files = read_session_files(spark, data_dir, source)
    unreadable_files = (
        parse_documents(files, NO_KEYS)
        .filter(~is_readable())
        .select("file_id", "site_id", "file_path")
    )
    report_table = Warehouse(spark, output_dir).table(
        OPERATIONS_SCHEMA, "unreadable_files"
    )
    unreadable_count = report_table.load(unreadable_files, "replace").row_count
    if unreadable_count:
        log.warning(
            "Could not read %d files; they are listed in %s",
            unreadable_count,
            report_table.path,
        )

    documents = parse_documents(files, ARTICLE_TYPE).filter(is_readable())
    return documents.select(
        "file_id", *SESSION_HEADER, col("records").alias("articles")
    )


def _read_envelopes(
    spark: SparkSession, data_dir: str, source: str | None
) -> DataFrame:
    return parse_documents(read_session_files(spark, data_dir, source), NO_KEYS).filter(
        col("shape") == ENVELOPE
    )


def session_headers(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return the declared header of each complete envelope without decoding its articles."""
    return _read_envelopes(spark, data_dir, source).select(
        "file_id", "site_id", *SESSION_HEADER
    )


def session_declared_counts(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Compare each envelope's declared article count with its actual record count.

    A missing ``articles_count`` key defaults to 0. An explicit null stays null and never matches.
    """
    is_count_missing = ~array_contains(json_object_keys("payload"), "articles_count")
    counts = _read_envelopes(spark, data_dir, source).select(
        "file_id",
        coalesce("articles_count", when(is_count_missing, 0)).alias("declared_count"),
        list_size("records").alias("actual_count"),
    )
    return counts.withColumn(
        "counts_match", col("declared_count").eqNullSafe(col("actual_count"))
    )
