"""Data quality reports that run on landed session files without loading them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    flatten,
    inline,
    lit,
    map_entries,
    transform,
    when,
)

from newsloom.functions.times import truncate_to_week
from newsloom.operators.documents import is_readable, list_size, parse_documents
from newsloom.operators.validation import (
    check_documents,
    first_missing_required,
    null_records,
)
from newsloom.sources.files import read_session_files
from newsloom.sources.tables import read_table


def file_validation_report(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Run the load's validation on every session file and report any rejection reason.

    If ``source`` is set, read standalone JSON files from it instead of the landing table.
    """
    has_records = list_size("records") > 0
    return check_documents(
        parse_documents(read_session_files(spark, data_dir, source))
    ).select(
        "file_id",
        "status",
        when(has_records, first_missing_required()).alias("first_missing_required"),
        when(has_records, col("missing_columns")).alias("missing_columns"),
        when(is_readable(), list_size("records")).alias("record_count"),
        when(is_readable(), null_records("url")).alias("null_urls"),
        when(is_readable(), null_records("title")).alias("null_titles"),
    )


def field_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records containing each field, per site and week, to detect schema drift.

    ``is_new`` is set in the first week a field appears, unless that is the site's first week with any fields.
    """
    documents = parse_documents(read_table(spark, data_dir, "session_files")).filter(
        list_size("records") > 0
    )
    # Add one null sentinel entry per file so the weekly totals are computed in the same pass.
    entries = concat(flatten(transform("records", map_entries)), array(lit(None)))
    is_total = col("field").isNull()
    field_counts = (
        documents.withColumns(
            {"week": truncate_to_week("landed_at"), "size": list_size("records")}
        )
        .select(
            "site_id",
            "week",
            "file_id",
            "size",
            inline(entries).alias("field", "value"),
        )
        .groupBy("site_id", "week", "field")
        .agg(
            count_distinct("file_id").alias("files_with_field"),
            F.sum(when(is_total, col("size")).otherwise(1)).alias("records_with_field"),
            count("value").alias("records_with_value"),
        )
    )
    site_week_window = Window.partitionBy("site_id", "week")
    first_week_of_field = F.min("week").over(Window.partitionBy("site_id", "field"))
    first_week_of_site = F.min(when(~is_total, col("week"))).over(
        Window.partitionBy("site_id")
    )
    return (
        field_counts.withColumn("has_history", col("week") > first_week_of_site)
        .select(
            "site_id",
            "week",
            "field",
            F.max(when(is_total, col("files_with_field")))
            .over(site_week_window)
            .alias("files"),
            "files_with_field",
            F.max(when(is_total, col("records_with_field")))
            .over(site_week_window)
            .alias("records"),
            "records_with_field",
            "records_with_value",
            (col("has_history") & (col("week") == first_week_of_field)).alias("is_new"),
        )
        .filter(~is_total)
    )
