"""Two strategies for handling schema drift: reject files with undeclared keys, or preserve all keys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    explode,
    lit,
    map_filter,
    size,
    struct,
    to_json,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.operators.cleaning import transform_articles
from newsloom.operators.documents import (
    article_fields,
    explode_records,
    list_size,
    parse_documents,
    record_keys,
    unwrap_with_notes,
)
from newsloom.operators.validation import is_cleanable
from newsloom.plans.loading.steps import (
    parse_and_validate_files,
    stage_and_split_audits,
    with_rows_written,
)
from newsloom.schemas import ARTICLE
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_sites, read_table


def append_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = "aligned_articles",
) -> DataFrame:
    """Append raw records to a table that has only the article fields, and return a per-file report.

    Keys are matched to columns by name and missing keys become null. A file with an unknown key is rejected entirely,
    and an error listing the unknown keys is written to ``operations.alignment_log``.
    """
    documents = parse_documents(read_table(spark, data_dir, "session_files")).filter(
        list_size("records") > 0
    )
    columns = lit(sorted(ARTICLE.fields))
    schema_diff = with_computed(documents, keys=record_keys("records")).withColumns(
        {
            "extra_keys": array_except("keys", columns),
            "missing_keys": array_except(columns, "keys"),
        }
    )
    is_compatible = size("extra_keys") == 0
    audit = struct(
        "file_id",
        when(is_compatible, "appended").otherwise("refused").alias("outcome"),
        "extra_keys",
        "missing_keys",
        when(
            ~is_compatible,
            concat(lit("The table has no columns "), to_json("extra_keys")),
        ).alias("error"),
    )

    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(schema, table)
    articles, audits = stage_and_split_audits(
        unwrap_with_notes(schema_diff, is_compatible, audit, "file_id"), target
    )
    target.publish(articles.without("file_id", "pos"))
    report = with_rows_written(audits, articles, "file_id", "rows_inserted")
    return (
        warehouse.table(OPERATIONS_SCHEMA, "alignment_log")
        .load(report)
        .read()
        .drop("error")
    )


def extra_fields_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = "extended_articles",
    run_time: datetime | None = None,
) -> DataFrame:
    """Load files with all their keys, and return the non-null values of the undeclared keys.

    Undeclared keys are stored in the map column ``extra_fields``, where a missing key reads as null. Unlike one column
    per key, a map needs no schema inference pass and distinguishes keys that differ only in case. A ``body`` gets the
    same length and word count metrics as the title.
    """
    documents = parse_and_validate_files(
        read_table(spark, data_dir, "session_files")
    ).filter(is_cleanable())
    articles = explode_records(documents, "file_id", "site_id").select(
        "file_id",
        "site_id",
        "pos",
        *article_fields("record"),
        map_filter("record", lambda key, _: ~key.isin(*ARTICLE.fields)).alias(
            "extra_fields"
        ),
        col("record.body"),
    )
    target = Warehouse(spark, output_dir).table(schema, table)
    target.load(
        transform_articles(articles, read_sites(spark, data_dir), run_time).drop("body")
    )

    is_body = col("field") == "body"
    body_metrics = [
        when(is_body, col(name)).alias(name)
        for name in ("body_length", "body_word_count")
    ]
    extra_values = target.read().select(
        "*", explode("extra_fields").alias("field", "value")
    )
    return extra_values.filter(col("value").isNotNull()).select(
        "file_id", "pos", "field", "value", *body_metrics
    )
