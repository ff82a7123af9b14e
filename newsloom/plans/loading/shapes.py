"""Load JSON documents with arbitrary records, using a caller-defined record shape or as generic posts."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    map_filter,
    struct,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.operators.cleaning import METRIC_TEXT_COLUMNS, enrich
from newsloom.operators.documents import (
    NOTE,
    missing_keys,
    parse_documents,
    explode_records_with_notes,
)
from newsloom.operators.validation import (
    check_documents,
    first_missing_required,
    is_valid,
    null_records,
    warn_about_nulls,
)
from newsloom.plans.loading.steps import stage_and_split_audits
from newsloom.schemas import RecordShape
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import (
    DEFAULT_SCHEMA,
    DEFAULT_TABLE,
    OPERATIONS_SCHEMA,
    SILVER_SCHEMA,
    Warehouse,
)
from newsloom.sources.files import read_raw_files, read_session_files

log = logging.getLogger(__name__)

SHAPES = {
    "full_text": RecordShape(
        required=("title", "body"), defaults={"title": "Untitled", "body": ""}
    ),
    "preview": RecordShape(
        required=("url",), defaults={"url": "", "author": "Staff", "lang": "und"}
    ),
    "raw": None,
}

# Record shape of a post as returned by the source API.
API_POST = RecordShape(fields=("userId", "title", "body"), critical=("userId", "title"))

_MEASURES = ("title_length", "body_length", "title_word_count", "body_word_count")
_LISTED_FIELDS = ("url", "title", "author", "body", "image_url", "lang")


def custom_shape_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None,
    schema: str = SILVER_SCHEMA,
    shapes: Mapping[str, RecordShape | None] = SHAPES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all session files once per record shape into a table named after it, and return the union of the tables.

    The default shapes are ``full_text``, ``preview`` and ``raw``, which enforces no schema.
    """
    warehouse = Warehouse(spark, output_dir)
    files = read_session_files(spark, data_dir, source)
    run_time = run_time or datetime.now()

    def load_shape_table(shape_name: str) -> DataFrame:
        target = warehouse.table(schema, shape_name)
        load_with_shape(files, shapes[shape_name], warehouse, target, run_time)
        table_df = target.read()
        fields = (
            key if key in table_df.columns else col("extra_fields")[key].alias(key)
            for key in _LISTED_FIELDS
        )
        return table_df.select(
            lit(shape_name).alias("shape"), "file_id", "pos", *fields, *_MEASURES
        )

    return reduce(DataFrame.unionByName, map(load_shape_table, shapes))


def posts_json_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    table: str = DEFAULT_TABLE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load a directory of JSON post documents into the same table as ``posts_load``, and return that table.

    Here ``data_dir`` holds the documents directly. A document is rejected if ``userId``, ``title`` or ``body`` is
    missing from all of its records.
    """
    warehouse = Warehouse(spark, output_dir)
    return load_posts(
        read_raw_files(spark, data_dir),
        warehouse,
        warehouse.table(schema, table),
        run_time,
    )


def load_with_shape(
    files: DataFrame,
    shape: RecordShape | None,
    warehouse: Warehouse,
    target: Table,
    run_time: datetime | None = None,
) -> int:
    """Append the records of the files that conform to ``shape``, and return the number of rows appended.

    The shape's fields, ``title`` and ``body`` become columns, and all other keys go into the map ``extra_fields``. A
    default only applies in files where at least one record has its key. Invalid files are logged to
    ``operations.rejected_documents``.
    """
    shape = shape or RecordShape()
    return _append_shaped_rows(
        _build_shaped_rows(files, shape, run_time), shape, warehouse, target
    )


def load_posts(
    files: DataFrame,
    warehouse: Warehouse,
    target: Table,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the posts in each ``payload`` that passes validation, and return the table."""
    id_columns = {"post_id": col("extra_fields")["id"], "user_id": col("userId")}
    posts = _build_shaped_rows(files, API_POST, run_time).select(
        *(column.try_cast("bigint").alias(name) for name, column in id_columns.items()),
        *METRIC_TEXT_COLUMNS,
        "processed_at",
        *_MEASURES,
        NOTE,
    )
    _append_shaped_rows(posts, API_POST, warehouse, target)
    return target.read()


def _build_shaped_rows(
    files: DataFrame, shape: RecordShape, run_time: datetime | None
) -> DataFrame:
    """Return the cleaned and enriched records of the valid files, plus an audit row for every file."""

    def field_with_default(key: str) -> Column:
        default = when(
            ~array_contains("absent", key), lit(shape.defaults.get(key)).cast("string")
        )
        return coalesce(col("record")[key], default).alias(key)

    documents = check_documents(parse_documents(files), shape)
    documents = with_computed(
        documents, absent=missing_keys("records", list(shape.defaults))
    )
    audit = struct(
        "file_id",
        "status",
        first_missing_required(shape).alias("first_missing_required"),
        "missing_columns",
        array(*map(null_records, shape.critical)).cast("array<bigint>").alias("nulls"),
    )
    columns = list(
        dict.fromkeys([*shape.expected, *shape.defaults, *METRIC_TEXT_COLUMNS])
    )
    extra_fields = map_filter("record", lambda key, _: ~key.isin(columns)).alias(
        "extra_fields"
    )
    records = explode_records_with_notes(
        documents, is_valid(), audit, "file_id", "absent"
    )
    return enrich(
        records.select(
            "file_id", "pos", *map(field_with_default, columns), extra_fields, NOTE
        ),
        run_time,
    )


def _append_shaped_rows(
    rows: DataFrame, shape: RecordShape, warehouse: Warehouse, target: Table
) -> int:
    records, audits = stage_and_split_audits(rows, target)
    rejected_table = warehouse.table(OPERATIONS_SCHEMA, "rejected_documents")
    reasons = (
        audits.filter(~is_valid())
        .drop("nulls")
        .withColumn("target", lit(".".join(target.names)))
    )
    if rejected_count := rejected_table.load(reasons).row_count:
        log.warning(
            "Rejected %d files; the reasons are in %s",
            rejected_count,
            rejected_table.path,
        )
    if shape.critical:
        null_counts = (
            F.sum(col("nulls")[index]) for index in range(len(shape.critical))
        )
        warn_about_nulls(
            dict(
                zip(shape.critical, audits.filter(is_valid()).agg(*null_counts).first())
            )
        )
    target.publish(records)
    return records.row_count
