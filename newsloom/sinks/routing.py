"""Append to multiple warehouse tables atomically, routing each row by its target columns.

Rows are written in one pass, partitioned by target, and committed as a single version of ``Warehouse.routed``.
Each table discovers its partitions when opened. There are no per-target operations, so any number of targets works.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    map_values,
    max_by,
    sha2,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from newsloom.sinks.staging import Load, stage_partitioned
from newsloom.sinks.table import UnknownColumnsError, typed_columns
from newsloom.sinks.warehouse import LOAD_NUMBER, ROUTED, TARGET_COLUMNS, Warehouse
from newsloom.storage import SharedPath, as_glob, read_folders

_VERSION_FILE_SCHEMA = """
    names array<string>, number bigint, schema string, rows_by_folder map<string, bigint>,
    positions map<string, bigint>"""


def stage_routed(warehouse: Warehouse, df: DataFrame) -> Load:
    """Stage rows for the tables named in their ``TARGET_COLUMNS``, ready to be committed to ``warehouse.routed``.

    The entire load is rejected if any existing target table is missing one of the data columns.
    """
    numbered = df.withColumn(LOAD_NUMBER, lit(len(warehouse.routed.folders()) + 1))
    partition_key = concat(lit("t"), *(sha2(name, 256) for name in TARGET_COLUMNS))
    load = stage_partitioned(numbered, warehouse.routed.path, partition_key)

    targets = _latest_versions(warehouse).join(
        load.read().select(TARGET_COLUMNS).distinct(), TARGET_COLUMNS
    )
    for schema_json, sample_table in (
        targets.groupBy("schema").agg(F.min(struct(*TARGET_COLUMNS))).collect()
    ):
        table_columns = typed_columns(StructType.fromJson(json.loads(schema_json)))
        if unknown_columns := sorted(
            set(typed_columns(df.drop(*TARGET_COLUMNS).schema)) - set(table_columns)
        ):
            raise UnknownColumnsError(
                f"The table {'.'.join(sample_table)} has no columns {unknown_columns}"
            )
    return load


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's stored row count as ``table_total``, keyed by ``TARGET_COLUMNS``."""
    tables = _latest_versions(warehouse)
    counts = tables.select(
        *TARGET_COLUMNS, explode(map_values("rows_by_folder")).alias("count")
    )
    if warehouse.routed.exists():
        routed_counts = (
            warehouse.routed.read()
            .groupBy(*TARGET_COLUMNS, LOAD_NUMBER)
            .count()
            .join(tables, TARGET_COLUMNS, "left")
        )
        is_unlisted = col(LOAD_NUMBER) > zeroifnull(col("positions")[ROUTED])
        counts = counts.unionByName(
            routed_counts.filter(is_unlisted).select(counts.columns)
        )
    return counts.groupBy(TARGET_COLUMNS).agg(F.sum("count").alias("table_total"))


def _latest_versions(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    schema = StructType.fromDDL(_VERSION_FILE_SCHEMA)
    files = SharedPath(spark, f"{as_glob(warehouse.root)}/*/*/_versions/*.json")
    versions = (
        spark.read.json(files.path, schema)
        if files.has_matches()
        else read_folders(spark, [], schema)
    )
    keys = (
        get("names", index).alias(name) for index, name in enumerate(TARGET_COLUMNS)
    )
    return (
        versions.groupBy(*keys)
        .agg(max_by(struct("*"), "number").alias("newest"))
        .select(*TARGET_COLUMNS, "newest.*")
    )
