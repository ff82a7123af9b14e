"""Load jobs for requested flow runs. Runs are processed as one batch using joins rather than sequentially."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode, when, zeroifnull

from newsloom.operators.documents import (
    ALL_KEYS,
    DEFAULT_LIMIT,
    effective_limit,
    parse_documents,
    limit_records,
)
from newsloom.operators.skew import salted_left_join
from newsloom.operators.validation import check_documents, is_valid
from newsloom.plans.loading.steps import (
    build_audited_silver_rows,
    build_silver_rows,
    stage_and_split_audits,
    with_rows_written,
)
from newsloom.sinks.intake import IngestionLedger
from newsloom.sinks.metrics import build_metric_rows, metrics_table
from newsloom.sinks.routing import stage_routed, table_totals
from newsloom.sinks.warehouse import (
    DEFAULT_SCHEMA,
    DEFAULT_TABLE,
    SILVER_SCHEMA,
    TARGET_COLUMNS,
    Warehouse,
)
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import materialize


def build_run_extracts(
    runs: DataFrame, files: DataFrame, record_type: str = ALL_KEYS
) -> DataFrame:
    """Join each run to its source document, truncated to the run's row limit.

    A run without a file gets an unreadable document. Each file is parsed once, however many runs reference it.
    """
    documents = parse_documents(
        files.select("file_id", "site_id", "payload"), record_type
    ).drop("payload")
    join_runs = salted_left_join(
        runs, "file_id", spread_by="run_id", row_size=DEFAULT_LIMIT
    )
    return limit_records(join_runs(documents), col("row_limit"))


def extract_with_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``row_limit`` records (20 by default) of each requested run's document."""
    runs = read_table(spark, data_dir, "flow_runs")
    files = read_table(spark, data_dir, "session_files")
    extracts = build_run_extracts(runs, files, "struct<url: string, title: string>")
    return extracts.select("*", posexplode("records").alias("pos", "record")).select(
        "run_id",
        col("pos").cast("bigint"),
        effective_limit("row_limit").alias("effective_limit"),
        "session_id",
        "record.*",
    )


def flow_run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = "run_articles",
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all requested runs into one table, append their metrics to ``operations.run_metrics`` and return them.

    Each run is validated on the records it extracted. A failed run inserts nothing and does not affect other runs.
    Insert counts come from the written data. Rows include ``run_id`` unless the target already exists without that
    column, as a plain silver table does.
    """
    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(schema, table)
    extracts = build_run_extracts(
        read_table(spark, data_dir, "flow_runs"),
        read_table(spark, data_dir, "session_files"),
    )
    rows = build_audited_silver_rows(
        check_documents(extracts), read_sites(spark, data_dir), run_time, "run_id"
    )
    articles, audits = stage_and_split_audits(rows, target)
    include_run_id = not target.exists() or "run_id" in target.schema().names
    target.publish(articles if include_run_id else articles.without("run_id"))
    counts = with_rows_written(audits, articles, "run_id", "records_inserted")
    return metrics_table(warehouse).load(build_metric_rows(counts)).read()


def routed_table_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append each valid run to its target table, and report run, passed-run and row counts per table.

    The write is atomic across all tables and idempotent: each run is loaded once, even if the job is rerun.
    """
    return _load_routed(
        spark, data_dir, {"only": Warehouse(spark, output_dir)}, lit("only"), run_time
    ).drop("target")


def hybrid_run_load(
    spark: SparkSession,
    data_dir: str,
    *,
    preferred_dir: str | None = None,
    fallback_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the runs that set ``use_hybrid`` into the preferred warehouse, and all others into the fallback.

    Each valid run is routed to its target table. Returns run, passed-run and row counts per warehouse and table.
    """
    warehouses = {
        "preferred": Warehouse(spark, preferred_dir),
        "fallback": Warehouse(spark, fallback_dir),
    }
    target = when(col("use_hybrid"), "preferred").otherwise("fallback")
    return _load_routed(spark, data_dir, warehouses, target, run_time)


def _load_routed(
    spark: SparkSession,
    data_dir: str,
    warehouses: Mapping[str, Warehouse],
    target: Column,
    run_time: datetime | None,
) -> DataFrame:
    """Load each unprocessed run into the warehouse selected by ``target``, staging all loads before publishing any."""

    def default_if_empty(column: str, default: str) -> Column:
        return when(col(column) != "", col(column)).otherwise(default)

    names = default_if_empty("target_schema", DEFAULT_SCHEMA), default_if_empty(
        "target_table", DEFAULT_TABLE
    )
    runs = read_table(spark, data_dir, "flow_runs").withColumns(
        {"target": target, **dict(zip(TARGET_COLUMNS, names))}
    )
    ledgers = {
        name: IngestionLedger(warehouse.routed, "runs", "run_id")
        for name, warehouse in warehouses.items()
    }
    for ledger in ledgers.values():
        runs = ledger.new(runs)

    valid_extracts = check_documents(
        build_run_extracts(runs, read_table(spark, data_dir, "session_files"))
    ).filter(is_valid())
    rows = build_silver_rows(
        valid_extracts,
        read_sites(spark, data_dir),
        run_time,
        "run_id",
        "target",
        *TARGET_COLUMNS,
    )
    rows = materialize(rows, "routed-rows")
    passed_runs = rows.filter(col("pos") == 0).select(
        "run_id", lit(True).alias("passed")
    )
    ledger_entries = runs.select("run_id", "target", *TARGET_COLUMNS).join(
        passed_runs, "run_id", "left"
    )

    staged = {}
    for name, warehouse in warehouses.items():
        matches_target = col("target") == name
        staged_rows = stage_routed(
            warehouse, rows.filter(matches_target).drop("run_id", "target")
        )
        staged[name] = staged_rows, ledgers[name].receipts.stage(
            ledger_entries.filter(matches_target)
        )
    for name, loads in staged.items():
        ledgers[name].publish(*loads)
    return reduce(
        DataFrame.unionByName,
        (_routing_report(ledgers[name], warehouses[name]) for name in warehouses),
    )


def _routing_report(ledger: IngestionLedger, warehouse: Warehouse) -> DataFrame:
    per_table = ledger.taken().groupBy("target", *TARGET_COLUMNS)
    counts = per_table.agg(
        count("*").alias("runs"), count("passed").alias("passed_runs")
    )
    totals = counts.join(table_totals(warehouse), TARGET_COLUMNS, "left")
    return totals.select(
        *counts.columns, zeroifnull("table_total").alias("table_total")
    )
