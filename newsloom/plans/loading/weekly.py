"""Incremental loads that run in weekly batches and ingest every file or record exactly once.

They track ingested ids rather than a watermark, so late-arriving data is loaded regardless of its timestamp.
The two upsert loads append only each batch's changes, which the table's merge-on-read query (``fold``) resolves.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from newsloom.functions.times import time_literal, truncate_to_week
from newsloom.operators.feed import (
    filter_story_records,
    filter_timestamped_records,
    with_dedup_weight,
)
from newsloom.operators.validation import is_valid
from newsloom.plans.loading.steps import (
    LoadStopped,
    parse_and_validate_files,
    build_silver_rows,
)
from newsloom.schemas import SESSION_KEY, STORY_KEY
from newsloom.session import smaller_input_splits
from newsloom.sinks.intake import IngestionLedger
from newsloom.sinks.staging import Load
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import ARTICLES_TABLE, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_sites, read_table

log = logging.getLogger(__name__)

STORY_TEXTS = ("title", "author", "description")
STORY_COLUMNS = (
    *STORY_KEY,
    *STORY_TEXTS,
    "record_id",
    "first_scraped",
    "last_scraped",
    "times_seen",
)

# Merge-on-read queries that return one current row per story, and the rows of each session's latest file.
CURRENT_STORIES = """
    SELECT
        site_id, story_url, latest.title, latest.author, latest.description, latest.record_id, first_scraped,
        latest.last_scraped, times_seen
    FROM (
        SELECT
            site_id, story_url, max(struct(last_scraped, record_id, title, author, description)) AS latest,
            min(first_scraped) AS first_scraped, sum(times_seen) AS times_seen
        FROM {stored}
        GROUP BY site_id, story_url)"""
CURRENT_SESSIONS = """
    SELECT * FROM {stored} AS article
    LEFT SEMI JOIN (
        SELECT session_id, max(struct(landed_at, file_id)) AS file FROM {stored} GROUP BY site_id, session_id
    ) AS latest
    ON article.session_id = latest.session_id AND file_id = latest.file.file_id AND landed_at <=> latest.file.landed_at
    UNION ALL
    SELECT * FROM {stored} WHERE session_id IS NULL"""


class Batch(NamedTuple):
    """A weekly batch: its filter ``condition``, which Spark pushes down to the scan, and its staged ledger entries."""

    condition: Column
    receipts: Load


def find_pending_weeks(
    df: DataFrame, time_col: str, ledger: IngestionLedger
) -> tuple[DataFrame, list[Batch]]:
    """Return the rows not yet in the ledger, and one batch per week of their arrival time in ``time_col``.

    Weeks are derived from ids and timestamps alone, so other columns are only read from the oldest new row onwards. If
    there are no new rows and the table does not exist, one empty batch is returned so that the table gets created.
    """
    df = ledger.new(df)
    weeks = sorted(
        df.groupBy(truncate_to_week(time_col))
        .agg(F.min(time_col), F.max(time_col))
        .collect()
    )
    if not weeks and ledger.table.exists():
        return df, []
    conditions = [
        col(time_col).between(*map(time_literal, bounds)) for _, *bounds in weeks
    ] or [lit(False)]
    df = df.filter(col(time_col) >= time_literal(weeks[0][1])) if weeks else df
    return df, list(
        map(
            Batch,
            conditions,
            ledger.receipts.stage_parts(df.select(ledger.key, time_col), conditions),
        )
    )


def stage_pending_weeks(
    df: DataFrame,
    time_col: str,
    ledger: IngestionLedger,
    transform: Callable[[DataFrame], DataFrame],
) -> list[tuple[Load, Load]]:
    """Stage all pending weeks in one pass; return their rows and ledger entries. ``transform`` must keep ``time_col``."""
    df, batches = find_pending_weeks(df, time_col, ledger)
    loads = (
        ledger.table.stage_parts(transform(df), [batch.condition for batch in batches])
        if batches
        else []
    )
    return [(load, batch.receipts) for load, batch in zip(loads, batches)]


def load_pending_weeks(
    files: DataFrame,
    sites: DataFrame,
    table: Table,
    run_time: datetime | None = None,
    stop_at: float | None = None,
) -> None:
    """Append the valid files that have not been ingested yet, in weekly batches.

    ``stop_at`` is for recovery drills: the load stops at that fraction of its batches (0.5 is the middle one), with
    that batch's rows staged but not published.
    """
    ledger = IngestionLedger(table, "weekly_files", "file_id")
    files, batches = find_pending_weeks(files, "landed_at", ledger)
    rows = build_silver_rows(
        parse_and_validate_files(files).filter(is_valid()), sites, run_time, "landed_at"
    )
    for batch_index, batch in enumerate(batches):
        with smaller_input_splits(table.spark, len(batches)):
            load = table.stage(rows.filter(batch.condition).drop("landed_at"))
        if stop_at is not None and batch_index == int(stop_at * len(batches)):
            raise LoadStopped(f"Stopped in batch {batch_index + 1} of {len(batches)}")
        ledger.publish(load, batch.receipts)
    table.compact()


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    stop_at: float = 0.5,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load session files in weekly batches with a simulated failure and restart; return per-file row statistics.

    Rows and progress are published atomically, so the restart repeats only the interrupted week. ``stop_at`` is the
    fraction of batches after which the load stops; with 1 it runs uninterrupted.
    """
    run_time = run_time or datetime.now()
    warehouse = Warehouse(spark, output_dir)
    files = read_table(spark, data_dir, "session_files")
    sites = read_sites(spark, data_dir)
    try:
        load_pending_weeks(
            files, sites, warehouse.table(schema, table), run_time, stop_at
        )
    except LoadStopped as exc:
        log.info("%s; restarting from the stored progress", exc)
        load_pending_weeks(files, sites, warehouse.table(schema, table), run_time)

    per_file = warehouse.table(schema, table).read().groupBy("file_id")
    return per_file.agg(
        count("*").alias("row_count"),
        count_distinct("pos").alias("distinct_positions"),
        F.sum("title_length").alias("title_length_sum"),
    )


def session_reload_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load session files in weekly batches, replacing each session with its latest valid file; return the table.

    The latest file is determined by ``landed_at``, regardless of which run ingests it. Files without a session id are
    append-only. Each batch is published atomically, so a failure leaves the existing rows intact.
    """

    def build_valid_rows(files: DataFrame) -> DataFrame:
        return build_silver_rows(
            parse_and_validate_files(files).filter(is_valid()),
            sites,
            run_time,
            "landed_at",
        )

    target = Warehouse(spark, output_dir).table(schema, table)
    sites = read_sites(spark, data_dir)
    ledger = IngestionLedger(target, "session_files", "file_id")
    landed = read_table(spark, data_dir, "session_files")
    for load, ledger_entries in stage_pending_weeks(
        landed, "landed_at", ledger, build_valid_rows
    ):
        ledger.publish(load, ledger_entries, fold=CURRENT_SESSIONS)
    target.compact()
    return target.read().select(
        "file_id", "pos", *SESSION_KEY, "url", "title", "description"
    )


def story_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = "stories",
) -> DataFrame:
    """Upsert the records not yet ingested into a table with one current row per story, and return the table.

    A story's text comes from its most recently scraped record, so a late-arriving record cannot overwrite a newer one.
    """
    target = Warehouse(spark, output_dir).table(schema, table)
    ledger = IngestionLedger(target, "story_records", "record_id")
    records = read_table(spark, data_dir, "article_records")
    for load, ledger_entries in stage_pending_weeks(
        records, "received_at", ledger, _aggregate_weekly_stories
    ):
        ledger.publish(
            load.without("received_at"), ledger_entries, fold=CURRENT_STORIES
        )
    target.compact()
    return target.read()


def _aggregate_weekly_stories(records: DataFrame) -> DataFrame:
    """Aggregate records to one row of ``STORY_COLUMNS`` per story and week of ``received_at``.

    Duplicates of a record share their ``received_at`` and thus their week, so ``times_seen`` is additive across weeks.
    """
    week_key = [*STORY_KEY, "week"]
    story_records = filter_timestamped_records(filter_story_records(records)).fillna(
        "", STORY_TEXTS
    )
    latest = struct(
        col("scraped_time").alias("last_scraped"), "record_id", *STORY_TEXTS
    )
    return (
        with_dedup_weight(
            story_records.withColumn("week", truncate_to_week("received_at")), week_key
        )
        .groupBy(week_key)
        .agg(
            F.max(latest).alias("latest"),
            F.min("scraped_time").alias("first_scraped"),
            F.sum("weight").alias("times_seen"),
            F.max("received_at").alias("received_at"),
        )
        .select("*", "latest.*")
        .select(*STORY_COLUMNS, "received_at")
    )
