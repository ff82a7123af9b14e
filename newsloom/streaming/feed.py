"""Article feed streams that deduplicate across batches: new stories and hourly quality metrics.

Neither uses a watermark, so out-of-order records are processed however late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, min_by, struct

from newsloom.functions.bylines import author_name
from newsloom.functions.times import MICROS_PER_HOUR, truncate_to_hour, micros_between
from newsloom.operators.feed import filter_story_records, filter_timestamped_records
from newsloom.schemas import STORY_KEY
from newsloom.sinks.intake import IngestionLedger
from newsloom.sinks.table import WriterProgress, Table
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, SILVER_SCHEMA, Warehouse
from newsloom.storage import materialize, materialize_with_metric
from newsloom.streaming.runner import REPLAY_BATCHES, StreamJob

ALERT_MINIMUM_RECORDS = 10

HOUR_KEY = ["site_id", "hour_start"]
HOURLY_COUNTS = (
    "records",
    "late_records",
    "null_urls",
    "null_titles",
    "unknown_authors",
)

# Aggregates the per-batch counts into totals for each site and hour.
HOURLY_METRICS_SQL = f"""
    SELECT
        site_id, hour_start, {", ".join(f"sum({name}) AS {name}" for name in HOURLY_COUNTS)},
        sum(records) >= {ALERT_MINIMUM_RECORDS} AND 2 * sum(unknown_authors) > sum(records) AS alert
    FROM {{stored}}
    GROUP BY site_id, hour_start"""


def stream_new_stories(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Append only the first record seen for each story to ``silver.new_stories`` and return the table."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(SILVER_SCHEMA, "new_stories")
    StreamJob(
        warehouse,
        name="new_stories",
        table="article_records",
        columns=["record_id", "site_id", "url", "title", "received_at"],
        order="record_id",
        plan=_sightings_and_totals,
        store=partial(_append_new_stories, table),
        output_mode="update",
    ).run(data_dir, inbox_dir, batches)
    return table.read()


def _sightings_and_totals(records: DataFrame) -> DataFrame:
    """Union a batch's story records with each story's running count, which is kept in Spark's state store.

    Unlike streaming ``dropDuplicates``, an aggregation combines hot keys map-side before the shuffle.
    """
    story_records_df = filter_story_records(records)
    running_counts_df = story_records_df.groupBy(STORY_KEY).agg(
        count("*").alias("so_far")
    )
    return story_records_df.unionByName(running_counts_df, allowMissingColumns=True)


def _append_new_stories(
    table: Table, batch: DataFrame, progress: WriterProgress
) -> None:
    """Append the stories first seen in this batch: those whose batch count equals their running count."""
    first_record = min_by(
        struct("record_id", "url", "title", "received_at"), "record_id"
    ).alias("first")
    stories_df = batch.groupBy(STORY_KEY).agg(
        first_record, (count("record_id") == F.max("so_far")).alias("is_new")
    )
    table.load(
        stories_df.filter("is_new").select(*STORY_KEY, "first.*"), progress=progress
    )
    table.compact()


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update ``operations.hourly_quality`` with metrics per site and scrape hour, and return the table.

    Records received more than an hour after their window ends count only toward ``late_records``. ``alert`` is set
    when a window has at least ``ALERT_MINIMUM_RECORDS`` on-time records and over half of them have no known author.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(OPERATIONS_SCHEMA, "hourly_quality")
    StreamJob(
        warehouse,
        name="hourly_quality",
        table="article_records",
        columns=[
            "record_id",
            "site_id",
            "url",
            "title",
            "author",
            "scraped_at",
            "received_at",
        ],
        order="received_at",
        plan=_with_quality_flags,
        store=lambda df, _: _append_hourly_counts(
            IngestionLedger(table, "hourly_records", "record_id"), df
        ),
    ).run(data_dir, inbox_dir, batches)
    return table.read()


def _with_quality_flags(records: DataFrame) -> DataFrame:
    """Return each record with its scrape hour and a boolean flag for each metric in ``HOURLY_COUNTS``."""
    is_late = micros_between("hour_start", "received_at") > 2 * MICROS_PER_HOUR
    null_checks = (
        col("url").isNull(),
        col("title").isNull(),
        author_name("author").isNull(),
    )
    flags = dict(
        zip(
            HOURLY_COUNTS,
            (~is_late, is_late, *(~is_late & is_null for is_null in null_checks)),
        )
    )
    flagged_df = (
        filter_timestamped_records(records)
        .withColumn("hour_start", truncate_to_hour("scraped_time"))
        .withColumns(flags)
    )
    return flagged_df.select("record_id", "received_at", *HOUR_KEY, *HOURLY_COUNTS)


def _append_hourly_counts(ledger: IngestionLedger, flagged_df: DataFrame) -> None:
    """Append hourly counts for records not yet in the ledger, which also makes batch retries idempotent.

    Duplicates share the same ``received_at``, so only ledger entries within the batch's time range are read.
    """
    time_range = array(F.min("received_at"), F.max("received_at")).cast("array<string>")
    flagged_df, bounds = materialize_with_metric(
        flagged_df.distinct(), "judged-records", time_range
    )
    is_in_range = col("received_at").between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
    new_df = materialize(ledger.new(flagged_df, among=is_in_range), "new-records")
    counts_df = new_df.groupBy(HOUR_KEY).agg(
        *(count_if(name).alias(name) for name in HOURLY_COUNTS)
    )
    load = ledger.table.stage(counts_df.withColumn("alert", lit(None).cast("boolean")))
    ledger.publish(
        load,
        ledger.receipts.stage(new_df.select("record_id", "received_at")),
        fold=HOURLY_METRICS_SQL,
    )
    ledger.table.compact()
