"""Data quality checks and cleanup for the flat article feed: nulls, completeness, timestamps, duplicates, freshness."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    struct,
    try_add,
    when,
    zeroifnull,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.text import is_blank
from newsloom.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_day,
    micros_between,
    parse_iso,
    seconds_between,
)
from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS, transform_articles
from newsloom.operators.feed import filter_session_records
from newsloom.operators.validation import ValidationError
from newsloom.schemas import ARTICLE, SESSION_KEY
from newsloom.sinks.staging import stage
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, SILVER_SCHEMA, Warehouse
from newsloom.sources.tables import read_sites, read_table, read_table_as_stored
from newsloom.storage import materialize_with_metric


def transform_records(
    spark: SparkSession, data_dir: str, *, run_time: datetime | None = None
) -> DataFrame:
    """Fill the feed's nulls with the declared defaults, and add the length and word count of each title.

    A missing required column raises an error; missing optional columns are not added.
    """
    records = read_table_as_stored(spark, data_dir, "article_records")
    fields = [name for name in ARTICLE.fields if name in records.columns]
    transformed = transform_articles(records, read_sites(spark, data_dir), run_time)
    return transformed.select(
        "record_id", *fields, "processed_at", *TITLE_METRIC_COLUMNS
    )


def null_report(
    spark: SparkSession, data_dir: str, *, critical: Sequence[str] = ARTICLE.critical
) -> DataFrame:
    """Count nulls, blanks and the nulls remaining after applying defaults, per site and article field.

    Nulls in a ``critical`` field set ``warning`` without failing the job. A missing critical column raises
    ``ValidationError``.
    """
    records = read_table_as_stored(spark, data_dir, "article_records")
    fields = [name for name in ARTICLE.fields if name in records.columns]
    missing_columns = [name for name in critical if name not in fields]
    if missing_columns:
        raise ValidationError(
            f"The input lacks the critical columns {', '.join(missing_columns)}"
        )

    def count_nulls_and_blanks(name: str) -> Column:
        nulls = count_if(col(name).isNull())
        blanks = count_if(is_blank(name))
        return struct(
            lit(name).alias("column_name"),
            nulls.alias("null_count"),
            blanks.alias("blank_count"),
        )

    counts = (
        records.groupBy("site_id")
        .agg(
            count("*").alias("row_count"),
            array(*map(count_nulls_and_blanks, fields)).alias("tallies"),
        )
        .join(read_sites(spark, data_dir), "site_id", "left")
        .select("site_id", "source_name", "row_count", inline("tallies"))
    )
    column_name = col("column_name")
    has_default = column_name.isin(*ARTICLE.defaults) | (
        (column_name == "source") & col("source_name").isNotNull()
    )
    return counts.select(
        "site_id",
        "column_name",
        "row_count",
        "null_count",
        "blank_count",
        when(has_default, 0).otherwise(col("null_count")).alias("nulls_after_defaults"),
        (column_name.isin(list(critical)) & (col("null_count") > 0)).alias("warning"),
    )


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct positions, re-sent records, duplicate rows and missing positions of each session.

    The first gap is found without sorting the session: it is either 0 or the smallest missing position that directly
    follows a delivered one.
    """
    records = filter_session_records(read_table(spark, data_dir, "article_records"))
    deliveries = records.groupBy(*SESSION_KEY, "pos", "record_id").agg(
        count("*").alias("copies")
    )
    current_and_next_pos = array(
        struct("pos", "copies"),
        struct(try_add("pos", lit(1)).alias("pos"), lit(None).alias("copies")),
    )
    positions = (
        deliveries.select(*SESSION_KEY, inline(current_and_next_pos))
        .groupBy(*SESSION_KEY, "pos")
        .agg(F.sum("copies").alias("copies"), count("copies").alias("records"))
    )

    pos = col("pos")
    delivered = col("records") > 0
    last_pos = F.max(when(delivered, pos))
    missing_count = greatest(last_pos - count_if(delivered & (pos >= 0)) + 1, lit(0))
    first_gap = when(
        bool_or(delivered & (pos == 0)), F.min(when(~delivered & (pos > 0), pos))
    ).otherwise(0)
    return positions.groupBy(SESSION_KEY).agg(
        F.sum("copies").alias("delivered_rows"),
        (F.sum("copies") - F.sum("records")).alias("repeated_rows"),
        count_if(delivered).alias("positions"),
        (F.sum("records") - count_if(delivered)).alias("resent_records"),
        last_pos.alias("last_pos"),
        missing_count.alias("missing_positions"),
        when(missing_count > 0, first_gap).alias("first_missing_pos"),
        (missing_count == 0).alias("complete"),
    )


def typed_scrape_times(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse each record's scrape timestamp and compute the lag between scraping and receipt.

    Records with a valid timestamp overwrite ``silver.scrape_times``; a lag over one hour is ``late`` and a negative lag
    is ``ahead``. Records with a ``missing`` or ``invalid`` timestamp overwrite ``operations.unreadable_times`` and keep
    the raw string.
    """
    records = (
        read_table(spark, data_dir, "article_records")
        .select("record_id", "scraped_at", "received_at")
        .distinct()
    )
    parsed = with_computed(records, scraped_time=parse_iso("scraped_at"))
    parsed = parsed.withColumn(
        "lag_micros", micros_between("scraped_time", "received_at")
    )
    status = (
        when(col("lag_micros") < 0, "ahead")
        .when(col("lag_micros") > MICROS_PER_HOUR, "late")
        .when(col("lag_micros").isNotNull(), "on_time")
        .when(col("scraped_at") != "", "invalid")
        .otherwise("missing")
    )

    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(SILVER_SCHEMA, "scrape_times")
    has_time = col("scraped_time").isNotNull()
    staged_valid, staged_invalid = target.stage_parts(
        parsed.withColumn("status", status), [has_time, ~has_time]
    )
    target.publish(
        staged_valid.without("scraped_at", "received_at"), replacing=target.folders()
    )
    quarantine = warehouse.table(OPERATIONS_SCHEMA, "unreadable_times")
    quarantine.load(
        staged_invalid.read().select("record_id", "scraped_at", "status"), "replace"
    )
    return target.read().unionByName(
        quarantine.read().drop("scraped_at"), allowMissingColumns=True
    )


def deduplicate_table(table: Table) -> DataFrame:
    """Deduplicate a table of feed records and return the retained rows with a ``copies_removed`` count.

    Rows are duplicates if they share a session and position or, without a session, a record id. The first row received
    is kept. The table's columns are unchanged, and its old rows remain until the rewrite completes.
    """
    stored, folders = table.read(), table.folders()
    deduplicated = (
        stored.groupBy(
            *SESSION_KEY, "pos", when(col("session_id").isNull(), col("record_id"))
        )
        .agg(
            min_by(struct(*stored.columns), "record_id").alias("row"),
            (count("*") - 1).alias("copies_removed"),
        )
        .select("row.*", "copies_removed")
    )
    staged = stage(deduplicated, table.path)
    table.publish(staged.without("copies_removed"), replacing=folders)
    return staged.read()


def remove_rerun_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = "article_records",
) -> DataFrame:
    """Append the feed to a table, then remove duplicates caused by reruns and repeated deliveries."""
    target = Warehouse(spark, output_dir).table(schema, table)
    target.load(read_table(spark, data_dir, "article_records"))
    deduplicated = deduplicate_table(target)
    return deduplicated.select(
        "record_id",
        *SESSION_KEY,
        "pos",
        "url",
        "title",
        "received_at",
        "copies_removed",
    )


def site_freshness(
    spark: SparkSession, data_dir: str, *, stale_seconds: int = 86_400
) -> DataFrame:
    """Report the time since the last record and the longest gap between records for each configured site.

    Idle time is measured against the latest record in the whole feed; a site idle for more than ``stale_seconds`` is
    stale. Gaps are computed between one-second buckets within each day and then between days, so no task sorts more
    than one day of buckets.
    """
    arrivals = (
        read_table(spark, data_dir, "article_records")
        .select("record_id", "site_id", "received_at")
        .distinct()
    )
    day = truncate_to_day("received_at")
    per_second = arrivals.groupBy(
        "site_id", day.alias("day"), seconds_between(day, "received_at")
    ).agg(
        count("*").alias("records"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        when(F.min("received_at") < F.max("received_at"), 0).alias(
            "longest_gap_seconds"
        ),
    )
    per_site = _merge_periods(_merge_periods(per_second, "site_id", "day"), "site_id")
    per_site, as_of = materialize_with_metric(
        per_site, "site-receipts", F.max("last_received").cast("string")
    )

    idle_seconds = seconds_between("last_received", lit(as_of).cast("timestamp_ntz"))
    status = (
        when(idle_seconds.isNull(), "never")
        .when(idle_seconds > stale_seconds, "stale")
        .otherwise("fresh")
    )
    sites = read_table(spark, data_dir, "sites")
    return sites.join(per_site, "site_id", "left").select(
        "site_id",
        "source_name",
        zeroifnull("records").alias("records"),
        "last_received",
        idle_seconds.alias("silent_seconds"),
        "longest_gap_seconds",
        status.alias("status"),
    )


def _merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge non-overlapping periods into one row per key, keeping the longest gap within or between them."""
    previous_end = lag("last_received").over(
        Window.partitionBy(*keys).orderBy("first_received")
    )
    return (
        periods.withColumn(
            "gap_before", seconds_between(previous_end, "first_received")
        )
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.max(greatest("gap_before", "longest_gap_seconds")).alias(
                "longest_gap_seconds"
            ),
        )
    )
