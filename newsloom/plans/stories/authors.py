"""Author directory, weekly author rankings and forward filling of unknown bylines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    rank,
    size,
    struct,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.bylines import author_name, format_byline, parse_authors
from newsloom.functions.times import parse_iso, truncate_to_week
from newsloom.functions.urls import story_of
from newsloom.operators.feed import filter_story_records, with_dedup_weight
from newsloom.operators.running import with_preceding_max
from newsloom.sources.tables import read_table


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's authors with their counts of records, stories and byline variants.

    A joint byline counts as a shared record for each of its authors.
    """
    bylines = (
        with_dedup_weight(
            read_table(spark, data_dir, "article_records"), ["site_id", "author"]
        )
        .groupBy("site_id", "author", story_of("url").alias("story_url"))
        .agg(
            F.sum("weight").alias("records"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        with_computed(bylines, names=parse_authors("author"))
        .withColumn("author_name", explode("names"))
        .groupBy("site_id", "author_name")
        .agg(
            F.sum("records").alias("records"),
            F.sum(when(size("names") > 1, col("records")).otherwise(0)).alias(
                "shared_records"
            ),
            count_distinct("story_url").alias("stories"),
            count_distinct("author").alias("byline_forms"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def top_authors(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Rank the ``top`` bylines per site and week by distinct story count. Ties share a rank and are all included."""
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    rank_window = Window.partitionBy("site_id", "week").orderBy(desc("stories"))
    return (
        with_computed(records, author_name=author_name("author"))
        .filter(col("author_name").isNotNull())
        .groupBy(
            "site_id", truncate_to_week("received_at").alias("week"), "author_name"
        )
        .agg(count_distinct("story_url").alias("stories"))
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") <= top)
        .withColumn("rank", col("rank").cast("bigint"))
    )


def fill_unknown_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing authors with the story's latest known author at or before each record's scrape time.

    ``donor_record_id`` identifies the record that supplied the name. If there is none, the byline stays unknown.
    """
    records = with_computed(
        read_table(spark, data_dir, "article_records"),
        scraped_time=parse_iso("scraped_at"),
    )
    # Records without a story or scrape time cannot be filled, so each gets its own key. No story URL starts with "#".
    story_url = when(col("scraped_time").isNotNull(), story_of("url"))
    partition_key = coalesce(story_url, concat(lit("#"), "record_id")).alias("timeline")
    is_author_missing = col("name").isNull()
    filled_records = with_preceding_max(
        records.select(
            "record_id",
            "site_id",
            partition_key,
            "scraped_time",
            author_name("author").alias("name"),
        ),
        "donor",
        when(~is_author_missing, struct("scraped_time", "record_id", "name")),
        keys=["site_id", "timeline"],
        order=["scraped_time", is_author_missing, "record_id"],
    )
    return (
        filled_records.filter(is_author_missing)
        .select(
            "record_id",
            format_byline("donor.name").alias("author"),
            col("donor.record_id").alias("donor_record_id"),
        )
        .distinct()
    )
