"""Scraper throughput metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    try_add,
    when,
)

from newsloom.functions.times import MICROS_PER_SECOND, micros_between, parse_iso
from newsloom.operators.feed import filter_session_records
from newsloom.operators.quantiles import exact_quantiles
from newsloom.schemas import SESSION_KEY
from newsloom.sources.tables import read_table
from newsloom.storage import materialize


def scrape_pace(
    spark: SparkSession, data_dir: str, *, slow_seconds: int = 10
) -> DataFrame:
    """Summarise the scrape intervals between consecutive session positions, in seconds, per site.

    Intervals involving a missing position or unparseable timestamp are skipped. The median and 95th percentile are
    exact. An interval is slow if it exceeds ``slow_seconds``, which defaults to the page load timeout.
    """
    scrape_times = (
        filter_session_records(read_table(spark, data_dir, "article_records"))
        .groupBy(*SESSION_KEY, "pos")
        .agg(min_by(parse_iso("scraped_at"), "record_id").alias("time"))
    )
    # Each timestamp is both the end of one interval and the start of the next.
    end, start = (F.max(when(col("ahead") == offset, col("time"))) for offset in (0, 1))
    intervals = (
        scrape_times.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*SESSION_KEY, try_add("pos", "ahead"))
        .agg(micros_between(start, end).alias("micros"))
    )
    intervals = materialize(
        intervals.select("site_id", "micros").dropna(), "scrape-steps"
    )
    totals = intervals.groupBy("site_id").agg(
        count("*").alias("steps"),
        (F.sum(col("micros").cast("decimal(19)")).cast("double") / count("*")).alias(
            "mean"
        ),
        F.max("micros").alias("max"),
        count_if(col("micros") > slow_seconds * MICROS_PER_SECOND).alias("slow_steps"),
    )
    quantiles = exact_quantiles(
        intervals, ["site_id"], "micros", {"median": 0.5, "p95": 0.95}
    )
    seconds = [
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("mean", "median", "p95", "max")
    ]
    return totals.join(quantiles, "site_id").select(
        "site_id", "steps", *seconds, "slow_steps"
    )
