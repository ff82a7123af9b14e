"""Track changes in a site's story listings between consecutive sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit

from newsloom.operators.feed import (
    filter_session_records,
    filter_story_records,
    filter_timestamped_records,
)
from newsloom.operators.running import find_consecutive_runs, with_preceding_sum
from newsloom.schemas import SESSION_KEY, STORY_KEY
from newsloom.sources.tables import read_table
from newsloom.storage import materialize

_SESSION_SEQUENCE_KEY = ["site_id", "turn"]


def _sessions_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return sessions and story listings, each with ``turn``: the session's per-site sequence number by start time."""
    records = filter_timestamped_records(
        filter_story_records(
            filter_session_records(read_table(spark, data_dir, "article_records"))
        )
    )
    start_times = materialize(
        records.groupBy(SESSION_KEY).agg(F.min("scraped_time").alias("started")),
        "session-starts",
    )
    numbered_sessions = with_preceding_sum(
        start_times, "turn", lit(1), keys=["site_id"], order=["started", "session_id"]
    )
    sessions = materialize(numbered_sessions, "session-turns")
    return sessions, records.join(sessions, SESSION_KEY).select(
        *STORY_KEY, "turn", "pos"
    )


def session_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stories added, kept and dropped in each session relative to the site's previous session.

    Each listing is exploded into its own session and the next, so sessions can be compared in a single aggregation.
    """
    sessions, listings = _sessions_and_listings(spark, data_dir)
    presence = (
        listings.withColumn("age", explode(lit([0, 1])))
        .groupBy(*STORY_KEY, (col("turn") + col("age")).alias("turn"))
        .agg(
            bool_or(col("age") == 0).alias("now"),
            bool_or(col("age") == 1).alias("before"),
        )
    )
    is_kept = col("now") & col("before")
    churn_counts = presence.groupBy(_SESSION_SEQUENCE_KEY).agg(
        count_if(~col("before")).alias("added"),
        count_if(is_kept).alias("kept"),
        count_if(~col("now")).alias("dropped"),
        (count_if(is_kept) / count("*")).alias("overlap"),
    )
    previous_sessions = sessions.select("site_id", col("turn") + 1, "session_id").toDF(
        *_SESSION_SEQUENCE_KEY, "previous_session_id"
    )
    return (
        sessions.join(previous_sessions, _SESSION_SEQUENCE_KEY, "left")
        .join(churn_counts, _SESSION_SEQUENCE_KEY)
        .select(
            *SESSION_KEY,
            "started",
            "previous_session_id",
            "added",
            "kept",
            "dropped",
            "overlap",
        )
    )


def front_page_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive sessions in which each story was listed, and its best position in each run."""
    sessions, listings = _sessions_and_listings(spark, data_dir)
    best_positions = listings.groupBy(*STORY_KEY, "turn").agg(
        F.min("pos").alias("best_pos")
    )
    runs = find_consecutive_runs(best_positions, STORY_KEY, "turn", lowest="best_pos")

    def alias_sessions(boundary: str) -> DataFrame:
        return sessions.withColumnsRenamed(
            {
                "turn": boundary,
                "session_id": f"{boundary}_session_id",
                "started": f"{boundary}_start",
            }
        )

    latest_sessions = sessions.groupBy("site_id").agg(
        F.max("turn").alias("latest_turn")
    )
    return (
        runs.join(alias_sessions("first"), ["site_id", "first"])
        .join(
            alias_sessions("last").join(latest_sessions, "site_id"), ["site_id", "last"]
        )
        .select(
            *STORY_KEY,
            "first_session_id",
            "last_session_id",
            "first_start",
            "last_start",
            (col("last") - col("first") + 1).alias("sessions"),
            "best_pos",
            (col("last") == col("latest_turn")).alias("still_listed"),
        )
    )
