"""Sessionization of the live feed. A *delivery* is a sequence of a session's records with no long inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    sequence,
    session_window,
)

from newsloom.functions.bylines import is_known
from newsloom.functions.times import MICROS_PER_SECOND, epoch_micros
from newsloom.operators.feed import filter_session_records
from newsloom.schemas import SESSION_KEY
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, SILVER_SCHEMA, Warehouse
from newsloom.streaming.holding import BufferingSink
from newsloom.streaming.runner import REPLAY_BATCHES, StreamJob

DELIVERY_GAP_SECONDS = 600


def stream_session_assembly(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    quiet_seconds: int = DELIVERY_GAP_SECONDS,
    disorder_seconds: int = 0,
) -> DataFrame:
    """Append a delivery to ``silver.deliveries`` once its session has been inactive for over ``quiet_seconds``.

    Late records form additional deliveries for the session, however late they arrive. All deliveries close at the end
    of a replay. Returns the closed deliveries plus a snapshot of the open ones, whose records are buffered in
    ``operations.open_deliveries``.
    """

    def close_inactive_deliveries(
        records_df: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        bounds_df = _with_delivery_bounds(
            filter_session_records(records_df), quiet_seconds
        )
        is_closed = col("last_received") + timedelta(seconds=quiet_seconds) < watermark
        return _summarise_deliveries(bounds_df.filter(is_closed)), bounds_df.filter(
            ~is_closed
        ).select(records_df.columns)

    warehouse = Warehouse(spark, output_dir)
    output = warehouse.table(SILVER_SCHEMA, "deliveries")
    buffer = warehouse.table(OPERATIONS_SCHEMA, "open_deliveries")
    sink = BufferingSink(
        output,
        buffer,
        "received_at",
        close_inactive_deliveries,
        timedelta(seconds=disorder_seconds),
    )
    StreamJob(
        warehouse,
        name="deliveries",
        table="article_records",
        columns=["record_id", *SESSION_KEY, "pos", "author", "received_at"],
        order="received_at",
        plan=lambda df: df.withColumn("known", is_known("author")).drop("author"),
        store=sink.store,
        flush=sink.flush,
    ).run(data_dir, inbox_dir, batches)
    return output.read().unionByName(
        _summarise_deliveries(_with_delivery_bounds(buffer.read(), quiet_seconds))
    )


def _with_delivery_bounds(df: DataFrame, quiet_seconds: int) -> DataFrame:
    """Add ``first_received`` and ``last_received``, the time bounds of each record's delivery.

    Records are grouped into time buckets of ``quiet_seconds``, so a gap that ends a delivery cannot fall within one
    bucket. Only each bucket's minimum and maximum ``received_at`` need to go through the session window, and the
    resulting bounds are joined back to the records by bucket.
    """
    bucketed_df = df.withColumn(
        "slot", floor(epoch_micros("received_at") / (quiet_seconds * MICROS_PER_SECOND))
    )
    bounds_df = (
        bucketed_df.groupBy(*SESSION_KEY, "slot")
        .agg(explode(array(F.min("received_at"), F.max("received_at"))).alias("end"))
        .groupBy(*SESSION_KEY, session_window("end", f"{quiet_seconds} seconds"))
        .agg(
            F.min("end").alias("first_received"),
            F.max("end").alias("last_received"),
            sequence(F.min("slot"), F.max("slot")).alias("slots"),
        )
        .select(
            *SESSION_KEY,
            "first_received",
            "last_received",
            explode("slots").alias("slot"),
        )
    )
    return bucketed_df.join(bounds_df, [*SESSION_KEY, "slot"]).drop("slot")


def _summarise_deliveries(df: DataFrame) -> DataFrame:
    return (
        df.distinct()
        .groupBy(*SESSION_KEY, "first_received", "last_received")
        .agg(
            count("*").alias("records"),
            count_distinct("pos").alias("articles_count"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count_if("known").alias("known_authors"),
        )
    )
