"""Backfilling a stream by replaying a source table into its inbox in ordered batches."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lpad, percentile_approx

from newsloom.session import smaller_input_splits
from newsloom.storage import SharedPath, write_partitioned


def fill_queue(queue: SharedPath, df: DataFrame, order_col: str, batches: int) -> None:
    """Range-partition ``df`` by ``order_col`` into roughly equal batches, each in its own directory under ``queue``."""
    pcts = [i / batches for i in range(1, batches + 1)]
    (bounds,) = df.agg(
        percentile_approx(order_col, pcts, accuracy=max(100, 2 * batches)).cast(
            "array<string>"
        )
    ).first()
    partition_id = lit(0)
    for bound in (bounds or [])[:-1]:
        partition_id += (
            col(order_col) > lit(bound).cast(df.schema[order_col].dataType)
        ).cast("int")

    temp_dir = SharedPath(df.sparkSession, f"{queue.path}-{uuid.uuid4().hex}")
    with smaller_input_splits(df.sparkSession, batches):
        write_partitioned(
            df, temp_dir.path, lpad(partition_id.cast("string"), len(str(batches)), "0")
        )
    temp_dir.move_to(queue)


def deliver_next_batch(queue: SharedPath, inbox: SharedPath) -> bool:
    """Move the next queued partition, if any, into the inbox and return whether more remain."""
    partitions = [name for name in queue.names() if name.startswith("part=")]
    if partitions:
        (queue / partitions[0]).move_to(inbox / partitions[0])
    return len(partitions) > 1
