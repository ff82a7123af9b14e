"""Runner for streaming jobs that consume a live inbox or replay a source table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from newsloom.session import temporary_settings
from newsloom.sinks.table import WriterProgress
from newsloom.sinks.warehouse import Warehouse
from newsloom.sources.tables import TABLE_SCHEMAS, read_table
from newsloom.storage import SharedPath, read_folders
from newsloom.streaming.replay import deliver_next_batch, fill_queue

REPLAY_BATCHES = 3
MAX_ROWS_PER_BATCH = 1_000_000_000

# Config key and default for the maximum bytes read from a live inbox per micro-batch.
BATCH_BYTES_SETTING = "spark.newsloom.streamBatchBytes"
BATCH_BYTES = 64 * 1024**3

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Defaults that apply unless overridden in the session config.
_STREAM_SETTINGS = {
    _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # An empty micro-batch would only evict expired state, which the next batch does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# With the default maxFileAge, Spark would ignore files more than a week older than the newest one.
_INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over selected ``columns`` of a source ``table``, whose ``order`` column defines arrival order.

    ``plan`` transforms the input and ``store`` writes each output micro-batch. Spark retries a batch after a failure,
    so ``store`` must pass its ``WriterProgress`` to its tables to keep writes idempotent. ``flush`` is called with the
    job name at the end of a replay.
    """

    warehouse: Warehouse
    name: str
    table: str
    columns: Sequence[str]
    order: str
    plan: Callable[[DataFrame], DataFrame]
    store: Callable[[DataFrame, WriterProgress], object]
    flush: Callable[[str], object] | None = None
    output_mode: str = "append"

    def run(self, data_dir: str, inbox_dir: str | None, batches: int) -> None:
        """Process new files in ``inbox_dir``, or replay the source table if no inbox is given.

        Checkpoints and state are stored in the warehouse.
        """
        spark = self.warehouse.spark
        reader = spark.readStream.schema(TABLE_SCHEMAS[self.table]).options(
            **_INBOX_OPTIONS
        )
        if inbox_dir:
            reader = reader.option(
                "maxBytesPerTrigger",
                spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)),
            )
        else:
            self._folder("inbox").make_folder()
        stream_df = reader.parquet(inbox_dir or self._folder("inbox").path).select(
            *self.columns
        )

        with temporary_settings(
            spark,
            {
                key: spark.conf.get(key, value)
                for key, value in _STREAM_SETTINGS.items()
            },
        ):
            if inbox_dir:
                self._catch_up(self.plan(stream_df))
            else:
                self._replay(
                    self.plan(stream_df),
                    read_table(spark, data_dir, self.table),
                    batches,
                )

        # Spark runs no micro-batch for an empty inbox, so write an empty one to create the output tables.
        if not self._folder("checkpoint/commits").names():
            self.store(
                self.plan(read_folders(spark, [], stream_df.schema)),
                WriterProgress(self.name, -1),
            )

    def _catch_up(self, output_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        writer = (
            output_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._folder("checkpoint").path)
            .trigger(availableNow=True)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(
                    batch_df, WriterProgress(self.name, batch_id)
                )
            )
        )
        writer.start().awaitTermination()

    def _replay(self, output_df: DataFrame, source_df: DataFrame, batches: int) -> None:
        """Replay ``source_df`` one batch at a time, resuming where any previous run stopped."""
        queue = self._folder("queue")
        if not queue.exists():
            num_batches = max(batches, source_df.count() // MAX_ROWS_PER_BATCH + 1)
            fill_queue(queue, source_df.select(*self.columns), self.order, num_batches)
        while deliver_next_batch(queue, self._folder("inbox")):
            self._catch_up(output_df)
        self._catch_up(output_df)
        if self.flush:
            self.flush(self.name)

    def _folder(self, name: str) -> SharedPath:
        return SharedPath(
            self.warehouse.spark,
            f"{self.warehouse.folder('streams', self.name)}/{name}",
        )
