"""Table-backed buffering for streams that must retain rows until their results are final.

Spark's session windows and stream-stream joins process all rows for a key in a single task and drop rows older than
the watermark. Where that is unacceptable, pending rows are buffered in a table, and each micro-batch runs as a regular
batch job over the buffered and new rows.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsloom.functions.times import time_literal
from newsloom.sinks.staging import Load
from newsloom.sinks.table import WriterProgress, Table
from newsloom.storage import materialize_with_metric


class BufferingSink(NamedTuple):
    """Writes finalized results to ``output`` and buffers pending rows in ``held``.

    ``split`` receives all buffered and new rows, plus a watermark before which no more rows are expected: the maximum
    of the ``time`` column minus ``disorder``. It returns the finalized results (a DataFrame, or a load already staged
    for ``output``) and the rows to keep buffered.
    """

    output: Table
    held: Table
    time: str
    split: Callable[[DataFrame, Column], tuple[DataFrame | Load, DataFrame]]
    disorder: timedelta

    def store(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        df = batch_df.unionByName(self.held.read()) if self.held.exists() else batch_df
        df, max_event_time = materialize_with_metric(
            df, "held-and-new", F.max(self.time).cast("string")
        )
        self._settle(
            df, lit(max_event_time).cast("timestamp_ntz") - self.disorder, progress
        )

    def flush(self, writer: str) -> None:
        """Finalize all rows still buffered by ``writer`` once its input has ended."""
        if self.held.total():
            progress = WriterProgress(f"{writer}_flushed", self.held.position(writer))
            self._settle(self.held.read(), time_literal(datetime.max), progress)

    def _settle(
        self, df: DataFrame, watermark: Column, progress: WriterProgress
    ) -> None:
        results, pending_df = self.split(df, watermark)
        staged = results if isinstance(results, Load) else self.output.stage(results)
        # Publish before replacing the buffer, so a retry after a failure between the writes sees the same buffer.
        self.output.publish(staged, progress=progress)
        self.held.load(pending_df, "replace", progress)
        self.output.compact()
