"""Stage data as Parquet before it is committed to a table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when
from pyspark.sql.types import StructType

from newsloom.storage import read_folders, write_partitioned
from newsloom.tally import MetricsObserver

# Prefix that distinguishes this process's staging folders from those of other runs.
OWN_LOADS = f"load-{uuid.uuid4().hex[:16]}-"


@dataclass(frozen=True)
class Load:
    """A folder of staged rows. The folder may not exist if the load is empty."""

    spark: SparkSession
    path: str
    row_count: int
    schema: StructType

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, [self.path] if self.row_count else [], self.schema
        )

    def without(self, *columns: str) -> "Load":
        """Return a copy with ``columns`` dropped from the schema, without rewriting the files."""
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name not in columns]
            ),
        )


def stage(df: DataFrame, parent: str) -> Load:
    """Write ``df`` to a new folder under ``parent``, counting rows during the write."""
    path = _new_staging_path(parent)
    observer = MetricsObserver(df, F.count("*"))
    observer.rows.write.parquet(path)
    return Load(df.sparkSession, path, *observer.values(), df.schema)


def stage_parts(df: DataFrame, parent: str, conditions: Sequence[Column]) -> list[Load]:
    """Stage one load per condition, evaluating ``df`` only once. Each row must match exactly one condition."""
    path = _new_staging_path(parent)
    observer = MetricsObserver(df, *map(count_if, conditions))
    write_partitioned(
        observer.rows,
        path,
        coalesce(*(when(cond, str(i)) for i, cond in enumerate(conditions))),
    )
    counts = enumerate(observer.values())
    return [
        Load(df.sparkSession, f"{path}/part={i}", count, df.schema)
        for i, count in counts
    ]


def stage_partitioned(df: DataFrame, parent: str, partition_key: Column) -> Load:
    """Stage one load in ``part=<value>`` partitions, rebalanced so that only large partitions span multiple files."""
    path = _new_staging_path(parent)
    observer = MetricsObserver(
        df.withColumn("part", partition_key).hint("rebalance", "part"), F.count("*")
    )
    write_partitioned(observer.rows, path, col("part"))
    return Load(df.sparkSession, path, *observer.values(), df.schema)


def _new_staging_path(parent: str) -> str:
    return f"{parent}/{OWN_LOADS}{uuid.uuid4().hex[:16]}"
