"""Shared storage for small control files, working directories and intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.session import temporary_settings
from newsloom.tally import MetricsObserver

# Maximum concurrent file writers per task before Spark falls back to sorting the remaining rows by partition.
OPEN_FILES_PER_TASK = 8


class ListedFile(NamedTuple):
    """A file's fully qualified path and modification time in epoch milliseconds."""

    path: str
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip the file because of its name."""
        return self.path.rpartition("/")[2].startswith(
            ("_", ".")
        ) or self.path.endswith("._COPYING_")


class SharedPath:
    """A path on any Hadoop-compatible file system (HDFS, an object store or local disk)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def matches(self) -> list["SharedPath"]:
        """Expand the path as a glob and return the matching files and directories."""
        statuses = self._file_system.globStatus(self._hadoop_path) or []
        return [
            SharedPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def has_matches(self) -> bool:
        return bool(self._file_system.globStatus(self._hadoop_path))

    def files(self) -> list[ListedFile]:
        """List all files under the path recursively. A file path lists only itself."""
        iterator = self._file_system.listFiles(self._hadoop_path, True)
        files = []
        while iterator.hasNext():
            status = iterator.next()
            files.append(
                ListedFile(status.getPath().toString(), status.getModificationTime())
            )
        return files

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename the file or directory. Raises ``FileExistsError`` if the target exists or the rename fails."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def copy_to(self, target: "SharedPath") -> None:
        """Copy the file within or across file systems. Raises if the target exists."""
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        copy(
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
            False,
            False,
            hadoop_conf,
        )

    def delete(self) -> None:
        """Delete the path recursively. Only use this on paths that the current run generated and wrote."""
        self._file_system.delete(self._hadoop_path, True)

    def delete_on_exit(self) -> None:
        """Like ``delete``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing and renaming a temporary file. Raises if the file exists."""
        temp_path = SharedPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage without creating it."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    folder = SharedPath(spark, new_folder(spark, label))
    folder.make_folder()
    folder.delete_on_exit()
    return folder.path


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads from that copy.

    This truncates the lineage like ``checkpoint()``, but the copy is columnar and gives Spark accurate size statistics
    for planning downstream joins. The copy is deleted when the application exits.
    """
    return _write_and_read_back(
        df, SharedPath(df.sparkSession, new_folder(df.sparkSession, label))
    )


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``, computed in the same pass."""
    observer = MetricsObserver(df, metric)
    return materialize(observer.rows, label), *observer.values()


class IterationMaterializer:
    """Materializes each iteration's result and deletes the previous one.

    An iteration may depend on the immediately preceding result, but not on older ones.
    """

    def __init__(self, label: str):
        self._label = label
        self._latest: SharedPath | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, SharedPath(
            df.sparkSession, new_folder(df.sparkSession, self._label)
        )
        materialized_df = _write_and_read_back(df, self._latest)
        if previous:
            previous.delete()
        return materialized_df

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
        observer = MetricsObserver(df, metric)
        return self.store(observer.rows), *observer.values()


def _write_and_read_back(df: DataFrame, folder: SharedPath) -> DataFrame:
    df.write.parquet(folder.path)
    folder.delete_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories recursively, or return an empty DataFrame if ``paths`` is empty."""
    paths = list(paths)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.parquet(*paths)
        if paths
        else spark.range(0).select().to(schema.toNullable())
    )


def write_partitioned(df: DataFrame, path: str, partition_expr: Column) -> None:
    """Write ``df`` as Parquet, partitioned into ``part=<value>`` directories, in one pass. Raises if ``path`` exists."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)},
    ):
        df.withColumn("part", partition_expr).write.partitionBy("part").parquet(path)
