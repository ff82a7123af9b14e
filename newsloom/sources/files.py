"""Read raw files with the same schemas as the landed tables, so that every job can use either source."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from newsloom.sinks.documents import is_checkpoint_output_file, committed_part_files
from newsloom.sources.tables import read_table
from newsloom.storage import ListedFile, SharedPath, as_glob, new_folder

# Sentinel site ID for files of unknown origin. Their articles get no default source.
UNKNOWN_SITE = -1


def read_session_files(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    site_id: int = UNKNOWN_SITE,
) -> DataFrame:
    """Read the landed ``session_files`` table or, if given, the JSON files at ``source`` tagged with ``site_id``."""
    if source is None:
        return read_table(spark, data_dir, "session_files")
    return read_raw_files(spark, source, site_id)


def read_raw_files(
    spark: SparkSession, source: str, site_id: int = UNKNOWN_SITE
) -> DataFrame:
    """Read one row per file under a path or glob, including empty and hidden files. Redelivered files get a new ID."""
    return _read_whole_files(spark, list_files(spark, source)).select(
        xxhash64("file_path", "modified").alias("file_id"),
        lit(site_id).cast("bigint").alias("site_id"),
        "file_path",
        timestamp_millis("modified").cast("timestamp_ntz").alias("landed_at"),
        "payload",
    )


def read_checkpoint_files(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    site_id: int = UNKNOWN_SITE,
) -> DataFrame:
    """Read the landed ``checkpoint_files`` table or, if given, the single-file checkpoints at ``source``."""
    if source is None:
        return read_table(spark, data_dir, "checkpoint_files")
    files = _read_whole_files(
        spark,
        [
            file
            for file in list_files(spark, source)
            if not is_checkpoint_output_file(file.path)
        ],
    )
    return _as_checkpoints(files, xxhash64("file_path", "modified"), site_id)


def read_multipart_checkpoints(spark: SparkSession, source: str) -> DataFrame:
    """Read the committed multipart checkpoints under ``source`` using the ``checkpoint_files`` schema.

    Each line is treated as a file: envelopes are kept as is, and other records are wrapped in a single-element array.
    """
    lines = _read_text(
        spark, committed_part_files(list_files(spark, source)), whole=False
    )
    is_envelope = array_contains(json_object_keys("payload"), "articles")
    document = when(is_envelope, col("payload")).otherwise(
        concat(lit("["), "payload", lit("]"))
    )
    line_id = xxhash64("file_path", monotonically_increasing_id())
    return _as_checkpoints(lines.withColumn("payload", document), line_id, UNKNOWN_SITE)


def list_files(spark: SparkSession, source: str) -> list[ListedFile]:
    """List all files under a path or glob. Like Spark's readers, raises ``AnalysisException`` if nothing matches."""
    matches = SharedPath(spark, source).matches()
    if not matches:
        raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {source}")
    return [file for match in matches for file in match.files()]


def _read_whole_files(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Return the ``file_path``, ``modified`` time and ``payload`` of each file.

    Spark returns no row for empty files and skips hidden files (names starting with ``_`` or a dot). To include them,
    rows are built from the file listing, and the few hidden files are read from temporary copies.
    """
    read_paths = [
        _copy_hidden_file(spark, file.path) if file.is_hidden else file.path
        for file in files
    ]
    schema = pa.schema(
        {"file_path": pa.string(), "modified": pa.int64(), "read_from": pa.string()}
    )
    listing = pa.table(
        [[file.path for file in files], [file.modified for file in files], read_paths],
        schema,
    )
    payloads = _read_text(spark, read_paths, whole=True).withColumnRenamed(
        "file_path", "read_from"
    )
    return (
        spark.createDataFrame(listing)
        .join(payloads, "read_from", "left")
        .fillna({"payload": ""})
        .drop("read_from")
    )


def _copy_hidden_file(spark: SparkSession, path: str) -> str:
    temp_path = SharedPath(spark, new_folder(spark, "hidden-file"))
    SharedPath(spark, path).copy_to(temp_path)
    temp_path.delete_on_exit()
    return temp_path.files()[0].path


def _read_text(spark: SparkSession, paths: Sequence[str], whole: bool) -> DataFrame:
    df = spark.read.text(list(map(as_glob, paths)), wholetext=whole)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return df.select(regexp_replace(path, r"\A(\w+):///", "$1:/"), "value").toDF(
        "file_path", "payload"
    )


def _as_checkpoints(files: DataFrame, checkpoint_id: Column, site_id: int) -> DataFrame:
    return files.select(
        checkpoint_id.alias("checkpoint_id"),
        lit(site_id).cast("bigint").alias("site_id"),
        regexp_replace("file_path", r"/[^/]*\z", "").alias("folder"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "payload",
    )
