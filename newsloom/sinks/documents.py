"""JSON documents and named checkpoints, stored as UTF-8 JSON Lines with minimal escaping."""

import logging
import posixpath
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.storage import ListedFile

log = logging.getLogger(__name__)

# Checkpoint names for the two intermediate stages of a load.
EXTRACTED = "extracted_data"
TRANSFORMED = "transformed_data"

# Spark's default format truncates timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CHECKPOINT_OUTPUT_PATTERN = re.compile(
    r"_\d{8}_\d{6}/(part-[^/]*\.json|_[A-Z_]+|_temporary/.*)\Z"
)


def write_documents(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one JSON document per row, including null fields. Fails if the path already exists."""
    writer = df.write.options(ignoreNullFields=False, timestampNTZFormat=_TIME_FORMAT)
    writer.partitionBy(*partition_by).json(path, mode="errorifexists")


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON documents with an explicit schema, failing on malformed records instead of returning nulls."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_checkpoint(df: DataFrame, folder: str, name: str, run_time: datetime) -> str:
    """Write a checkpoint to ``<folder>/<name>_<yyyyMMdd_HHmmss>`` and return its path. Fails if it already exists."""
    path = f"{folder}/{name}_{run_time:%Y%m%d_%H%M%S}"
    write_documents(df, path)
    log.info("Wrote checkpoint %s", path)
    return path


def is_checkpoint_output_file(path: str) -> bool:
    """Return whether the file is part of the output of ``write_checkpoint`` rather than a standalone checkpoint."""
    return bool(_CHECKPOINT_OUTPUT_PATTERN.search(path))


def committed_part_files(files: Sequence[ListedFile]) -> list[str]:
    """Return the part file paths of checkpoints that have a ``_SUCCESS`` marker."""
    paths = [
        posixpath.split(file.path)
        for file in files
        if is_checkpoint_output_file(file.path)
    ]
    committed_folders = {folder for folder, name in paths if name == "_SUCCESS"}
    return [
        f"{folder}/{name}"
        for folder, name in paths
        if folder in committed_folders and name.startswith("part-")
    ]
