"""Plain-text checkpoints, with each value written verbatim to its own file.

Spark's text writer appends a trailing newline, so tasks write these files directly through Arrow.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from newsloom.storage import SharedPath, materialize

MAX_NAME_LENGTH = 100


def write_text_checkpoints(
    df: DataFrame, folder: str, run_time: datetime
) -> tuple[str, DataFrame]:
    """Write each ``text`` to ``<id>_<name>_<yyyyMMdd_HHmmss>.txt`` in a new subfolder to avoid overwriting files.

    Returns the subfolder path and a DataFrame with the file name (``saved_as``) and ``size_bytes`` for each ``id``.
    """
    subfolder = SharedPath(df.sparkSession, f"{folder}/texts-{uuid.uuid4().hex}")
    subfolder.make_folder()
    uri = quote(subfolder.qualified(), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            file_names, sizes = [], []
            for row in batch.to_pylist():
                sanitized_name = re.sub(
                    r"[^A-Za-z0-9.-]", "_", row["name"][:MAX_NAME_LENGTH]
                )
                file_names.append(
                    f"{row['id']}_{sanitized_name}_{run_time:%Y%m%d_%H%M%S}.txt"
                )
                with file_system.open_output_stream(f"{path}/{file_names[-1]}") as file:
                    sizes.append(file.write(row["text"].encode()))
            yield pa.record_batch(
                {"id": batch["id"], "saved_as": file_names, "size_bytes": sizes}
            )

    written_files = df.mapInArrow(
        write_partition, "id bigint, saved_as string, size_bytes bigint"
    )
    return subfolder.path, materialize(written_files, "saved-texts")
