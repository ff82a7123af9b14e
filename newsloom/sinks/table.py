"""A Parquet table with atomic commits.

Spark's native append can leave partial output, and its overwrite deletes the existing data first. Here each load is
written to its own folder and committed by listing it in a small numbered manifest in ``_versions``. A job that fails
midway therefore leaves the table unchanged, and a rewrite can read the table it replaces.

Upserts are merge-on-read: only the changes are appended. The table's merge query (``fold``), a SQL statement over
``{stored}``, resolves them on read and during compaction. Concurrent writers are not supported.
"""

import json
import logging
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.sinks.staging import OWN_LOADS, Load, stage, stage_parts
from newsloom.storage import SharedPath, read_folders

log = logging.getLogger(__name__)

LOAD_MODES = ("append", "replace", "fail")

# Compaction only runs once a table has more than this many loads.
MAX_LOADS = 16


class TableExistsError(RuntimeError):
    """Raised when a load in ``fail`` mode targets an existing table."""


class UnknownColumnsError(ValueError):
    """Raised when appended rows have columns that are not in the table schema."""


class WriterProgress(NamedTuple):
    """The offset of an incremental ``writer``, committed with the data to make loads idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class _Version:
    """The contents of a version file. A folder's row count is None only in memory, until it is lazily computed."""

    number: int = 0
    schema: dict | None = None
    rows_by_folder: dict[str, int | None] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    fold: str | None = None
    names: Sequence[str] = ()


class Table:
    def __init__(self, spark: SparkSession, path: str, names: Sequence[str] = ()):
        """Open the table at ``path``. For a warehouse table, ``names`` holds the schema name and table name."""
        self.spark = spark
        self.path = path
        self._versions = SharedPath(spark, f"{path}/_versions")
        version_numbers = [
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        ]
        self._known = (
            self._read_version(max(version_numbers)) if version_numbers else _Version()
        )
        self.names = tuple(names or self._known.names)

    def exists(self) -> bool:
        return self._latest().schema is not None

    def total(self) -> int:
        """Return the row count, using metadata instead of a scan unless the table has a merge query."""
        return (
            self.read().count()
            if self._latest().fold
            else sum(self._row_counts().values())
        )

    def position(self, writer: str) -> int | None:
        """Return the last offset committed by ``writer``."""
        return self._latest().positions.get(writer)

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        return StructType.fromJson(self._known.schema).toNullable()

    def folders(self) -> list[str]:
        """Return the current version's data folders, oldest first, relative to the table path."""
        return list(self._latest().rows_by_folder)

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given folders. Later loads do not affect the result."""
        stored = self._stored(self.folders() if folders is None else folders)
        return (
            self.spark.sql(self._known.fold, stored=stored)
            if self._known.fold
            else stored
        )

    def load(
        self,
        df: DataFrame,
        mode: str = "append",
        progress: WriterProgress | None = None,
    ) -> Load:
        """Write ``df`` using one of ``LOAD_MODES`` and return the inserted load. All modes create a missing table.

        Appends match columns by name: missing columns are filled with nulls and unknown columns are rejected.
        """
        require_load_mode(mode)
        if mode == "fail" and self.exists():
            raise TableExistsError(f"A table already exists at {self.path}")
        load = stage(df, self.path) if mode == "replace" else self.stage(df)
        is_committed = self.publish(
            load,
            replacing=self.folders() if mode == "replace" else (),
            progress=progress,
        )
        return load if is_committed else replace(load, row_count=0)

    def stage(self, df: DataFrame) -> Load:
        """Align ``df`` with the table schema and stage it without committing."""
        if self.exists():
            self._refuse_unknown(df.columns, self.schema().names)
            df = df.to(self.schema())
        return stage(df, self.path)

    def stage_parts(self, df: DataFrame, conditions: Sequence[Column]) -> list[Load]:
        """Stage one load per condition, without aligning ``df`` with the table schema."""
        return stage_parts(df, self.path, conditions)

    def publish(
        self,
        *loads: Load,
        replacing: Collection[str] = (),
        progress: WriterProgress | None = None,
        fold: str | None = None,
    ) -> bool:
        """Atomically commit staged loads in place of the ``replacing`` folders.

        A commit that sets a merge query (``fold``) may add the columns the query needs. Returns False without
        modifying the table if the writer's committed offset is already at or past ``progress``.
        """
        latest = self._latest()
        positions = dict(latest.positions)
        if progress:
            if (
                progress.writer in positions
                and progress.position <= positions[progress.writer]
            ):
                log.info("%s already holds %s", self.path, progress)
                return False
            positions[progress.writer] = progress.position

        if not set(replacing) <= set(latest.rows_by_folder):
            raise RuntimeError(f"Another writer has rewritten the table at {self.path}")
        retained = {
            folder: count
            for folder, count in self._row_counts().items()
            if folder not in replacing
        }
        added = {
            posixpath.relpath(load.path, self.path): load.row_count
            for load in loads
            if load.row_count
        }

        schema = loads[0].schema
        columns = typed_columns(loads[0].schema)
        has_all_columns = self.exists() and set(typed_columns(self.schema())) <= set(
            columns
        )
        if retained and not (fold and has_all_columns):
            self._refuse_unknown(columns, typed_columns(self.schema()))
            schema = self.schema()
        fold = fold or (latest.fold if retained or has_all_columns else None)

        version = _Version(
            latest.number + 1,
            schema.jsonValue(),
            retained | added,
            positions,
            fold,
            self.names,
        )
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self._known = version
        log.info(
            "%s: %d rows written, %d stored",
            self.path,
            sum(added.values()),
            sum(self._row_counts().values()),
        )
        return True

    def adopt(self, path: str, schema: StructType, progress: WriterProgress) -> None:
        """Register an externally committed folder in memory. The next commit persists it in the version file."""
        latest = self._latest()
        self._known = replace(
            latest,
            schema=latest.schema or schema.jsonValue(),
            rows_by_folder=latest.rows_by_folder
            | {posixpath.relpath(path, self.path): None},
            positions=latest.positions | dict([progress]),
        )

    def compact(self) -> None:
        """Compact loads once they exceed ``MAX_LOADS``, skipping old loads larger than all later ones combined.

        This limits write amplification: a large load is only rewritten once at least as many rows have been added.
        """
        folders = self.folders()
        counts = list(self._row_counts().values())
        if len(folders) > MAX_LOADS:
            eligible_indices = (
                index
                for index in range(MAX_LOADS)
                if counts[index] <= sum(counts[index + 1 :])
            )
            folders_to_compact = folders[next(eligible_indices, MAX_LOADS - 1) :]
            self.publish(
                self.stage(self.read(folders_to_compact)), replacing=folders_to_compact
            )

    def discard_replaced(self) -> list[str]:
        """Delete this run's unreferenced load folders to purge their rows, and return those left by other runs.

        Folders from other runs are only reported, since readers may still be using them.
        """
        root = SharedPath(self.spark, self.path)
        referenced = {folder.split("/")[0] for folder in self.folders()}
        unreferenced = [
            name
            for name in root.names()
            if name.startswith("load-") and name not in referenced
        ]
        for name in unreferenced:
            if name.startswith(OWN_LOADS):
                (root / name).delete()
        orphan_paths = [
            f"{self.path}/{name}"
            for name in unreferenced
            if not name.startswith(OWN_LOADS)
        ]
        if orphan_paths:
            log.warning(
                "These folders hold replaced rows and are for you to remove: %s",
                ", ".join(orphan_paths),
            )
        return orphan_paths

    def _stored(self, folders: Collection[str]) -> DataFrame:
        return read_folders(
            self.spark, (f"{self.path}/{folder}" for folder in folders), self.schema()
        )

    def _row_counts(self) -> dict[str, int]:
        counts = self._latest().rows_by_folder
        counts.update(
            {
                folder: self._stored([folder]).count()
                for folder, count in counts.items()
                if count is None
            }
        )
        return counts

    def _refuse_unknown(self, columns: Sequence[str], known: Sequence[str]) -> None:
        unknown_columns = sorted(set(columns) - set(known))
        if unknown_columns:
            raise UnknownColumnsError(
                f"The table at {self.path} has no columns {unknown_columns}"
            )

    def _latest(self) -> _Version:
        while self._version_file(self._known.number + 1).exists():
            self._known = self._read_version(self._known.number + 1)
        return self._known

    def _read_version(self, number: int) -> _Version:
        return _Version(**json.loads(self._version_file(number).read_text()))

    def _version_file(self, number: int) -> SharedPath:
        return self._versions / f"{number:010d}.json"


def require_load_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown load mode {mode!r}; choose from {LOAD_MODES}")


def typed_columns(schema: StructType) -> list[str]:
    return [column.simpleString() for column in schema]
