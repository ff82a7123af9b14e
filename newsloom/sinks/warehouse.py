"""A file-based warehouse of tables, addressed by schema and table name."""

import hashlib
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from newsloom.sinks.table import WriterProgress, Table
from newsloom.storage import SharedPath, new_folder

# The target for article loads, and the defaults for requests that omit a schema or table.
SILVER_SCHEMA = "silver"
ARTICLES_TABLE = "articles"
DEFAULT_SCHEMA = "default"
DEFAULT_TABLE = "posts"

# Schema for operational data: load metrics, logs and rejected input.
OPERATIONS_SCHEMA = "operations"

# Schema for archived copies of landed tables, which retention and takedown jobs rewrite.
ARCHIVE_SCHEMA = "archive"

# In a multi-table (routed) load, each row includes its target table and load number.
TARGET_COLUMNS = ["schema_name", "table_name"]
LOAD_NUMBER = "routed_load"
ROUTED = "routed"

# Prefix for folders that are not schemas. This character is escaped in schema names.
_RESERVED = "@"

# File systems limit names to 255 bytes.
_MAX_FOLDER_NAME_LENGTH = 200


class NoTargetError(ValueError):
    """Raised when neither a preferred nor a fallback warehouse is configured."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create an empty one in the shared folder if ``root`` is omitted."""
        self.spark = spark
        self.root = root or new_folder(spark, "warehouse")
        self.routed = Table(spark, f"{self.root}/{_RESERVED}{ROUTED}")

    def table(self, schema: str | None, name: str | None) -> Table:
        """Open a table, including its partitions from all committed routed loads."""
        names = schema or DEFAULT_SCHEMA, name or DEFAULT_TABLE
        table = Table(
            self.spark, "/".join([self.root, *map(_escape_folder_name, names)]), names
        )
        partition_key = "t" + "".join(
            hashlib.sha256(name.encode()).hexdigest() for name in names
        )
        offset = table.position(ROUTED) or 0
        for load_number, folder in enumerate(
            self.routed.folders()[offset:], start=offset + 1
        ):
            partition = SharedPath(
                self.spark, f"{self.routed.path}/{folder}/part={partition_key}"
            )
            if partition.exists():
                columns = [
                    column
                    for column in self.routed.schema()
                    if column.name not in (*TARGET_COLUMNS, LOAD_NUMBER)
                ]
                table.adopt(
                    partition.path,
                    StructType(columns),
                    WriterProgress(ROUTED, load_number),
                )
        return table

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all tables in the warehouse, keyed by schema and table name."""
        root = SharedPath(self.spark, self.root)
        schemas = (
            schema for schema in root.names() if not schema.startswith(_RESERVED)
        )
        folders = (
            f"{self.root}/{schema}/{name}"
            for schema in schemas
            for name in (root / schema).names()
        )
        identifiers = {Table(self.spark, folder).names for folder in folders} - {()}
        if self.routed.exists():
            identifiers.update(
                map(
                    tuple,
                    self.routed.read()
                    .select(TARGET_COLUMNS)
                    .distinct()
                    .toLocalIterator(),
                )
            )
        return {
            identifier: self.table(*identifier) for identifier in sorted(identifiers)
        }

    def create_views(self) -> None:
        """Register a snapshot of each table as the temporary view ``<schema>_<name>`` for use in ``spark.sql``."""
        for (schema, name), table in self.tables().items():
            table.read().createOrReplaceTempView(
                f"`{_escape_folder_name(f'{schema}_{name}')}`"
            )

    def folder(self, purpose: str, name: str | None = None) -> str:
        """Return a warehouse path for files not tied to a single table, generating a unique name if none is given."""
        return f"{self.root}/{_RESERVED}{purpose}/{_escape_folder_name(name or f'load-{uuid.uuid4().hex}')}"


def choose_warehouse(
    spark: SparkSession, preferred: str | None, fallback: str | None
) -> tuple[str, Warehouse]:
    """Return ``(label, warehouse)`` for the preferred warehouse if configured, otherwise for the fallback.

    The target is chosen before any write, since falling back after a failed write could load rows into both.
    """
    if preferred:
        return "preferred", Warehouse(spark, preferred)
    if fallback:
        return "fallback", Warehouse(spark, fallback)
    raise NoTargetError("Configure a preferred or a fallback warehouse")


def _escape_folder_name(name: str) -> str:
    """Escape a possibly untrusted name to prevent path traversal and glob expansion, hashing it if too long."""
    escaped = quote(name, safe="").replace(".", "%2E")
    return (
        escaped
        if len(escaped) <= _MAX_FOLDER_NAME_LENGTH
        else hashlib.sha256(name.encode()).hexdigest()
    )
