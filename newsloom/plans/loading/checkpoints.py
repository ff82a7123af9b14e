"""Write and read checkpoints, and resume interrupted loads from them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from newsloom.operators.cleaning import TITLE_METRIC_COLUMNS
from newsloom.operators.documents import (
    BARE_LIST,
    article_fields,
    is_readable,
    list_size,
    parse_documents,
)
from newsloom.operators.validation import is_valid
from newsloom.plans.loading.recovery import CheckpointedLoads
from newsloom.plans.loading.steps import (
    build_audited_silver_rows,
    parse_and_validate_files,
    stage_and_split_audits,
)
from newsloom.schemas import ARTICLE, ARTICLE_TYPE, SESSION_HEADER
from newsloom.sinks.documents import EXTRACTED, read_documents, write_checkpoint
from newsloom.sinks.intake import IngestionLedger
from newsloom.sinks.texts import write_text_checkpoints
from newsloom.sinks.warehouse import (
    ARTICLES_TABLE,
    OPERATIONS_SCHEMA,
    SILVER_SCHEMA,
    Warehouse,
)
from newsloom.sources.files import (
    UNKNOWN_SITE,
    read_checkpoint_files,
    read_multipart_checkpoints,
)
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import as_glob, new_folder

log = logging.getLogger(__name__)

NO_CHECKPOINT = "no_readable_checkpoint"

_EXTRACTION_FILE_NAME = rf"\A{EXTRACTED}_\d{{8}}_\d{{6}}\.json\z"


def checkpoint_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    name: str = EXTRACTED,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the feed to a JSON checkpoint identified by ``name`` and the run time, then read it back."""
    records = read_table(spark, data_dir, "article_records")
    path = write_checkpoint(
        records,
        output_dir or new_folder(spark, "checkpoints"),
        name,
        run_time or datetime.now(),
    )
    return read_documents(spark, path, records.schema)


def save_text_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each non-JSON file in ``checkpoint_files`` to its own plain-text checkpoint, then read it back."""
    is_text = col("payload").isNotNull() & ~col("file_name").endswith(".json")
    text_files = read_table(spark, data_dir, "checkpoint_files").filter(is_text)
    texts = text_files.select("checkpoint_id", "file_name", "payload").toDF(
        "id", "name", "text"
    )
    checkpoint_dir = output_dir or new_folder(spark, "checkpoints")
    path, saved = write_text_checkpoints(
        texts, checkpoint_dir, run_time or datetime.now()
    )

    restored = read_checkpoint_files(spark, data_dir, as_glob(path)).select(
        "file_name", "payload"
    )
    restored = saved.withColumnRenamed("id", "checkpoint_id").join(
        restored.toDF("saved_as", "data"), "saved_as"
    )
    return text_files.join(restored, "checkpoint_id").select(
        "checkpoint_id", "folder", "file_name", "data", "size_bytes"
    )


def read_checkpoints(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Read checkpoint files, parsing ``.json`` files into records and returning others as raw text in ``data``.

    Empty and unreadable files each produce one row, flagged in ``kind``. If ``source`` is set, that directory is read
    instead of the landed table, including both standalone files and multipart checkpoints written by jobs.
    """
    files = read_checkpoint_files(spark, data_dir, source)
    is_json = col("file_name").endswith(".json")
    if source:
        files = files.unionByName(read_multipart_checkpoints(spark, source))
    files = files.select(
        "checkpoint_id",
        when(is_json, col("payload")).alias("payload"),
        when(~is_json, col("payload")).alias("data"),
    )
    kind = (
        when(col("data").isNotNull(), "text")
        .when(~is_readable(), "unreadable")
        .when(list_size("records") == 0, "empty")
        .otherwise("record")
    )
    documents = parse_documents(files, ARTICLE_TYPE).withColumn("kind", kind)
    return documents.select(
        "*", posexplode_outer("records").alias("pos", "record")
    ).select(
        "checkpoint_id",
        zeroifnull("pos").cast("bigint").alias("pos"),
        "kind",
        *article_fields("record"),
        "data",
    )


def resume_from_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None,
    site_id: int = UNKNOWN_SITE,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Resume each interrupted load from its folder's latest readable extraction checkpoint and return the new rows.

    Truncated checkpoints are skipped. If a checkpoint fails validation, there is no fallback to older ones, since they
    are stale. Folders that could not be resumed are recorded in ``operations.unresumed_folders`` with the reason, and
    resumed folders are never reloaded. If ``source`` is set, that directory is read instead of the landed table, and
    loads that ``warehouse_load`` checkpointed there are also resumed, each from its latest saved stage.
    """
    warehouse = Warehouse(spark, output_dir)
    sites = read_sites(spark, data_dir)
    target = warehouse.table(schema, table)
    unresumed_table = warehouse.table(OPERATIONS_SCHEMA, "unresumed_folders")
    ledger = IngestionLedger(target, "resumed_folders", "folder")
    checkpoints = _latest_extracts(
        ledger.new(read_checkpoint_files(spark, data_dir, source, site_id))
    )
    articles, audits = stage_and_split_audits(
        build_audited_silver_rows(checkpoints, sites, run_time, "folder"), target
    )

    audits = audits.select("folder", col("file_id").alias("checkpoint_id"), "status")
    failure_count = unresumed_table.load(audits.filter(~is_valid())).row_count
    if failure_count:
        log.warning(
            "Could not resume %d folders; the reasons are in %s",
            failure_count,
            unresumed_table.path,
        )
    ledger.publish(
        articles.without("folder"), ledger.receipts.stage(audits.filter(is_valid()))
    )

    resumed = articles.read()
    recovered_loads = (
        CheckpointedLoads(warehouse, target, sites).recover(source, run_time)
        if source
        else {}
    )
    for path, load in recovered_loads.items():
        resumed = resumed.unionByName(
            load.read().withColumn("folder", lit(path)), allowMissingColumns=True
        )
    return resumed.select(
        "folder",
        "pos",
        col("file_id").alias("checkpoint_id"),
        *ARTICLE.fields,
        *TITLE_METRIC_COLUMNS,
    )


def _latest_extracts(files: DataFrame) -> DataFrame:
    """Return each folder's latest readable extraction checkpoint as a checked document, with its ID as ``file_id``."""
    files = files.withColumn(
        "payload", when(col("file_name").rlike(_EXTRACTION_FILE_NAME), col("payload"))
    )
    document = struct(
        "file_id", "site_id", *SESSION_HEADER, "status", "missing_columns", "records"
    )
    sort_key = when(col("shape") == BARE_LIST, struct("file_name", "file_id"))
    return (
        parse_and_validate_files(files.withColumnRenamed("checkpoint_id", "file_id"))
        .groupBy("folder")
        .agg(max_by(document, sort_key).alias("newest"))
        .select("folder", "newest.*")
        .fillna({"status": NO_CHECKPOINT})
    )
