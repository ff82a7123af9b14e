"""Checkpointing between the stages of a full load, and recovery of interrupted loads.

The extract checkpoint holds one JSON envelope per file with its raw records; the transform checkpoint holds the silver
rows. Each is marked with its load id once it is complete. The silver table's ingestion ledger records every committed
load, so each load commits exactly once, either in its original run or during recovery.
"""

import logging
import posixpath
import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit

from newsloom.functions.times import time_literal
from newsloom.operators.documents import ALL_KEYS
from newsloom.operators.validation import check_documents
from newsloom.plans.loading.steps import (
    LoadStopped,
    build_audited_silver_rows,
    parse_and_validate_files,
    file_audit_struct,
    report_files,
    build_silver_rows,
    stage_and_split_audits,
)
from newsloom.schemas import SESSION_HEADER
from newsloom.sinks.documents import (
    EXTRACTED,
    TRANSFORMED,
    read_documents,
    write_checkpoint,
)
from newsloom.sinks.intake import IngestionLedger
from newsloom.sinks.metrics import emit_metrics
from newsloom.sinks.staging import Load
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import ARTICLES_TABLE, SILVER_SCHEMA, Warehouse
from newsloom.sources.files import list_files
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import SharedPath, new_folder

log = logging.getLogger(__name__)

DRILL_CUTOFFS = (datetime(2025, 3, 24), datetime(2025, 4, 14))

_LOAD_ID_FILE = "_LOAD_ID"
_EXTRACT_SCHEMA = f"""
    file_id bigint, site_id bigint, shape string, session_id string, timestamp string, articles_count bigint,
    articles array<{ALL_KEYS}>"""


class CheckpointedLoads:
    """Runs full loads into one table and resumes interrupted loads from their checkpoints."""

    def __init__(self, warehouse: Warehouse, target: Table, sites: DataFrame):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._target = target
        self._sites = sites
        self._intake = IngestionLedger(target, "checkpointed_loads", "load_id")

    def load(
        self,
        documents: DataFrame,
        checkpoint_dir: str,
        run_time: datetime,
        stop_after: str | None = None,
    ) -> Load:
        """Load validated documents, checkpointing both stages. For a recovery drill, stop after stage ``stop_after``."""
        load_id = uuid.uuid4().hex

        def save_checkpoint(stage: str, df: DataFrame) -> str:
            path = write_checkpoint(df, checkpoint_dir, stage, run_time)
            SharedPath(self._spark, f"{path}/{_LOAD_ID_FILE}").create_text(load_id)
            if stage == stop_after:
                raise LoadStopped(f"Stopped after saving {path}")
            return path

        envelopes = documents.select(
            "file_id",
            "site_id",
            "shape",
            *SESSION_HEADER,
            col("records").alias("articles"),
        )
        articles, audits = self._transform(
            save_checkpoint(EXTRACTED, envelopes), run_time
        )
        save_checkpoint(TRANSFORMED, articles.read())
        return self._finish(load_id, articles, audits, recovered_from=None)

    def recover(
        self, checkpoint_dir: str, run_time: datetime | None = None
    ) -> dict[str, Load]:
        """Resume every unfinished load from its latest checkpoint; return the loads keyed by checkpoint path."""
        checkpoints: dict[str, dict[str, str]] = {}
        for file in sorted(list_files(self._spark, checkpoint_dir)):
            path, name = posixpath.split(file.path)
            if name == _LOAD_ID_FILE:
                stage = (
                    TRANSFORMED
                    if posixpath.basename(path).startswith(TRANSFORMED)
                    else EXTRACTED
                )
                checkpoints.setdefault(
                    SharedPath(self._spark, file.path).read_text(), {}
                )[stage] = path

        if (finished := self.finished()) is not None:
            for (load_id,) in (
                finished.filter(col("load_id").isin(*checkpoints))
                .select("load_id")
                .distinct()
                .collect()
            ):
                del checkpoints[load_id]
        return dict(
            self._recover(load_id, paths, run_time)
            for load_id, paths in checkpoints.items()
        )

    def finished(self) -> DataFrame | None:
        """Return the ``load_id``, ``file_id`` and ``recovered_from`` stage of each file in the finished loads."""
        return self._intake.taken()

    def _recover(
        self, load_id: str, paths: dict[str, str], run_time: datetime | None
    ) -> tuple[str, Load]:
        if TRANSFORMED in paths:
            stage = TRANSFORMED
            extract = self._read_extract(paths[EXTRACTED])
            rows = read_documents(
                self._spark,
                paths[stage],
                build_silver_rows(extract, self._sites, run_time).schema,
            )
            articles = self._target.stage(rows)
            audits = extract.select(inline(array(file_audit_struct())))
        else:
            stage, (articles, audits) = EXTRACTED, self._transform(
                paths[EXTRACTED], run_time
            )
        log.info("Recovering %d rows from %s", articles.row_count, paths[stage])
        return paths[stage], self._finish(
            load_id, articles, audits, recovered_from=stage
        )

    def _read_extract(self, path: str) -> DataFrame:
        envelopes = read_documents(self._spark, path, _EXTRACT_SCHEMA)
        return check_documents(envelopes.withColumnRenamed("articles", "records"))

    def _transform(
        self, extract_path: str, run_time: datetime | None
    ) -> tuple[Load, DataFrame]:
        rows = build_audited_silver_rows(
            self._read_extract(extract_path), self._sites, run_time
        )
        return stage_and_split_audits(rows, self._target)

    def _finish(
        self,
        load_id: str,
        articles: Load,
        audits: DataFrame,
        recovered_from: str | None,
    ) -> Load:
        counts = report_files(audits, articles, self._warehouse)
        load_metadata = {
            "load_id": lit(load_id),
            "recovered_from": lit(recovered_from).cast("string"),
        }
        self._intake.publish(
            articles,
            self._intake.receipts.stage(
                audits.select("file_id").withColumns(load_metadata)
            ),
        )
        emit_metrics(self._warehouse, counts)
        return articles


def load_checkpoint_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    cutoffs: Sequence[datetime] = DRILL_CUTOFFS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run a recovery drill: interrupt two of three full loads at a checkpoint, resume them, and return the table.

    The two ``cutoffs`` split the landed files among the loads. The first load completes, the second stops after its
    transform checkpoint, and the third after its extract checkpoint. ``recovered_from`` names each row's source stage.
    To recover real loads, use ``resume_from_checkpoints`` with their checkpoint directory as its source.
    """
    warehouse = Warehouse(spark, output_dir)
    checkpoint_dir = checkpoint_dir or new_folder(spark, "checkpoints")
    target = warehouse.table(schema, table)
    files = read_table(spark, data_dir, "session_files")
    loader = CheckpointedLoads(warehouse, target, read_sites(spark, data_dir))
    time_ranges = pairwise(map(time_literal, [datetime.min, *cutoffs, datetime.max]))
    for (start, end), stop_after in zip(
        time_ranges, [None, TRANSFORMED, EXTRACTED], strict=True
    ):
        documents = parse_and_validate_files(
            files.filter((start <= col("landed_at")) & (col("landed_at") < end))
        )
        try:
            loader.load(
                documents,
                f"{checkpoint_dir}/{uuid.uuid4().hex}",
                run_time or datetime.now(),
                stop_after,
            )
        except LoadStopped as exc:
            log.info("%s", exc)

    loader.recover(checkpoint_dir, run_time)
    recovery_stages = (
        loader.finished()
        .groupBy("file_id")
        .agg(F.max("recovered_from").alias("recovered_from"))
    )
    return (
        target.read()
        .join(recovery_stages, "file_id", "left")
        .drop("site_id", "processed_at")
    )
