"""Track which files, records or runs an incremental load has ingested, regardless of arrival order."""

from pyspark.sql import Column, DataFrame

from newsloom.sinks.staging import Load
from newsloom.sinks.table import WriterProgress, Table


class IngestionLedger:
    """An incremental load's ledger, stored under its target table, with one row (*receipt*) per ingested ``key``.

    A batch's receipts are committed first, but only take effect once its data is committed to the target table.
    Receipts left by an incomplete batch are replaced by those of the next batch.
    """

    def __init__(self, table: Table, name: str, key: str):
        self.table = table
        self.key = key
        self._name = name
        self.receipts = Table(table.spark, f"{table.path}/receipts/{name}")

    def taken(self) -> DataFrame | None:
        """Return the receipts of all committed batches, or None if the receipts table does not exist yet."""
        return (
            self.receipts.read(self._finished_folders())
            if self.receipts.exists()
            else None
        )

    def new(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return rows whose key has not been ingested. The ``among`` predicate prunes irrelevant receipts."""
        ingested = self.taken()
        if ingested is None:
            return df
        return df.join(
            ingested if among is None else ingested.filter(among), self.key, "left_anti"
        ).select(df.columns)

    def publish(self, load: Load, receipts: Load, fold: str | None = None) -> None:
        """Commit a batch's staged data and receipts. An empty batch only creates the tables."""
        progress, stale_folders = None, []
        if receipts.row_count:
            progress = WriterProgress(
                self._name, (self.table.position(self._name) or 0) + 1
            )
            stale_folders = self.receipts.folders()[len(self._finished_folders()) :]
        self.receipts.publish(
            receipts,
            replacing=stale_folders,
            progress=None if stale_folders else progress,
        )
        self.table.publish(load, progress=progress, fold=fold)
        if progress:
            self.receipts.compact()

    def _finished_folders(self) -> list[str]:
        has_incomplete_batch = self.receipts.position(
            self._name
        ) != self.table.position(self._name)
        return self.receipts.folders()[: -1 if has_incomplete_batch else None]
