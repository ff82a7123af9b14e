from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from newsloom import tally
from newsloom.sinks import table as table_module
from newsloom.sinks.table import (
    LOAD_MODES,
    WriterProgress,
    TableExistsError,
    UnknownColumnsError,
)
from newsloom.sinks.warehouse import NoTargetError, Warehouse, choose_warehouse
from newsloom.storage import IterationMaterializer, materialize, shared_folder
from tests.tables import create_df, to_sorted_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, rows, "id bigint, name string")


@pytest.mark.parametrize("mode", LOAD_MODES)
def test_every_mode_creates_a_missing_table(table, things, mode):
    assert table.load(things((1, "a")), mode).row_count == 1
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_empty_load_creates_table_with_schema(table, things):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.load(things())
    assert (table.read().dtypes, table.total()) == (
        [("id", "bigint"), ("name", "string")],
        0,
    )


def test_rejected_load_writes_no_files(table, things):
    table.load(things())
    files = sorted(Path(table.path).rglob("*"))
    with pytest.raises(TableExistsError):
        table.load(things((2, "b")), "fail")
    with pytest.raises(UnknownColumnsError, match="colour"):
        table.load(things((2, "b")).withColumn("colour", lit("red")))
    with pytest.raises(ValueError, match="merge"):
        table.load(things((2, "b")), "merge")
    assert sorted(Path(table.path).rglob("*")) == files


def test_appended_columns_are_matched_by_name(table, things):
    table.load(things((1, "a")))
    table.load(things((2, "b")).select("name", "id"))
    table.load(things((3, "c")).select(col("id").cast("int")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, None)]


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_load_leaves_table_unchanged(spark, table, things, mode):
    table.load(things((1, "a")))
    failing_expr = when(col("id") < 99, "fine").otherwise(raise_error("disk on fire"))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk on fire"):
        table.load(
            spark.range(100, numPartitions=4).withColumn("name", failing_expr), mode
        )
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_table_can_be_overwritten_from_its_own_snapshot(table, things):
    table.load(things((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.load(snapshot_df.filter("id = 2").drop("name"), "replace")
    assert to_sorted_tuples(table.read()) == [(2,)]
    assert snapshot_df.count() == 2


def test_publish_rejects_rewrite_after_concurrent_replace(table, things):
    table.load(things((1, "a")))
    staged_rewrite = table.stage(table.read())
    stale_folders = table.folders()
    table.load(things((2, "b")), "replace")
    with pytest.raises(RuntimeError, match="Another writer"):
        table.publish(staged_rewrite, replacing=stale_folders)
    assert to_sorted_tuples(table.read()) == [(2, "b")]


def test_writer_progress_persists_and_makes_loads_idempotent(warehouse, table, things):
    table.load(things((1, "a")), progress=WriterProgress("nightly", 5))
    reopened_table = warehouse.table("silver", "things")
    assert (
        reopened_table.load(
            things((1, "a")), progress=WriterProgress("nightly", 5)
        ).row_count
        == 0
    )
    reopened_table.load(things((2, "b")), progress=WriterProgress("hourly", 1))
    assert (table.total(), table.position("nightly"), table.position("weekly")) == (
        2,
        5,
        None,
    )


def test_merging_loads_preserves_rows_and_progress(table, things):
    for batch_id in range(2):
        table.load(
            things((batch_id, "a")), progress=WriterProgress("nightly", batch_id)
        )
    table.load(table.read(), "replace")
    assert (len(table.folders()), table.total(), table.position("nightly")) == (1, 2, 1)


def test_compaction_merges_small_recent_loads_and_skips_large_old_load(
    table, things, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LOADS", 3)
    batches = [
        [(row_id, "a") for row_id in range(9)],
        [(1, "b")],
        [(1, "c"), (2, "b")],
        [(1, "d"), (3, "b")],
    ]
    for rows in batches:
        table.compact()
        table.publish(
            table.stage(things(*rows)),
            fold="SELECT id, max(name) AS name FROM {stored} GROUP BY id",
        )
    folders_before = table.folders()
    rows_before = to_sorted_tuples(table.read())
    table.compact()
    assert len(folders_before) == 4 and table.folders()[:-1] == folders_before[:1]
    assert to_sorted_tuples(table.read(table.folders()[1:])) == [
        (1, "d"),
        (2, "b"),
        (3, "b"),
    ]
    assert (to_sorted_tuples(table.read()), table.total()) == (rows_before, 9)


def test_warehouse_accepts_uri_as_root(spark, tmp_path, things):
    warehouse = Warehouse(spark, tmp_path.as_uri() + "/")
    warehouse.table(None, None).load(things((1, "a")))
    assert to_sorted_tuples(warehouse.table("default", "posts").read()) == [(1, "a")]


def test_tables_can_be_queried_in_sql(spark, warehouse, table, things):
    table.load(things((1, "a"), (2, "b")))
    warehouse.create_views()
    assert to_sorted_tuples(spark.sql("SELECT count(*) FROM silver_things")) == [(2,)]


def test_choose_warehouse_uses_preferred_then_fallback_or_raises(spark):
    assert choose_warehouse(spark, "/first", "/second")[0] == "preferred"
    assert choose_warehouse(spark, "", "/second")[0] == "fallback"
    with pytest.raises(NoTargetError):
        choose_warehouse(spark, None, None)


def test_materialize_writes_to_configured_checkpoint_dir(spark, things):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_folder(spark) in file
        for file in materialize(things((1, "a")), "copy").inputFiles()
    )


def test_iteration_materializer_deletes_previous_iteration_files(things):
    materializer = IterationMaterializer("doubling")
    first_df = materializer.store(things((1, "a")))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert all(map(Path.exists, files))
    assert materializer.store(first_df.union(first_df)).count() == 2 and not any(
        map(Path.exists, files)
    )


def test_metrics_are_recomputed_when_observation_times_out(things, monkeypatch):
    monkeypatch.setattr(tally, "PATIENCE_SECONDS", 0)
    assert tally.MetricsObserver(
        things((1, "a"), (2, "b")), count("*"), F.max("name")
    ).values() == (2, "b")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
