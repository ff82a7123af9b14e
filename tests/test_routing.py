"""Test routing for runs that specify their own target tables."""

import pytest

from newsloom.plans.loading.silver import warehouse_load
from newsloom.plans.runs.loads import (
    flow_run_metrics,
    hybrid_run_load,
    routed_table_counts,
)
from newsloom.sinks.routing import stage_routed
from newsloom.sinks.table import UnknownColumnsError
from newsloom.sinks.warehouse import Warehouse
from tests.tables import article, create_df, run, session_file, to_sorted_tuples

FILES = [session_file(1, [article(), article()])]
SILVER_TARGET = {"target_schema": "silver", "target_table": "articles"}


def test_routed_runs_are_idempotent_in_table_shared_with_direct_loads(
    spark, land, warehouse
):
    def route_runs(*run_ids):
        data_dir = land(
            session_files=FILES,
            flow_runs=[
                run(run_id, 1, row_limit=1, **SILVER_TARGET) for run_id in run_ids
            ],
        )
        [(*_, run_count, routed_count, total_count)] = to_sorted_tuples(
            routed_table_counts(spark, data_dir, output_dir=warehouse.root)
        )
        table = warehouse.table("silver", "articles")
        assert total_count == table.total() == table.read().count()
        return run_count, routed_count, total_count

    warehouse_load(spark, land(session_files=FILES), output_dir=warehouse.root)
    assert route_runs(1) == route_runs(1) == (1, 1, 3)
    warehouse_load(spark, land(session_files=FILES), output_dir=warehouse.root)
    assert route_runs(1, 2) == (2, 2, 6)


def test_flow_run_metrics_appends_to_full_load_table(spark, land, warehouse):
    data_dir = land(session_files=FILES, flow_runs=[run(1, 1)])
    warehouse_load(spark, data_dir, output_dir=warehouse.root)
    flow_run_metrics(spark, data_dir, output_dir=warehouse.root, table="articles")
    assert warehouse.table("silver", "articles").read().count() == 4


def test_replace_mode_overwrites_routed_rows(spark, warehouse):
    df = create_df(
        spark,
        [("silver", "things", 1)],
        "schema_name string, table_name string, id bigint",
    )
    warehouse.routed.publish(stage_routed(warehouse, df))
    warehouse.table("silver", "things").load(spark.range(5, 6), "replace")
    assert to_sorted_tuples(warehouse.table("silver", "things").read()) == [(5,)]


def test_schema_mismatch_in_one_target_leaves_both_warehouses_unchanged(
    spark, land, warehouse
):
    warehouse.table("silver", "articles").load(spark.range(1))
    data_dir = land(
        session_files=FILES,
        flow_runs=[run(1, 1, use_hybrid=True), run(2, 1), run(3, 1, **SILVER_TARGET)],
    )
    preferred_warehouse = Warehouse(spark)
    with pytest.raises(UnknownColumnsError, match="silver.articles"):
        hybrid_run_load(
            spark,
            data_dir,
            preferred_dir=preferred_warehouse.root,
            fallback_dir=warehouse.root,
        )
    assert preferred_warehouse.tables() == {}
    assert {
        identifier: table.total() for identifier, table in warehouse.tables().items()
    } == {("silver", "articles"): 1}


def test_routed_table_names_cannot_cause_path_traversal(spark, warehouse, tmp_path):
    targets = [
        ("..", "..", 1),
        ("a/b", "*", 2),
        ("@routed", "x", 3),
        ("A/b", "*", 4),
        ("a/b", "*", 5),
    ]
    df = create_df(spark, targets, "schema_name string, table_name string, id int")
    warehouse.routed.publish(stage_routed(warehouse, df))
    assert [path.name for path in tmp_path.iterdir()] == ["output"]
    assert {
        identifier: to_sorted_tuples(table.read())
        for identifier, table in warehouse.tables().items()
    } == {
        ("..", ".."): [(1,)],
        ("a/b", "*"): [(2,), (5,)],
        ("@routed", "x"): [(3,)],
        ("A/b", "*"): [(4,)],
    }
