"""Tests for resuming loads from checkpoints and for reading and writing standalone files."""

import json
from pathlib import Path

import pytest

from newsloom.plans.loading.checkpoints import (
    read_checkpoints,
    resume_from_checkpoints,
    save_text_checkpoints,
)
from newsloom.plans.loading.recovery import CheckpointedLoads
from newsloom.plans.loading.silver import warehouse_load
from newsloom.plans.quality.files import file_validation_report
from newsloom.plans.runs.checkpoints import flow_run_checkpoints, read_run_checkpoint
from newsloom.sinks.warehouse import Warehouse
from tests.awkward import site
from tests.tables import MONDAY, article, run, session_file, to_sorted_tuples

FILES = [
    session_file(
        1, [article(1, source=None), article(2)], session_id="s", articles_count=7
    ),
    session_file(2, [{"url": "incomplete"}]),
]


def checkpoint(checkpoint_id, file_name, payload):
    return {
        "checkpoint_id": checkpoint_id,
        "site_id": 1,
        "folder": "f",
        "file_name": file_name,
        "payload": payload,
    }


@pytest.mark.parametrize("dies_in", ["_transform", "_finish"])
def test_interrupted_load_resumes_idempotently_into_same_table(
    spark, land, warehouse, tmp_path, monkeypatch, dies_in
):
    def simulate_failure(*args, **kwargs):
        raise OSError("power cut")

    data_dir = land(sites=[site(1)], session_files=FILES)
    baseline_warehouse = Warehouse(spark)
    options = {"output_dir": warehouse.root, "run_time": MONDAY}
    for _ in range(2):
        warehouse_load(
            spark, data_dir, output_dir=baseline_warehouse.root, run_time=MONDAY
        )
    warehouse_load(spark, data_dir, checkpoint_dir=f"{tmp_path}/saved/first", **options)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CheckpointedLoads, dies_in, simulate_failure)
        warehouse_load(spark, data_dir, checkpoint_dir=f"{tmp_path}/saved", **options)

    for expected_new_rows in (2, 0):
        resumed = resume_from_checkpoints(
            spark, land(sites=[site(1)]), source=f"{tmp_path}/saved", **options
        )
        assert resumed.count() == expected_new_rows
    for schema, table_name in (
        ("silver", "articles"),
        ("operations", "rejected_files"),
    ):
        actual, expected = (
            target.table(schema, table_name).read().drop("rejected_at")
            for target in (warehouse, baseline_warehouse)
        )
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_reads_extract_and_transform_checkpoints(spark, land, tmp_path):
    data_dir = land(sites=[site(1)], session_files=FILES)
    warehouse_load(spark, data_dir, checkpoint_dir=f"{tmp_path}/saved")
    extracted = [
        (None, "incomplete"),
        (None, article(1)["url"]),
        ("Agency", article(2)["url"]),
    ]
    transformed = [("Site 1", article(1)["url"]), ("Agency", article(2)["url"])]
    rows = to_sorted_tuples(
        read_checkpoints(spark, data_dir, source=f"{tmp_path}/saved"),
        "kind",
        "source",
        "url",
    )
    assert sorted(rows, key=repr) == sorted(
        (("record", *row) for row in extracted + transformed), key=repr
    )


def test_landed_checkpoints_resume_idempotently_into_full_load_table(
    spark, land, warehouse
):
    checkpoint_row = checkpoint(
        7, "extracted_data_20250317_100000.json", json.dumps([article(9)])
    )
    data_dir = land(session_files=FILES, checkpoint_files=[checkpoint_row])
    warehouse_load(spark, data_dir, output_dir=warehouse.root)
    assert [
        resume_from_checkpoints(spark, data_dir, output_dir=warehouse.root).count()
        for _ in range(2)
    ] == [1, 0]
    assert to_sorted_tuples(
        warehouse.table("silver", "articles").read(), "file_id"
    ) == [(1,), (1,), (7,)]


def test_subsequent_runs_share_checkpoint_directory(spark, land, output_dir):
    runs = [
        run(1, 1, save_intermediate=True),
        run(2, 1, seconds=14 * 86_400, save_intermediate=True),
    ]
    for cumulative_runs in (runs[:1], runs):
        checkpoints = flow_run_checkpoints(
            spark,
            land(flow_runs=cumulative_runs, session_files=FILES),
            output_dir=output_dir,
        )
        assert checkpoints.count() == 2 * len(cumulative_runs)
    assert (
        read_run_checkpoint(
            spark, output_dir, 1, "extracted_data_20250317_000000"
        ).count()
        == 2
    )
    assert (
        read_run_checkpoint(
            spark, output_dir, 2, "transformed_data_20250331_000000"
        ).count()
        == 2
    )


def test_every_standalone_file_produces_a_row(spark, empty_dir, tmp_path):
    file_contents = {
        "empty.json": "",
        "empty.txt": "",
        "_list.json": "[{}]",
        "_old/.note": "hidden",
        "a+b [é]*%20.txt": "odd",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    assert to_sorted_tuples(
        read_checkpoints(spark, empty_dir, source=str(tmp_path)), "kind", "data"
    ) == [
        ("record", None),
        ("text", ""),
        ("text", "hidden"),
        ("text", "odd"),
        ("unreadable", None),
    ]
    statuses = to_sorted_tuples(
        file_validation_report(spark, empty_dir, source=f"{tmp_path}/*.json"), "status"
    )
    assert statuses == [("missing_required",), ("unreadable",)]


def test_text_checkpoints_preserve_bytes_and_are_never_overwritten(
    spark, land, output_dir
):
    texts = ["", '\ufeff "a"\r\nb\r🚀\n', "[1]", "[1]"]
    data_dir = land(
        checkpoint_files=[
            checkpoint(checkpoint_id, "../_note", text)
            for checkpoint_id, text in enumerate(texts)
        ]
    )
    for _ in range(2):
        checkpoints = save_text_checkpoints(
            spark, data_dir, output_dir=f"{output_dir}/new folder", run_time=MONDAY
        )
        assert to_sorted_tuples(checkpoints, "data", "size_bytes") == sorted(
            (text, len(text.encode())) for text in texts
        )
    files = Path(output_dir).glob("new folder/*/*_20250317_000000.txt")
    assert sorted(file.read_bytes().decode() for file in files) == sorted(texts * 2)
