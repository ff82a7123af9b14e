"""Tests for the side effects of load jobs: tables, reports, metrics and checkpoints."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from newsloom.operators.validation import ValidationError
from newsloom.plans.loading.checkpoints import (
    checkpoint_round_trip,
    read_checkpoints,
    resume_from_checkpoints,
)
from newsloom.plans.loading.fields import append_alignment, extra_fields_load
from newsloom.plans.loading.silver import (
    posts_load,
    warehouse_load,
    warehouse_load_simple,
)
from newsloom.plans.loading.targets import batch_load
from newsloom.plans.quality.feed import (
    deduplicate_table,
    remove_rerun_duplicates,
    typed_scrape_times,
)
from newsloom.plans.runs.checkpoints import flow_run_checkpoints, read_run_checkpoint
from newsloom.plans.runs.loads import flow_run_metrics
from newsloom.plans.sessions.documents import serve_sessions
from newsloom.plans.sessions.envelopes import assemble_sessions
from newsloom.schemas import ARTICLE
from tests.awkward import site
from tests.tables import MONDAY, article, record, session_file, to_sorted_tuples


def without(key, fields):
    return {name: value for name, value in fields.items() if name != key}


def read_json_text(folder):
    return "".join(
        file.read_text(encoding="utf-8") for file in Path(folder).rglob("part-*.json")
    )


@pytest.fixture
def mixed_files():
    """Return one valid file and one file per rejection reason. The last is intentionally truncated."""
    return [
        session_file(
            1,
            [article(0, url=None, source=None), article(1), article(2)],
            session_id="s",
        ),
        session_file(2, [without("source", article())]),
        session_file(3, [without("author", article(lang="en"))]),
        session_file(4, []),
        session_file(5, []) | {"payload": '{"articles": ['},
    ]


@pytest.fixture
def mixed_dir(land, mixed_files):
    runs = [
        {
            "run_id": file_id,
            "requested_at": MONDAY,
            "save_intermediate": True,
            "file_id": file_id,
            "row_limit": 2,
        }
        for file_id in range(1, 6)
    ]
    return land(sites=[site(1)], session_files=mixed_files, flow_runs=runs)


def test_warehouse_load_records_rejections_warnings_and_metrics(
    spark, mixed_dir, warehouse, caplog
):
    with caplog.at_level(logging.WARNING):
        loaded_df = warehouse_load(
            spark, mixed_dir, output_dir=warehouse.root, run_time=MONDAY
        )
    assert to_sorted_tuples(loaded_df, "pos", "source", "processed_at")[:2] == [
        (0, "Site 1", MONDAY),
        (1, "Agency", MONDAY),
    ]
    assert "Critical column url is null in 1 rows" in caplog.messages
    assert to_sorted_tuples(
        warehouse.table("operations", "rejected_files").read(), "file_id", "status"
    ) == [
        (2, "missing_columns"),
        (3, "missing_required"),
        (4, "empty"),
        (5, "unreadable"),
    ]
    assert dict(
        to_sorted_tuples(
            warehouse.table("operations", "run_metrics").read(), "metric", "value"
        )
    ) == {
        "api_to_db.records_fetched": 5,
        "api_to_db.records_transformed": 4,
        "api_to_db.records_inserted": 3,
        "api_to_db.success": 1,
    }


def test_warehouse_load_rerun_and_simple_load_append_to_same_table(
    spark, mixed_dir, warehouse
):
    assert warehouse_load(spark, mixed_dir, output_dir=warehouse.root).count() == 3
    assert (
        warehouse_load(spark, mixed_dir, output_dir=warehouse.root, limit=2).count()
        == 2
    )
    assert (
        warehouse_load_simple(
            spark, mixed_dir, output_dir=warehouse.root, limit=1
        ).count()
        == 7
    )
    assert warehouse.table("silver", "articles").total() == 7


def test_warehouse_load_appends_to_table_created_by_simple_load(
    spark, mixed_dir, warehouse
):
    warehouse_load_simple(spark, mixed_dir, output_dir=warehouse.root, limit=1)
    warehouse_load(spark, mixed_dir, output_dir=warehouse.root, limit=1)
    stored_df = warehouse.table("silver", "articles").read()
    assert to_sorted_tuples(stored_df, "file_id", "session_id") == [
        (1, None),
        (1, "s"),
        (2, None),
    ]


def test_warehouse_load_writes_only_to_preferred_warehouse(
    spark, mixed_dir, warehouse, tmp_path
):
    warehouse_load(
        spark,
        mixed_dir,
        preferred_dir=warehouse.root,
        output_dir=str(tmp_path / "fallback"),
    )
    assert warehouse.table("silver", "articles").total() == 3
    assert not (tmp_path / "fallback").exists()


def test_warehouse_load_checkpoints_extract_and_transform_stages(
    spark, mixed_dir, tmp_path
):
    warehouse_load(
        spark, mixed_dir, checkpoint_dir=str(tmp_path / "saved"), run_time=MONDAY
    )
    row_counts = {
        folder.name: read_json_text(folder).count("\n")
        for folder in (tmp_path / "saved").iterdir()
    }
    assert row_counts == {
        "extracted_data_20250317_000000": 5,
        "transformed_data_20250317_000000": 3,
    }


def test_loading_raw_files_matches_loading_landing_table(
    spark, mixed_dir, mixed_files, tmp_path
):
    (tmp_path / "loose").mkdir()
    for file in mixed_files:
        (tmp_path / "loose" / f"{file['file_id']}.json").write_text(file["payload"])
    loaded_df = warehouse_load(
        spark, mixed_dir, source=str(tmp_path / "loose"), site_id=1, run_time=MONDAY
    )
    assert to_sorted_tuples(loaded_df.drop("file_id")) == to_sorted_tuples(
        warehouse_load(spark, mixed_dir, run_time=MONDAY).drop("file_id")
    )


@pytest.mark.parametrize("job", [warehouse_load, serve_sessions])
def test_missing_input_path_raises(spark, mixed_dir, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, f"{mixed_dir}/nowhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, mixed_dir, source=f"{mixed_dir}/nothing.json")


def test_unreadable_files_are_reported_instead_of_served(spark, mixed_dir, warehouse):
    assert to_sorted_tuples(
        serve_sessions(spark, mixed_dir, output_dir=warehouse.root), "file_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert to_sorted_tuples(
        warehouse.table("operations", "unreadable_files").read(), "file_path"
    ) == [("landing/5.json",)]


def test_posts_load_rejects_empty_input_or_missing_columns_before_writing(
    spark, land, output_dir, tmp_path
):
    with pytest.raises(ValidationError, match="no rows"):
        posts_load(spark, land(), output_dir=output_dir)
    spark.sql("SELECT 'only' AS title").write.parquet(str(tmp_path / "posts.parquet"))
    with pytest.raises(ValidationError, match="user_id, body"):
        posts_load(spark, str(tmp_path), output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_run_metrics_match_rows_written(spark, mixed_dir, warehouse):
    metrics_df = flow_run_metrics(spark, mixed_dir, output_dir=warehouse.root)
    inserted_counts_df = metrics_df.filter(
        "metric = 'api_to_db.records_inserted' AND value > 0"
    )
    written_counts_df = (
        warehouse.table("silver", "run_articles").read().groupBy("run_id").count()
    )
    assert (
        to_sorted_tuples(inserted_counts_df, "run_id", "value")
        == to_sorted_tuples(written_counts_df)
        == [(1, 2)]
    )


def test_runs_with_same_timestamp_have_separate_checkpoints(
    spark, mixed_dir, output_dir
):
    flow_run_checkpoints(spark, mixed_dir, output_dir=output_dir)

    def read_records(run_id, stage):
        checkpoint_df = read_run_checkpoint(
            spark, output_dir, run_id, f"{stage}_20250317_000000"
        ).orderBy("pos")
        return [row.record for row in checkpoint_df.collect()]

    assert read_records(1, "extracted_data") == [
        article(0, url=None, source=None),
        article(1),
    ]
    assert [row["source"] for row in read_records(1, "transformed_data")] == [
        "Site 1",
        "Agency",
    ]
    assert (read_records(2, "extracted_data"), read_records(2, "transformed_data")) == (
        [without("source", article())],
        [],
    )


def test_alignment_preserves_schema_and_logs_unknown_columns(
    spark, mixed_dir, warehouse
):
    append_alignment(spark, mixed_dir, output_dir=warehouse.root)
    stored_df = warehouse.table("silver", "aligned_articles").read()
    assert stored_df.columns == list(ARTICLE.fields)
    assert to_sorted_tuples(stored_df, "source") == [
        (None,),
        (None,),
        ("Agency",),
        ("Agency",),
    ]
    errors_df = (
        warehouse.table("operations", "alignment_log").read().dropna(subset="error")
    )
    assert to_sorted_tuples(errors_df, "file_id", "error") == [
        (3, 'The table has no columns ["lang"]')
    ]


def test_missing_extra_field_reads_as_null(spark, land, warehouse):
    data_dir = land(session_files=[session_file(1, [article(lang="en"), article()])])
    extra_fields_load(spark, data_dir, output_dir=warehouse.root)
    stored_df = warehouse.table("silver", "extended_articles").read()
    assert to_sorted_tuples(stored_df, "pos", "extra_fields.lang") == [
        (0, "en"),
        (1, None),
    ]


def test_duplicate_rows_can_span_batch_boundaries(spark, land, warehouse):
    data_dir = land(
        article_records=[record(record_id) for record_id in (90, 7, 7, 7, 7, -3, 40)]
    )
    batches_df = batch_load(spark, data_dir, output_dir=warehouse.root, batch_size=2)
    assert to_sorted_tuples(batches_df) == [
        (1, 2, 2, -3, 7),
        (2, 2, 4, 7, 7),
        (3, 2, 6, 7, 40),
        (4, 1, 7, 90, 90),
    ]
    assert warehouse.table("silver", "article_records").read().count() == 7


def test_existing_checkpoint_is_not_overwritten(spark, land, output_dir):
    data_dir = land(article_records=[record(1)])
    checkpoint_round_trip(
        spark, data_dir, output_dir=f"{output_dir}/deep/er", run_time=MONDAY
    )
    assert Path(output_dir, "deep/er/extracted_data_20250317_000000").is_dir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        checkpoint_round_trip(
            spark, data_dir, output_dir=f"{output_dir}/deep/er", run_time=MONDAY
        )


def test_interrupted_loads_resume_from_checkpoint_files(
    spark, land, warehouse, tmp_path
):
    # The latest checkpoint in the first folder is intentionally truncated.
    files = {
        "good/extracted_data_20250317_100000.json": json.dumps([article(1)]),
        "good/extracted_data_20250317_110000.json": json.dumps([article(2)])[:-5],
        "invalid/extracted_data_20250317_100000.json": json.dumps([article(3)]),
        "invalid/extracted_data_20250317_110000.json": "[]",
        "notes/note.txt": "stopped\nby hand\n",
    }
    for name, text in files.items():
        (tmp_path / "loose" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "loose" / name).write_text(text)

    resumed_df = resume_from_checkpoints(
        spark, land(), source=str(tmp_path / "loose"), output_dir=warehouse.root
    )
    assert to_sorted_tuples(resumed_df, "title") == [("Headline number 1",)]
    unresumed_folders = to_sorted_tuples(
        warehouse.table("operations", "unresumed_folders").read(), "folder", "status"
    )
    assert [(Path(folder).name, status) for folder, status in unresumed_folders] == [
        ("invalid", "empty"),
        ("notes", "no_readable_checkpoint"),
    ]
    notes_df = read_checkpoints(spark, land(), source=str(tmp_path / "loose/notes"))
    assert to_sorted_tuples(notes_df, "kind", "data") == [
        ("text", "stopped\nby hand\n")
    ]


def test_unparseable_timestamps_are_quarantined_with_raw_values(spark, land, warehouse):
    data_dir = land(
        article_records=[
            record(1),
            record(2, scraped_at="noon"),
            record(3, scraped_at=None),
        ]
    )
    for _ in range(2):
        typed_scrape_times(spark, data_dir, output_dir=warehouse.root)
    assert to_sorted_tuples(warehouse.table("silver", "scrape_times").read()) == [
        (1, MONDAY, 0, "on_time")
    ]
    assert to_sorted_tuples(
        warehouse.table("operations", "unreadable_times").read()
    ) == [
        (2, "noon", "invalid"),
        (3, None, "missing"),
    ]


def test_deduplication_is_idempotent(spark, awkward_dir, warehouse):
    deduplicated_count = remove_rerun_duplicates(
        spark, awkward_dir, output_dir=warehouse.root
    ).count()
    table = warehouse.table("silver", "article_records")
    assert "copies_removed" not in table.read().columns
    assert to_sorted_tuples(
        deduplicate_table(table).groupBy("copies_removed").count()
    ) == [(0, deduplicated_count)]


def test_session_documents_preserve_null_fields_and_unescaped_unicode(
    spark, land, output_dir
):
    assemble_sessions(
        spark,
        land(article_records=[record(0, title="Café 東京 🚀", author=None)]),
        output_dir=output_dir,
    )
    assert '"title":"Café 東京 🚀","author":null' in read_json_text(output_dir)
