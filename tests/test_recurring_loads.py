"""Test failure recovery, idempotency and incremental processing in recurring loads."""

from datetime import datetime
from random import Random

import pytest

from newsloom.plans.loading.incremental import warehouse_load_incremental
from newsloom.plans.loading.silver import warehouse_load
from newsloom.plans.loading.steps import LoadStopped
from newsloom.plans.loading.weekly import (
    load_pending_weeks,
    session_reload_replace,
    story_upsert,
    warehouse_load_restart,
)
from newsloom.sinks.table import Table
from newsloom.sources.tables import read_sites, read_table
from tests.tables import (
    article,
    assert_same_rows,
    run_duckdb_query,
    record,
    session_file,
    run_reference_query,
    to_sorted_tuples,
)

WEEK = 7 * 24 * 3600


@pytest.fixture
def fail_to_publish(monkeypatch):
    """Return a function that makes publishing to the silver schema fail until ``monkeypatch.undo`` is called."""

    def inject_failure():
        original_publish = Table.publish

        def failing_publish(table, *loads, **options):
            if "/silver/" in table.path:
                raise OSError("power cut")
            return original_publish(table, *loads, **options)

        monkeypatch.setattr(Table, "publish", failing_publish)

    return inject_failure


@pytest.mark.parametrize("stop_at, finished", [(0, 0), (0.5, 1), (0.9, 2)])
def test_restart_reprocesses_only_interrupted_week(
    spark, land, warehouse, stop_at, finished
):
    data_dir = land(
        session_files=[
            session_file(week, [article(), article()], day=7 * week)
            for week in range(3)
        ]
    )
    table = warehouse.table("silver", "articles")
    files_df = read_table(spark, data_dir, "session_files")
    sites_df = read_sites(spark, data_dir)
    with pytest.raises(LoadStopped):
        load_pending_weeks(files_df, sites_df, table, stop_at=stop_at)
    committed_folders = table.folders()
    assert table.total() == 2 * finished

    for _ in range(2):
        audit_df = warehouse_load_restart(
            spark, data_dir, output_dir=warehouse.root, stop_at=1
        )
        assert to_sorted_tuples(audit_df, "file_id", "row_count") == [
            (0, 2),
            (1, 2),
            (2, 2),
        ]
    assert table.folders()[:finished] == committed_folders


def test_incremental_load_ingests_new_and_backdated_files_once(spark, land, warehouse):
    def load_files(*files):
        data_dir = land(session_files=files)
        return to_sorted_tuples(
            warehouse_load_incremental(
                spark, data_dir, output_dir=warehouse.root, cutoffs=[datetime.max]
            )
        )

    first_file = session_file(1, [article()], day=5)
    assert (
        load_files(first_file) == load_files(first_file) == [(1, 1, "loaded", 1, None)]
    )
    initial_folders = warehouse.table("silver", "articles").folders()
    assert load_files(
        first_file,
        session_file(2, [article()], day=6),
        session_file(3, [article(3)], day=0),
    ) == [
        (1, 1, "loaded", 1, None),
        (2, 3, "duplicate", 0, 1),
        (3, 3, "loaded", 1, None),
    ]
    assert warehouse.table("silver", "articles").folders()[:1] == initial_folders


def test_rerun_completes_load_that_failed_after_logging(
    spark, land, output_dir, fail_to_publish, monkeypatch
):
    data_dir = land(session_files=[session_file(1, [article(), article()])])
    fail_to_publish()
    with pytest.raises(OSError):
        warehouse_load_incremental(
            spark, data_dir, output_dir=output_dir, cutoffs=[datetime.max]
        )
    monkeypatch.undo()
    log_df = warehouse_load_incremental(
        spark, data_dir, output_dir=output_dir, cutoffs=[datetime.max]
    )
    assert to_sorted_tuples(log_df) == [(1, 1, "loaded", 2, None)]


def test_failed_replacement_preserves_existing_session(
    spark, land, warehouse, fail_to_publish, monkeypatch
):
    files = [
        session_file(1, [article(), article()], session_id="a"),
        session_file(2, [article()], session_id="b"),
    ]
    session_reload_replace(spark, land(session_files=files), output_dir=warehouse.root)

    data_dir = land(
        session_files=[*files, session_file(3, [article()], day=1, session_id="a")]
    )
    fail_to_publish()
    with pytest.raises(OSError):
        session_reload_replace(spark, data_dir, output_dir=warehouse.root)
    assert to_sorted_tuples(
        warehouse.table("silver", "articles").read(), "file_id"
    ) == [(1,), (1,), (2,)]
    monkeypatch.undo()
    assert to_sorted_tuples(
        session_reload_replace(spark, data_dir, output_dir=warehouse.root), "file_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    "job, table",
    [
        (story_upsert, "article_records"),
        (session_reload_replace, "session_files"),
        (warehouse_load_restart, "session_files"),
    ],
)
def test_full_load_after_random_partial_loads_matches_single_run(
    spark, awkward_dir, land, output_dir, job, table
):
    rows = run_duckdb_query(awkward_dir, f"FROM {table}").to_pylist()
    for seed in range(2):
        job(
            spark,
            land(**{table: Random(seed).sample(rows, len(rows) // 3)}),
            output_dir=output_dir,
        )
    for _ in range(2):
        assert_same_rows(
            job(spark, awkward_dir, output_dir=output_dir),
            run_reference_query(awkward_dir, job.__name__),
        )


def test_session_reload_ignores_older_file_but_replaces_on_timestamp_tie(
    spark, land, output_dir
):
    def reload_session(file_id, day):
        data_dir = land(
            session_files=[session_file(file_id, [article()], day=day, session_id="a")]
        )
        return to_sorted_tuples(
            session_reload_replace(spark, data_dir, output_dir=output_dir), "file_id"
        )

    warehouse_load(
        spark,
        land(session_files=[session_file(1, [article()], session_id="a")]),
        output_dir=output_dir,
    )
    assert [
        reload_session(1, day=3),
        reload_session(3, day=2),
        reload_session(2, day=3),
    ] == [[(1,)], [(1,)], [(2,)]]


def test_upsert_keeps_latest_title_and_counts_duplicate_records_once(
    spark, land, output_dir
):
    newer = record(1, url="u", title="Newer", scraped_at="2025-03-17T10:00:00")
    late = record(2, WEEK, url="u#top", title="Older", scraped_at="2025-03-16T10:00:00")
    for records in ([newer, late, late], [late]):
        stories_df = story_upsert(
            spark, land(article_records=records), output_dir=output_dir
        )
        assert to_sorted_tuples(stories_df, "story_url", "title", "times_seen") == [
            ("u", "Newer", 2)
        ]


def test_upsert_writes_only_updated_stories(spark, land, warehouse):
    history = [
        record(i, i % 3 * WEEK, url="pinned" if i < 3 else f"u{i}") for i in range(60)
    ]
    story_upsert(spark, land(article_records=history), output_dir=warehouse.root)
    initial_folders = warehouse.table("silver", "stories").folders()
    batch = [record(98, 3 * WEEK, url="pinned"), record(99, 3 * WEEK, url="u3")]
    stories_df = story_upsert(
        spark, land(article_records=history + batch), output_dir=warehouse.root
    )

    table = warehouse.table("silver", "stories")
    *existing_folders, new_folder = table.folders()
    assert (
        existing_folders == initial_folders
        and spark.read.parquet(f"{table.path}/{new_folder}").count() == 2
    )
    assert to_sorted_tuples(
        stories_df.filter("times_seen > 1"), "story_url", "times_seen"
    ) == [("pinned", 4), ("u3", 2)]
