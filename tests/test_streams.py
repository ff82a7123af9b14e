"""Test streaming jobs on a live inbox directory, with each run resuming from the previous checkpoint."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.session import shuffle_partitions, temporary_settings
from newsloom.sinks.table import Table
from newsloom.streaming.deliveries import stream_session_assembly
from newsloom.streaming.feed import stream_hourly_quality, stream_new_stories
from newsloom.streaming.loads import stream_warehouse_load
from newsloom.streaming.pages import stream_link_page_match
from newsloom.streaming.runner import BATCH_BYTES_SETTING
from tests.awkward import site
from tests.tables import (
    HOT_KEY_SETTINGS,
    STORY,
    article,
    assert_same_rows,
    fetch,
    record,
    session_file,
    run_reference_query,
    to_sorted_tuples,
    write_rows,
)

HOUR = 3600
STREAMS = [
    stream_hourly_quality,
    stream_link_page_match,
    stream_new_stories,
    stream_session_assembly,
    stream_warehouse_load,
]


@pytest.fixture
def deliver(spark, land, output_dir, tmp_path):
    """Return a function that writes any given rows to the inbox and runs a job over all available input."""
    inbox = tmp_path / "inbox"
    data_dir = land(sites=[site(1)])
    file_counter = count()
    inbox.mkdir()

    def run_stream(job, table, *rows, **options):
        if rows:
            write_rows(inbox / f"{next(file_counter)}.parquet", table, rows)
        return job(
            spark, data_dir, output_dir=output_dir, inbox_dir=str(inbox), **options
        )

    return run_stream


def test_new_story_is_emitted_once(deliver):
    def process_records(*records):
        return to_sorted_tuples(
            deliver(stream_new_stories, "article_records", *records),
            "story_url",
            "record_id",
        )

    assert process_records() == []
    assert process_records(
        record(2, url="a"), record(1, url="a#top"), record(3, url="#")
    ) == [("a", 1)]
    next_year_record = record(4, 9000 * HOUR, url="a")
    assert process_records(
        next_year_record, record(5, url="b"), record(1, url="a#top")
    ) == [("a", 1), ("b", 5)]


def test_hourly_metrics_accumulate_without_counting_duplicates(deliver):
    def process_records(*records):
        return to_sorted_tuples(
            deliver(stream_hourly_quality, "article_records", *records),
            "records",
            "late_records",
            "alert",
        )

    blank_author_records = [
        record(record_id, 60, author="By ") for record_id in range(9)
    ]
    assert process_records(*blank_author_records) == [(9, 0, False)]
    assert process_records(
        blank_author_records[-1], record(20, 2 * HOUR), record(21, 2 * HOUR + 0.000001)
    ) == [(10, 1, True)]
    out_of_order_record = record(22, 0)
    assert process_records(out_of_order_record, blank_author_records[0]) == [
        (11, 1, True)
    ]


def test_live_run_after_small_backfill_checkpoints_state_in_all_partitions(
    spark, land, deliver, warehouse
):
    stream_new_stories(
        spark, land(article_records=[record(1)]), output_dir=warehouse.root
    )
    assert (
        deliver(stream_new_stories, "article_records", record(1), record(2)).count()
        == 2
    )
    state_dir = Path(warehouse.folder("streams", "new_stories"), "checkpoint/state/0")
    assert len(
        {file.parent for file in state_dir.glob("*/*.changelog")}
    ) == shuffle_partitions(spark)


def test_backlog_is_processed_in_size_limited_micro_batches(
    spark, deliver, warehouse, tmp_path
):
    write_rows(
        tmp_path / "inbox/backlog.parquet",
        "session_files",
        [session_file(1, [article()])],
    )
    with temporary_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            deliver(
                stream_warehouse_load, "session_files", session_file(2, [article()])
            ).count()
            == 2
        )
    assert len(warehouse.table("silver", "articles").folders()) == 2


def test_session_stays_open_across_restarts_until_inactivity_timeout(
    deliver, warehouse
):
    def process_records(*records):
        columns = ("first_pos", "last_pos", "records")
        sessions = to_sorted_tuples(
            deliver(stream_session_assembly, "article_records", *records), *columns
        )
        closed_sessions = to_sorted_tuples(
            warehouse.table("silver", "deliveries").read(), *columns
        )
        return closed_sessions, [
            session for session in sessions if session not in closed_sessions
        ]

    first, second = (0, 2, 3), (3, 3, 1)
    assert process_records(record(0, 0), record(1, 600)) == ([], [(0, 1, 2)])
    assert process_records(record(1, 600), record(2, 1200), record(3, 1800.000001)) == (
        [first],
        [second],
    )
    assert process_records(record(7, 2400.000001, session_id=None)) == (
        [first],
        [second],
    )
    assert process_records(record(8, 2401, session_id=None)) == ([first, second], [])
    assert process_records(record(9, 6 * HOUR, session_id="next")) == (
        [first, second],
        [(9, 9, 1)],
    )
    out_of_order_record = record(4, 3 * HOUR)
    assert process_records(out_of_order_record) == (
        [first, second, (4, 4, 1)],
        [(9, 9, 1)],
    )


def test_unmatched_link_is_buffered_across_restarts(deliver, warehouse):
    def process_fetches(*fetches):
        return to_sorted_tuples(
            deliver(stream_link_page_match, "crawl_pages", *fetches),
            "page_fetch_id",
            "description",
        )

    matched_table = warehouse.table("silver", "matched_links")
    page_before_window = fetch(1, "article", "/story/a", "", seconds=-1)
    assert (
        process_fetches(
            page_before_window,
            fetch(2, "home", "/", "<a href=/story/a><a href=/story/b>"),
        )
        == [(None, "")] * 2
    )
    assert matched_table.total() == 0
    page_in_window = fetch(
        3,
        "article",
        "/story/a#top",
        "<meta name=description content=Found>",
        seconds=600,
    )
    assert process_fetches(page_in_window) == [(None, ""), (3, "Found")]
    assert matched_table.total() == 0
    assert process_fetches(fetch(4, "article", "/story/b", "", seconds=600.000001)) == [
        (None, ""),
        (3, "Found"),
    ]
    assert matched_table.total() == 2
    assert process_fetches(fetch(5, "article", "/story/c", "", seconds=2 * HOUR)) == [
        (None, ""),
        (3, "Found"),
    ]
    assert (
        matched_table.total(),
        warehouse.table("operations", "waiting_events").total(),
    ) == (2, 1)


def test_match_is_written_when_final_and_failed_fetches_advance_watermark(
    deliver, warehouse
):
    def process_and_read_matches(*fetches):
        deliver(stream_link_page_match, "crawl_pages", *fetches)
        return to_sorted_tuples(
            warehouse.table("silver", "matched_links").read(), "page_fetch_id"
        )

    home = fetch(1, "home", "/", "<a href=/story/a><a href=/story/b>")
    page = fetch(2, "article", "/story/a", "", 5)
    assert process_and_read_matches(
        home, page, fetch(3, "article", "/story/b", None, seconds=6)
    ) == [(2,)]
    assert process_and_read_matches(
        fetch(4, "article", "/story/b", None, seconds=601)
    ) == [(None,), (2,)]


def test_matched_links_are_written_directly_to_target_table(
    deliver, warehouse, write_plans
):
    home = fetch(1, "home", "/", "<a href=/story/a><a href=/story/b>")
    page = fetch(2, "article", "/story/a", "", 5)
    deliver(
        stream_link_page_match,
        "crawl_pages",
        home,
        page,
        fetch(3, "article", "/story/c", "", seconds=6),
    )
    matched_table = warehouse.table("silver", "matched_links")
    buffer_table = warehouse.table("operations", "waiting_events")
    assert (matched_table.total(), buffer_table.total()) == (1, 3)
    (match_output_path,) = (
        path for path, plan in write_plans.items() if "Window" in plan
    )
    assert match_output_path.startswith(matched_table.path)
    (buffer_plan,) = (
        plan for path, plan in write_plans.items() if path.startswith(buffer_table.path)
    )
    assert buffer_plan.count("FileScan") == 1


@pytest.mark.parametrize("settings", [{}, HOT_KEY_SETTINGS], ids=["ordinary", "hot"])
def test_edge_case_fetches_are_written_buffered_or_dropped(
    spark, deliver, warehouse, settings
):
    home = fetch(1, "home", "/", "<a href=/story/a><a href=/story/b><a>")
    page = fetch(
        2, "article", "/story/a#top", "<meta name=description content=Found>", seconds=5
    )
    edge_cases = [
        home | {"fetch_id": 3, "fetched_at": None},
        page | {"fetch_id": 4, "fetched_at": None},
        page | {"fetch_id": 5, "url": None},
        fetch(6, "category", "/", "<a href=/story/a>") | {"crawl_id": None},
        fetch(7, "article", "/story/a", "", seconds=1) | {"crawl_id": None},
        fetch(8, "article", "/story/a", "", seconds=-HOUR),
        fetch(9, "article", "/story/b", None, seconds=6),
    ]
    with temporary_settings(spark, settings):
        links_df = deliver(
            stream_link_page_match, "crawl_pages", home, home, page, page, *edge_cases
        )
    url_a, url_b = f"{STORY}/a", f"{STORY}/b"
    matched = (1, url_a, 2, "Found")
    no_description = (6, url_a, 7, "")
    unmatched = (1, url_b, None, "")
    assert to_sorted_tuples(links_df) == [
        matched,
        matched,
        unmatched,
        unmatched,
        no_description,
    ]
    assert to_sorted_tuples(
        warehouse.table("silver", "matched_links").read().drop("fetched_at")
    ) == [matched, matched, no_description]
    assert to_sorted_tuples(
        warehouse.table("operations", "waiting_events").read().drop("fetched_at")
    ) == [
        (1, 1, url_b, None),
        (1, 1, url_b, None),
        (2, 1, url_a, "Found"),
        (2, 1, url_a, "Found"),
        (5, 1, None, "Found"),
        (7, None, url_a, ""),
    ]


def test_links_come_only_from_known_site_index_pages_and_match_only_articles(
    spark, land
):
    html = "<meta name=description content=Found><a href=/story/a><a href=/story/b><a href=/story/c>"
    fetches = [
        fetch(1, "home", "/story/b", html),
        fetch(2, "article", "/story/a", html, seconds=1) | {"site_id": None},
        fetch(3, "sitemap", "/story/b", html, seconds=1),
        fetch(4, None, "/story/b", html, seconds=1),
        fetch(5, "article", "/story/c", "", seconds=1),
        fetch(6, "category", "/", ""),
        fetch(7, "category", "/", None),
        *(
            fetch(8, "home", "/", html) | {"site_id": site_id}
            for site_id in (None, 2, 3)
        ),
    ]
    data_dir = land(
        sites=[site(1), site(1), site(2) | {"story_pattern": None}], crawl_pages=fetches
    )
    expected_links = [
        (1, f"{STORY}/a", 2, "Found"),
        (1, f"{STORY}/b", None, ""),
        (1, f"{STORY}/c", 5, ""),
    ]
    assert to_sorted_tuples(
        stream_link_page_match(spark, data_dir, batches=1)
    ) == sorted(expected_links * 2)


def test_allowed_lateness_keeps_session_open_longer(deliver):
    deliver(
        stream_session_assembly,
        "article_records",
        record(0),
        record(2, 1200),
        disorder_seconds=600,
    )
    sessions_df = deliver(
        stream_session_assembly, "article_records", record(1, 600), disorder_seconds=600
    )
    assert to_sorted_tuples(sessions_df, "records") == [(3,)]


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_session_assembly, "deliveries"),
        (stream_link_page_match, "matched_links"),
    ],
)
def test_completed_replay_flushes_all_rows(spark, awkward_dir, warehouse, job, table):
    job(spark, awkward_dir, output_dir=warehouse.root, batches=2)
    assert_same_rows(
        warehouse.table("silver", table).read().drop("fetched_at"),
        run_reference_query(awkward_dir, job.__name__),
    )


def test_each_micro_batch_records_rejected_files_and_metrics(deliver, warehouse):
    deliver(
        stream_warehouse_load,
        "session_files",
        session_file(1, [article(), article()]),
        session_file(2, []),
    )
    loaded_df = deliver(
        stream_warehouse_load, "session_files", session_file(3, [article()], day=-400)
    )
    assert to_sorted_tuples(loaded_df, "file_id", "pos") == [(1, 0), (1, 1), (3, 0)]
    assert to_sorted_tuples(
        warehouse.table("operations", "rejected_files").read(), "file_id", "status"
    ) == [(2, "empty")]
    metrics_df = warehouse.table("operations", "run_metrics").read()
    assert to_sorted_tuples(
        metrics_df.filter("metric = 'api_to_db.records_inserted'"), "value"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("job", STREAMS)
def test_recovers_from_crash_between_batch_write_and_checkpoint_commit(
    spark, awkward_dir, output_dir, monkeypatch, job
):
    original_publish = Table.publish

    def publish_then_crash(table, *loads, progress=None, **options):
        is_new = original_publish(table, *loads, progress=progress, **options)
        if progress and progress.position == 1:
            raise OSError("power cut")
        return is_new

    monkeypatch.setattr(Table, "publish", publish_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, awkward_dir, output_dir=output_dir, batches=5)
    monkeypatch.undo()
    assert_same_rows(
        job(spark, awkward_dir, output_dir=output_dir),
        run_reference_query(awkward_dir, job.__name__),
    )
