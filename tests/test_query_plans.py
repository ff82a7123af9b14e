"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from newsloom.jobs import get_all_jobs
from newsloom.operators.validation import is_valid
from newsloom.plans.loading.steps import (
    build_audited_silver_rows,
    parse_and_validate_files,
    build_silver_rows,
)
from newsloom.plans.loading.weekly import find_pending_weeks
from newsloom.session import temporary_settings
from newsloom.sinks.intake import IngestionLedger
from newsloom.sources import tables
from newsloom.sources.tables import read_sites, read_table
from newsloom.streaming.pages import _extract_events

JOBS = get_all_jobs()

# Maximum number of shuffles allowed per job on large tables.
EXPECTED_SHUFFLE_COUNTS = {
    "file_validation_report": 0,
    "fragment_duplicates": 0,
    "known_author_counts": 0,
    "link_drop_funnel": 0,
    "page_metadata": 0,
    "read_checkpoints": 0,
    "resolve_link_targets": 0,
    "selector_matches": 0,
    "session_declared_counts": 0,
    "session_headers": 0,
    "transform_records": 0,
    "unwrap_envelopes": 0,
    "keyword_search": 1,
    "null_report": 1,
    "story_headline_history": 1,
    "extract_with_limit": 2,
    "fill_unknown_authors": 2,
    "story_links": 2,
}


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins so the sample tables are planned as large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name, most", EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_limits_shuffles_and_avoids_expensive_operators(
    spark, sample_dir, plan_of, name, most
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= most
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    "name", ["page_metadata", "selector_matches", "link_drop_funnel", "story_links"]
)
def test_page_is_tokenized_once(spark, sample_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, sample_dir)).count("regexp_extract_all(html#") == 1


def test_load_parses_json_once_for_rows_and_audit(spark, sample_dir, plan_of):
    documents_df = parse_and_validate_files(
        read_table(spark, sample_dir, "session_files")
    )
    assert (
        plan_of(
            build_audited_silver_rows(documents_df, read_sites(spark, sample_dir), None)
        ).count("from_json(")
        == 1
    )


def test_stream_scans_html_once_for_links_and_pages(spark, sample_dir, plan_of):
    plan = plan_of(
        _extract_events(
            read_table(spark, sample_dir, "crawl_pages"), read_sites(spark, sample_dir)
        )
    )
    assert len(re.findall("ReadSchema: .*html:string", plan)) == 1


def test_unused_nested_article_fields_are_pruned(spark, sample_dir, plan_of):
    assert "articles:array<struct<author:string>>" in plan_of(
        JOBS["known_author_counts"](spark, sample_dir)
    )


def test_weekly_batch_filter_is_pushed_down(spark, sample_dir, warehouse, plan_of):
    ledger = IngestionLedger(warehouse.table("silver", "articles"), "files", "file_id")
    files_df, batches = find_pending_weeks(
        read_table(spark, sample_dir, "session_files"), "landed_at", ledger
    )
    silver_df = build_silver_rows(
        parse_and_validate_files(files_df).filter(is_valid()),
        read_sites(spark, sample_dir),
        None,
        "landed_at",
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(landed_at",
        plan_of(silver_df.filter(batches[1].condition)),
    )


def test_sites_are_not_broadcast_above_size_threshold(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_SITES_BYTES", 10)
    assert "Broadcast" not in plan_of(JOBS["transform_records"](spark, sample_dir))
