from datetime import datetime
from pathlib import Path

import pytest

from newsloom.cli import build_parser, main
from newsloom.jobs import get_all_jobs
from tests.tables import record, to_sorted_tuples


def parse_options(*args):
    options = vars(build_parser().parse_args(args))
    return {
        name: value
        for name, value in options.items()
        if value is not None and name not in ("job", "data_dir")
    }


def test_options_are_parsed_as_job_parameter_types():
    assert parse_options("scrape_articles", "in", "--cap", "3") == {"cap": 3}
    assert parse_options("live_page_fetch", "in", "--render") == {"render": True}
    assert parse_options(
        "warehouse_load_incremental",
        "in",
        "--cutoffs",
        "2025-03-24",
        "2025-04-01T12:00",
    ) == {"cutoffs": [datetime(2025, 3, 24), datetime(2025, 4, 1, 12)]}


def test_runs_job_and_saves_result(spark, land, output_dir):
    data_dir = land(
        article_records=[record(1, title="Rain, rain"), record(2, title="Train")]
    )
    main(
        ["keyword_search", data_dir, "--keywords", "RAIN", "snow", "--save", output_dir]
    )
    assert to_sorted_tuples(
        spark.read.parquet(output_dir), "record_id", "keyword", "title_hits"
    ) == [(1, "rain", 2)]


def test_save_table_appends_to_catalog_table(spark, land):
    data_dir = land(article_records=[record(1)])
    for _ in range(2):
        main(["top_authors", data_dir, "--save-table", "weekly_authors"])
    assert to_sorted_tuples(spark.table("weekly_authors"), "author_name") == [
        ("Ka Lo",),
        ("Ka Lo",),
    ]


def test_invalid_input_exits_with_error_message(spark, empty_dir):
    with pytest.raises(SystemExit, match="newsloom: The input has no rows"):
        main(["posts_load", empty_dir])


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    assert [
        name
        for name in get_all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
