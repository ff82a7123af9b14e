"""Tests for retention, takedowns, and recovery of deliberately truncated or malformed documents."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.plans.upkeep.retention import raw_page_retention
from newsloom.plans.upkeep.salvage import salvage_cut_files, repair_truncated_json
from newsloom.plans.upkeep.takedown import story_takedown, remove_stories_from_payload
from newsloom.sinks import staging
from newsloom.sinks.table import Table
from newsloom.sources.tables import read_table
from tests.tables import article, fetch, record, session_file, to_sorted_tuples

PAGES = [
    fetch(1, "home", "/#a", "outdated"),
    fetch(2, "home", "/", "é", seconds=1),
    fetch(3, "home", "/", None, 2),
]
WITHDRAWN_LABELS = [{"label_id": 1, "url": "withdrawn", "section_name": "politics"}]


def read_warehouse_text(warehouse):
    return "".join(
        str(pq.read_table(file).to_pylist())
        for file in Path(warehouse.root).rglob("*.parquet")
    )


def test_retention_purges_expired_html_and_is_idempotent(spark, land, warehouse):
    data_dir = land(crawl_pages=PAGES)
    unexpired_rows = [(2, "latest", 2, 0, None), (3, "failed", None, 0, None)]
    versions = set()
    for freed_bytes in (8, 0):
        report_df = raw_page_retention(spark, data_dir, output_dir=warehouse.root)
        assert to_sorted_tuples(report_df) == [
            (1, "expired", None, freed_bytes, 2),
            *unexpired_rows,
        ]
        versions.update(warehouse.table("archive", "crawl_pages").folders())
    assert len(versions) == 1
    assert "outdated" not in read_warehouse_text(warehouse)


def test_failed_retention_rewrite_leaves_archive_unchanged(
    spark, land, warehouse, monkeypatch
):
    def publish_unless_replacing(table, *loads, replacing=(), **options):
        if replacing:
            raise OSError("power cut")
        return original_publish(table, *loads, **options)

    original_publish = Table.publish
    monkeypatch.setattr(Table, "publish", publish_unless_replacing)
    with pytest.raises(OSError):
        raw_page_retention(spark, land(crawl_pages=PAGES), output_dir=warehouse.root)
    assert to_sorted_tuples(
        warehouse.table("archive", "crawl_pages").read(), "html"
    ) == [(None,), ("outdated",), ("é",)]


def test_discard_replaced_reports_but_keeps_loads_from_other_runs(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("archive", "things")
    with monkeypatch.context() as other_run_patch:
        other_run_patch.setattr(staging, "OWN_LOADS", "load-yesterday-")
        other_run_load = table.load(spark.range(1))
    current_run_load, _ = (table.load(spark.range(2), "replace") for _ in range(2))
    assert table.discard_replaced() == [other_run_load.path]
    assert (
        Path(other_run_load.path).exists(),
        Path(current_run_load.path).exists(),
        table.read().count(),
    ) == (True, False, 2)


def test_takedown_removes_withdrawn_story_from_all_tables(spark, land, warehouse):
    withdrawn, other = article(url="withdrawn#top"), article(url="other")
    files = [
        session_file(1, [withdrawn, other], articles_count=9),
        session_file(2, [other]),
        session_file(3, []),
    ]
    files[2]["payload"] = "{"
    data_dir = land(
        story_labels=[
            {"label_id": 1, "url": "withdrawn#x", "section_name": "politics"}
        ],
        article_records=[record(1, **withdrawn)],
        session_envelopes=[
            {
                "envelope_id": 1,
                "articles_count": 9,
                "articles": [None, withdrawn, other, withdrawn],
            }
        ],
        session_files=files,
    )
    assert to_sorted_tuples(
        story_takedown(spark, data_dir, output_dir=warehouse.root)
    ) == [
        ("envelopes", 1, 2, 2, 2, [None, "other"]),
        ("files", 1, 1, 1, 1, ["other"]),
        ("files", 2, 0, 1, None, ["other"]),
        ("files", 3, None, None, None, None),
        ("records", 1, 1, 0, None, None),
    ]
    assert "withdrawn" not in read_warehouse_text(warehouse)
    assert to_sorted_tuples(
        warehouse.table("archive", "session_files").read(), "file_id", "payload"
    ) == [
        (1, session_file(1, [other], articles_count=1)["payload"]),
        (2, files[1]["payload"]),
        (3, "{"),
    ]
    assert to_sorted_tuples(
        warehouse.table("operations", "uncleared_files").read()
    ) == [(3,)]
    assert (
        not story_takedown(spark, data_dir, output_dir=warehouse.root)
        .filter("removed > 0")
        .count()
    )


def test_takedown_rewrites_large_files_in_small_arrow_batches(
    spark, land, warehouse, monkeypatch
):
    def make_size_limited_udf(func):
        def call_with_size_check(
            payloads: pa.Array, withdrawn_urls: pa.Array
        ) -> pa.Array:
            if payloads.nbytes > 3_000_000:
                raise MemoryError(f"A batch of {payloads.nbytes} bytes")
            return func(payloads, withdrawn_urls)

        return original_arrow_udf(call_with_size_check, "string")

    original_arrow_udf = arrow_udf
    monkeypatch.setattr(F, "arrow_udf", lambda _: make_size_limited_udf)
    articles = [
        article(url="withdrawn"),
        article(url="other", description="long " * 50_000),
    ]
    data_dir = land(
        story_labels=[{"label_id": 1, "url": "withdrawn", "section_name": "politics"}],
        session_files=[session_file(file_id, articles) for file_id in range(40)],
    )
    report_df = story_takedown(spark, data_dir, output_dir=warehouse.root)
    assert to_sorted_tuples(report_df) == [
        ("files", file_id, 1, 1, None, ["other"]) for file_id in range(40)
    ]


def test_takedown_writes_changed_and_unchanged_files_from_one_scan(
    spark, land, warehouse, write_plans
):
    files = [session_file(1, [article(url="withdrawn")]), session_file(2, [article()])]
    story_takedown(
        spark,
        land(story_labels=WITHDRAWN_LABELS, session_files=files),
        output_dir=warehouse.root,
    )
    archive_table = warehouse.table("archive", "session_files")
    (folder,) = archive_table.folders()
    assert write_plans[f"{archive_table.path}/{folder}"].count("payload:string") == 1


def test_takedown_handles_malformed_and_duplicate_files(spark, land, warehouse):
    # Synthetic edge cases: null, empty and truncated payloads, a duplicate file and a null file_id.
    matching_payload = '[{"url": "withdrawn"}, {"url": null}]'
    whitespace_payload = '[ {"url" :"\\u00e9"} ]'
    unchanged_rows = [
        (None, matching_payload),
        (1, None),
        (2, ""),
        (3, matching_payload[:-1]),
        (4, whitespace_payload),
    ]
    files = [
        {"file_id": file_id, "payload": payload}
        for file_id, payload in [
            *unchanged_rows,
            (5, matching_payload),
            (5, matching_payload),
        ]
    ]
    report_df = story_takedown(
        spark,
        land(story_labels=WITHDRAWN_LABELS, session_files=files),
        output_dir=warehouse.root,
    )
    assert to_sorted_tuples(report_df, "holder_id", "removed", "remaining") == [
        (None, 0, 2),
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, 0, 1),
        (5, 2, 1),
        (5, 2, 1),
    ]
    archived_rows = to_sorted_tuples(
        warehouse.table("archive", "session_files").read(), "file_id", "payload"
    )
    assert archived_rows == unchanged_rows + [(5, '[{"url": null}]')] * 2


def test_takedown_scans_records_once_for_rewrite_and_counts(
    spark, land, warehouse, write_plans
):
    data_dir = land(
        story_labels=WITHDRAWN_LABELS,
        article_records=[record(1, url="withdrawn"), record(2)],
    )
    initial_load = warehouse.table("archive", "article_records").load(
        read_table(spark, data_dir, "article_records")
    )
    assert to_sorted_tuples(
        story_takedown(spark, data_dir, output_dir=warehouse.root)
    ) == [("records", 1, 1, 1, None, None)]
    assert sum(plan.count(initial_load.path) for plan in write_plans.values()) == 1


def test_takedown_counts_edge_case_records_and_removes_only_withdrawn(
    spark, land, warehouse
):
    withdrawn = {
        "url": "withdrawn#top",
        "title": "A withdrawn headline",
        "session_id": "withdrawn",
    }
    retained_records = [
        record(1, url=None),
        record(2, url=""),
        record(3, url="#"),
        record(4),
        record(4),
        record(5, site_id=None),
    ]
    removed_records = [
        record(4, **withdrawn),
        record(6, **withdrawn),
        record(6, **withdrawn),
        record(7, site_id=2, **withdrawn),
    ]
    data_dir = land(
        story_labels=WITHDRAWN_LABELS * 2,
        article_records=retained_records + removed_records,
    )
    report_df = story_takedown(spark, data_dir, output_dir=warehouse.root)
    assert to_sorted_tuples(report_df, "holder_id", "removed", "remaining") == [
        (0, 1, 0),
        (1, 3, 5),
        (2, 1, 0),
    ]
    archived_df = warehouse.table("archive", "article_records").read()
    assert archived_df.toArrow().sort_by("record_id").to_pylist() == retained_records
    assert "withdrawn" not in read_warehouse_text(warehouse)


def test_failed_takedown_leaves_records_unchanged(spark, land, warehouse, monkeypatch):
    def publish_unless_replacing(table, *loads, replacing=(), **options):
        if replacing:
            raise OSError("power cut")
        return original_publish(table, *loads, **options)

    original_publish = Table.publish
    monkeypatch.setattr(Table, "publish", publish_unless_replacing)
    data_dir = land(
        story_labels=WITHDRAWN_LABELS,
        article_records=[record(1, url="withdrawn"), record(2, url="other")],
    )
    with pytest.raises(OSError):
        story_takedown(spark, data_dir, output_dir=warehouse.root)
    assert to_sorted_tuples(
        warehouse.table("archive", "article_records").read(), "url"
    ) == [("other",), ("withdrawn",)]


def test_remove_stories_from_payload_preserves_other_elements():
    assert (
        remove_stories_from_payload('[null, {"url": "a#b"}, {"x": "é\\ud800"}]', ["a"])
        == '[null, {"x": "é\\ud800"}]'
    )


@pytest.mark.parametrize("in_envelope", [True, False])
def test_repair_recovers_exactly_the_complete_records_at_every_truncation_offset(
    in_envelope,
):
    records = [
        {"title": 'a } ] " \\', "url": None},
        {"n": [-1.5e30, True, {"articles": []}]},
        {"title": "🚀\n"},
    ]
    envelope = {
        "other": [{}],
        "session_id": "s:{",
        "articles": records,
        "articles_count": 3,
    }
    payload = json.dumps(envelope if in_envelope else records)
    for offset in range(len(payload)):
        recovered = json.loads(
            repair_truncated_json(payload[:offset]) or ("{}" if in_envelope else "[]")
        )
        complete_records = [
            record for record in records if json.dumps(record) in payload[:offset]
        ]
        assert (
            recovered.get("articles", []) if in_envelope else recovered
        ) == complete_records
        assert ("session_id" in recovered) == ('"s:{"' in payload[:offset])


@pytest.mark.parametrize(
    "payload",
    ["[{}]]", "[{}] [", "[{} {", "[{},,", "[{}, NaN", '[{}, "\n', "<p>[{}", "[{}, 01"],
)
def test_repair_returns_none_for_corruption_other_than_truncation(payload):
    assert repair_truncated_json(payload) is None


def test_salvage_stores_recovered_records_separately_and_reports_unreadable_files(
    spark, land, warehouse
):
    valid_file = session_file(1, [article(1), article(2)], session_id="s")
    files = [
        valid_file,
        valid_file | {"file_id": 2, "payload": valid_file["payload"][:-20]},
        valid_file | {"file_id": 3, "payload": None},
    ]
    checkpoints = [
        {
            "checkpoint_id": checkpoint_id,
            "file_name": file_name,
            "payload": '[{"url": "u"}, {',
        }
        for checkpoint_id, file_name in enumerate(["a.json", "a.JSON"])
    ]
    data_dir = land(session_files=files, checkpoint_files=checkpoints)
    assert to_sorted_tuples(
        salvage_cut_files(spark, data_dir, output_dir=warehouse.root)
    ) == [
        ("checkpoint", 0, 0, None, "u", *[None] * 5),
        ("session_file", 2, 0, "s", *article(1).values()),
    ]
    assert to_sorted_tuples(warehouse.table("operations", "salvage_report").read()) == [
        ("checkpoint", 0, 1),
        ("session_file", 2, 1),
        ("session_file", 3, 0),
    ]
