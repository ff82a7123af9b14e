"""Test loading records with a custom ``RecordShape`` and loading posts from JSON."""

import json
import logging

from newsloom.plans.loading.shapes import load_with_shape, posts_json_load
from newsloom.plans.loading.silver import posts_load
from newsloom.schemas import RecordShape
from newsloom.sources.tables import read_table
from tests.tables import session_file, to_sorted_tuples


def test_custom_shape_fills_defaults_rejects_invalid_files_and_warns_on_nulls(
    spark, land, warehouse, caplog
):
    shape = RecordShape(
        required=("sku", "name"), critical=("sku",), defaults={"name": "?", "price": 0}
    )
    files = [
        session_file(
            1, [{"sku": None, "name": None, "price": "5"}, {"sku": "b", "Name": "kept"}]
        ),
        session_file(2, [{"sku": "c", "name": ""}]),
        session_file(3, [{"price": "1"}]),
        session_file(4, []),
    ]
    target = warehouse.table("silver", "goods")
    with caplog.at_level(logging.WARNING):
        assert (
            load_with_shape(
                read_table(spark, land(session_files=files), "session_files"),
                shape,
                warehouse,
                target,
            )
            == 3
        )
    assert to_sorted_tuples(
        target.read(), "sku", "name", "price", "extra_fields.Name"
    ) == [
        (None, "?", "5", None),
        ("b", "?", "0", "kept"),
        ("c", "", None, None),
    ]
    assert "Critical column sku is null in 1 rows" in caplog.messages
    rejected_df = warehouse.table("operations", "rejected_documents").read()
    assert to_sorted_tuples(rejected_df, "file_id", "status", "first_missing_required")[
        0
    ] == (3, "missing_required", "sku")


def test_json_posts_are_appended_to_existing_posts_table(
    spark, land, warehouse, tmp_path
):
    # The last document is intentionally truncated.
    documents = [
        [{"id": 2**63 - 1, "userId": 7, "title": "A b"}, {"body": " "}],
        [{"title": "alone"}],
        "[",
    ]
    (tmp_path / "served").mkdir()
    for i, document in enumerate(documents):
        (tmp_path / f"served/{i}.json").write_text(
            document if document == "[" else json.dumps(document)
        )

    posts_load(spark, land(posts=[{"post_id": 1}]), output_dir=warehouse.root)
    posts_df = posts_json_load(
        spark, str(tmp_path / "served"), output_dir=warehouse.root
    )
    assert to_sorted_tuples(
        posts_df, "post_id", "user_id", "title_word_count", "body_word_count"
    ) == [
        (None, None, None, 0),
        (1, None, None, None),
        (2**63 - 1, 7, 2, None),
    ]
    assert to_sorted_tuples(
        warehouse.table("operations", "rejected_documents").read(),
        "status",
        "missing_columns",
    ) == [
        ("missing_columns", ["userId", "body"]),
        ("unreadable", ["userId", "title", "body"]),
    ]
