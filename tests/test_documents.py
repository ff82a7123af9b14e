"""Tests for parsing, cleaning and validating records. Payloads are synthetic, and some are intentionally malformed."""

import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, to_json

from newsloom.operators.cleaning import clean, enrich
from newsloom.operators.documents import (
    ALL_KEYS,
    NO_KEYS,
    list_size,
    parse_documents,
    limit_records,
)
from newsloom.operators.validation import ValidationError, validate
from newsloom.plans.quality.feed import null_report, transform_records
from newsloom.schemas import ARTICLE, ARTICLE_TYPE, POST
from tests.awkward import MALFORMED_PAYLOADS
from tests.tables import (
    MONDAY,
    article,
    assert_same_rows,
    create_df,
    run_duckdb_query,
    session_file,
    to_sorted_tuples,
)


def parse_payloads(spark, payloads, record_type=ALL_KEYS):
    return parse_documents(
        create_df(spark, enumerate(payloads), "file_id int, payload string"),
        record_type,
    )


@pytest.mark.parametrize("record_type", [ALL_KEYS, ARTICLE_TYPE, NO_KEYS])
def test_parsing_requires_single_valid_json_object_or_array(spark, record_type):
    valid_payload = session_file(
        1, [article(title='Brackets ]} and "quotes"')], session_id="s"
    )["payload"]
    nonstandard_payloads = [
        '[{"url": "u"},]',
        '{"articles_count": NaN}',
        "{session_id: 1}",
        "[] // note",
        '["line\nbreak"]',
    ]
    invalid_payloads = [
        *MALFORMED_PAYLOADS,
        *nonstandard_payloads,
        *(valid_payload[:length] for length in range(len(valid_payload))),
    ]
    shapes = to_sorted_tuples(
        parse_payloads(
            spark, [valid_payload, " [] ", *invalid_payloads], record_type
        ).dropna(subset="shape"),
        "file_id",
        "shape",
    )
    assert shapes == [(0, "envelope"), (1, "bare_list")]


@pytest.mark.parametrize("record_type", [ALL_KEYS, ARTICLE_TYPE, NO_KEYS])
def test_type_mismatch_does_not_invalidate_document(spark, record_type):
    payloads = [
        '[1, null, {"url": "u"}, "x"]',
        '{"articles_count": "many", "articles": [{}]}',
        '{"articles": 5}',
    ]
    documents = parse_payloads(spark, payloads, record_type).select(
        "file_id", "shape", list_size("records")
    )
    assert to_sorted_tuples(documents) == [
        (0, "bare_list", 1),
        (1, "envelope", 1),
        (2, "envelope", 0),
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    payloads = [
        '[{"url": "first", "title": "gone", "url": "last", "title": null}, {"url": "only"}]'
    ]
    assert to_sorted_tuples(
        parse_payloads(spark, payloads).select(to_json("records"))
    ) == [('[{"url":"last","title":null},{"url":"only"}]',)]
    assert to_sorted_tuples(
        parse_payloads(spark, payloads, ARTICLE_TYPE), "records.url"
    ) == [(["last", "only"],)]


@pytest.mark.parametrize(
    "limit, taken", [(None, 25), (3, 3), (0, 20), (-1, 20), (2**40, 25)]
)
def test_row_limit(spark, limit, taken):
    documents = parse_payloads(
        spark, [session_file(1, [article(number) for number in range(25)])["payload"]]
    )
    assert limit_records(documents, limit).first().records == [
        article(number) for number in range(taken)
    ]


def test_defaults_fill_only_nulls_in_existing_columns(spark):
    df = create_df(
        spark,
        [(None, " ", None, None)],
        "title string, url string, author string, extra string",
    )
    assert to_sorted_tuples(clean(df, ARTICLE)) == [("", " ", "", None)]


def test_cleaning_reports_first_missing_required_column(spark):
    with pytest.raises(ValidationError, match="column title$"):
        clean(create_df(spark, [("u",)], "url string"), ARTICLE)


def test_enrich_adds_metrics_only_for_existing_text_columns(spark):
    enriched = enrich(
        create_df(spark, [("two words",), (None,)], "body string"), MONDAY
    )
    assert enriched.columns == [
        "body",
        "processed_at",
        "body_length",
        "body_word_count",
    ]
    assert to_sorted_tuples(enriched) == [
        (None, MONDAY, None, None),
        ("two words", MONDAY, 9, 2),
    ]


def test_validation_reports_all_missing_columns_and_rejects_empty_input(spark):
    with pytest.raises(ValidationError, match="user_id, body"):
        validate(create_df(spark, [("t",)], "title string"), POST)
    with pytest.raises(ValidationError, match="no rows"):
        validate(create_df(spark, [], "user_id int, title string, body string"), POST)


def test_nulls_in_critical_columns_only_warn(spark, caplog):
    posts = create_df(
        spark,
        [(None, "t", None), (None, "t", "b")],
        "user_id int, title string, body string",
    )
    with caplog.at_level(logging.WARNING):
        assert validate(posts, POST) == {"user_id": 2, "title": 0}
    assert caplog.messages == ["Critical column user_id is null in 2 rows"]


def test_missing_critical_column_raises_validation_error(spark, awkward_dir):
    with pytest.raises(ValidationError, match="headline"):
        null_report(spark, awkward_dir, critical=["url", "headline"])


def test_all_rows_share_one_processing_timestamp(spark, awkward_dir):
    start_time = datetime.now()
    ((processed_at,),) = (
        transform_records(spark, awkward_dir)
        .select("processed_at")
        .distinct()
        .collect()
    )
    assert start_time <= processed_at <= datetime.now()


def test_cleaning_is_idempotent(spark, awkward_dir, land):
    cleaned = transform_records(spark, awkward_dir, run_time=MONDAY).filter(
        col("source").isNotNull()
    )
    sites = run_duckdb_query(awkward_dir, "FROM sites").to_pylist()
    cleaned_dir = land(
        article_records=cleaned.withColumn("site_id", lit(1)).toArrow().to_pylist(),
        sites=sites,
    )
    assert_same_rows(
        transform_records(spark, cleaned_dir, run_time=MONDAY), cleaned.toArrow()
    )
