"""Tests comparing the full output of each load job on small inputs with results hand-computed from its spec."""

from newsloom.plans.loading.recovery import load_checkpoint_recovery
from newsloom.plans.loading.shapes import custom_shape_load
from newsloom.plans.loading.targets import hybrid_target_load, load_modes
from tests.awkward import site
from tests.tables import DAY, article, at, record, session_file, to_sorted_tuples

APRIL_OFFSET_SECONDS = 15 * DAY
RECORDS = [record(1), record(1), record(2, APRIL_OFFSET_SECONDS)]


def test_load_modes(spark, land):
    assert to_sorted_tuples(load_modes(spark, land(article_records=RECORDS))) == [
        ("append", "loaded", 1, 3, at(0), at(APRIL_OFFSET_SECONDS)),
        ("fail", "refused", 0, 2, at(0), at(0)),
        ("replace", "loaded", 1, 1, at(APRIL_OFFSET_SECONDS), at(APRIL_OFFSET_SECONDS)),
    ]


def test_hybrid_target_load(spark, land):
    assert to_sorted_tuples(
        hybrid_target_load(spark, land(article_records=RECORDS))
    ) == [
        ("fallback", 1, 1, at(APRIL_OFFSET_SECONDS), at(APRIL_OFFSET_SECONDS)),
        ("preferred", 1, 2, at(0), at(0)),
    ]


def test_custom_shape_load(spark, land):
    files = [
        session_file(
            1, [{"title": None, "body": "a b", "lang": None}, {"image_url": "i"}]
        ),
        session_file(2, [{"url": None, "author": None}, {"url": "u", "title": ""}]),
    ]
    assert to_sorted_tuples(custom_shape_load(spark, land(session_files=files))) == [
        ("full_text", 1, 0, None, "Untitled", None, "a b", None, None, 8, 3, 1, 2),
        ("full_text", 1, 1, None, "Untitled", None, "", "i", None, 8, 0, 1, 0),
        ("preview", 2, 0, "", None, "Staff", None, None, None, None, None, None, None),
        ("preview", 2, 1, "u", "", "Staff", None, None, None, 0, None, 0, None),
        ("raw", 1, 0, None, None, None, "a b", None, None, None, 3, None, 2),
        ("raw", 1, 1, None, None, None, None, "i", None, None, None, None, None),
        ("raw", 2, 0, None, None, None, None, None, None, None, None, None, None),
        ("raw", 2, 1, "u", "", None, None, None, None, 0, None, 0, None),
    ]


def test_load_checkpoint_recovery(spark, land):
    files = [
        session_file(1, [article(1)], day=6),
        session_file(2, [article(2, title=None)], day=7, session_id="s"),
        session_file(3, [article(3, source=None)], day=28),
        session_file(4, [{"url": "lacks the other fields"}], day=28),
    ]
    recovered = load_checkpoint_recovery(
        spark, land(sites=[site(1)], session_files=files)
    )
    assert to_sorted_tuples(
        recovered,
        "file_id",
        "title",
        "source",
        "title_word_count",
        "session_id",
        "recovered_from",
    ) == [
        (1, "Headline number 1", "Agency", 3, None, None),
        (2, "", "Agency", 0, "s", "transformed_data"),
        (3, "Headline number 3", "Site 1", 3, None, "extracted_data"),
    ]
