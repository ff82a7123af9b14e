"""Check the full output of the story and author jobs against hand-computed results on small inputs."""

from newsloom.plans.stories.authors import author_directory, fill_unknown_authors
from newsloom.plans.stories.catalog import combined_story_catalog, story_identity_groups
from newsloom.plans.stories.headlines import (
    story_headline_history,
    syndicated_headlines,
    trending_title_words,
)
from newsloom.plans.stories.listings import session_churn
from tests.tables import (
    DAY,
    STORY,
    article,
    at,
    envelope,
    record,
    session_file,
    to_sorted_tuples,
)


def url(story_id):
    return f"{STORY}/{story_id}/"


def sighting(record_id, story_id, scraped_seconds=0, **fields):
    return (
        record(record_id, url=url(story_id), scraped_at=at(scraped_seconds).isoformat())
        | fields
    )


def test_author_directory(spark, land):
    records = [
        record(1),
        record(1),
        record(2, 10, author="ByKa  Lo, Mi Ré, Ka Lo, Unknown", url=f"{url(1)}#top"),
        record(3, 20, author=" Ka Lo ", url=None),
        record(4, 30, author="By Unknown"),
        record(5, 40, author="By ka lo,"),
    ]
    assert to_sorted_tuples(author_directory(spark, land(article_records=records))) == [
        (1, "Ka Lo", 3, 1, 1, 3, at(0), at(20)),
        (1, "Mi Ré", 1, 1, 1, 1, at(10), at(10)),
        (1, "ka lo", 1, 0, 1, 1, at(40), at(40)),
    ]


def test_fill_unknown_authors(spark, land):
    records = [
        sighting(1, 1, 10, author="By Unknown"),
        sighting(2, 1, 10, author="By Ka Lo"),
        sighting(3, 1, 10, author="ByMi  Ré"),
        sighting(4, 1, 5, author=None),
        sighting(5, 1, 20, author="By "),
        sighting(6, 1, 30, author="By Too Late"),
        sighting(7, 1, author="", scraped_at="soon"),
        sighting(8, 2, 40, author=None),
    ]
    assert to_sorted_tuples(
        fill_unknown_authors(spark, land(article_records=records))
    ) == [
        (1, "By Mi Ré", 3),
        (4, "By Unknown", None),
        (5, "By Mi Ré", 3),
        (7, "By Unknown", None),
        (8, "By Unknown", None),
    ]


def test_combined_story_catalog(spark, land):
    tied_article = article(1, scraped_at=at(60).isoformat())
    blank_title_record = sighting(1, 1, 90, title=" ", url=f"{url(1)}#top")
    data_dir = land(
        session_files=[
            session_file(file_id, [tied_article | {"title": "B"}]) for file_id in (1, 2)
        ],
        session_envelopes=[envelope(1, [tied_article | {"title": "A"}, None])],
        article_records=[
            blank_title_record,
            blank_title_record,
            sighting(2, 2, scraped_at="soon"),
        ],
    )
    assert to_sorted_tuples(combined_story_catalog(spark, data_dir)) == [
        (1, url(1), 2, 1, 1, at(60), at(90), "A"),
        (1, url(2), 0, 0, 1, None, None, None),
    ]


def test_story_identity_groups(spark, land):
    records = [
        sighting(1, 3, title="A"),
        sighting(2, 2, title="A"),
        sighting(3, 2, title="B"),
        sighting(4, 1, title="B"),
        sighting(5, 4, title="a"),
        sighting(6, 5, title="A", site_id=2),
        sighting(7, 6, title="C", description=""),
        sighting(8, 7, title="C", description=""),
    ]
    assert to_sorted_tuples(
        story_identity_groups(spark, land(article_records=records))
    ) == [
        *((1, url(story_id), url(3), 3) for story_id in (1, 2, 3)),
        *((1, url(story_id), url(story_id), 1) for story_id in (4, 6, 7)),
        (2, url(5), url(5), 1),
    ]


def test_story_headline_history(spark, land):
    records = [
        sighting(5, 1, 0, title="First  one"),
        sighting(1, 1, 10, title="FIRST one"),
        sighting(2, 1, 20, title=" "),
        sighting(3, 1, 30, title="Second"),
        sighting(4, 1, 30, title="first one"),
    ]
    assert to_sorted_tuples(
        story_headline_history(spark, land(article_records=records))
    ) == [
        (1, url(1), 1, "First  one", at(0), at(30), 2),
        (1, url(1), 2, "Second", at(30), at(30), 1),
        (1, url(1), 3, "first one", at(30), None, 1),
    ]


def test_syndicated_headlines(spark, land):
    records = [
        sighting(1, 1, 10, site_id=3, title="Big  News"),
        sighting(2, 2, 10, site_id=2, title="BIG NEWS"),
        sighting(3, 3, 70.9, title="big news"),
        sighting(4, 3, 500, title="big news"),
        sighting(5, 4, 0, site_id=4, title="Big news!"),
    ]
    assert to_sorted_tuples(
        syndicated_headlines(spark, land(article_records=records))
    ) == [("big news", 3, 3, 2, at(10), 60)]


def test_trending_title_words(spark, land):
    records = [
        record(1, title="Rain, rain and sun"),
        record(2, 7 * DAY, title="rain-2"),
        record(3, 13 * DAY, title="Snow 2"),
        record(4, 7 * DAY, url=url(1), title="Seen before"),
        record(5, 21 * DAY, title="After an empty week"),
    ]
    week = at(7 * DAY).date()
    assert to_sorted_tuples(
        trending_title_words(spark, land(article_records=records))
    ) == [
        (week, 1, "2", 2, 0, 1.4),
        (week, 2, "snow", 1, 0, 1.2),
        (week, 3, "rain", 1, 1, 1.0),
    ]


def test_session_churn(spark, land):
    listings = [
        ("a", 1, 0),
        ("a", 2, 5),
        ("c", 4, 60),
        ("b", 2, 60),
        ("b", 2, 61),
        ("b", 3, 62),
        ("b", 4, 63),
    ]
    records = [
        sighting(record_id, *args, session_id=session_id)
        for record_id, (session_id, *args) in enumerate(listings)
    ]
    assert to_sorted_tuples(session_churn(spark, land(article_records=records))) == [
        (1, "a", at(0), None, 2, 0, 0, 0.0),
        (1, "b", at(60), "a", 2, 1, 1, 1 / 4),
        (1, "c", at(60), "b", 0, 1, 2, 1 / 3),
    ]
