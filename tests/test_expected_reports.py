"""Check the full output of the session and quality reports against hand-computed results on small inputs."""

import pytest

from newsloom.plans.quality.feed import session_completeness
from newsloom.plans.quality.files import field_drift_weekly
from newsloom.plans.reports.pace import scrape_pace
from newsloom.plans.reports.volume import post_stats_by_user, site_day_rollup
from newsloom.plans.runs.loads import extract_with_limit
from newsloom.plans.scraping.fetches import fetch_health_daily, refetch_queue
from newsloom.plans.sessions.documents import session_headers
from newsloom.plans.sessions.envelopes import (
    fragment_duplicates,
    known_author_counts,
    unwrap_envelopes,
)
from tests.awkward import site
from tests.tables import (
    DAY,
    STORY,
    article,
    at,
    envelope,
    fetch,
    links,
    record,
    run,
    session_file,
    to_sorted_tuples,
)


def day(offset):
    return at(offset * DAY).date()


def make_file_with_payload(file_id, payload):
    return session_file(file_id, []) | {"payload": payload}


def test_extract_with_limit(spark, land):
    articles = [article(number) for number in range(22)]
    files = [
        session_file(1, articles, session_id="s"),
        make_file_with_payload(2, '[{"title": "Only"}]'),
        make_file_with_payload(3, '[{"url": "'),
    ]
    runs = [
        run(1, 1, row_limit=2),
        run(2, 1, row_limit=0),
        run(3, 2, row_limit=-1),
        run(4, 3),
        run(5, None),
        run(6, 9),
    ]
    assert to_sorted_tuples(
        extract_with_limit(spark, land(session_files=files, flow_runs=runs))
    ) == [
        *(
            (1, pos, 2, "s", articles[pos]["url"], articles[pos]["title"])
            for pos in range(2)
        ),
        *(
            (2, pos, 20, "s", articles[pos]["url"], articles[pos]["title"])
            for pos in range(20)
        ),
        (3, 0, 20, None, None, "Only"),
    ]


def test_session_headers(spark, land):
    files = [
        session_file(1, [{"session_id": "inner"}], timestamp="then", articles_count=7),
        make_file_with_payload(2, '{"session_id": "s"}'),
        make_file_with_payload(3, "[]"),
        make_file_with_payload(4, '{"session_id": "s", "articles": ['),
    ]
    assert to_sorted_tuples(session_headers(spark, land(session_files=files))) == [
        (1, 1, None, "then", 7),
        (2, 1, "s", None, None),
    ]


def test_unwrap_envelopes(spark, land):
    populated = envelope(
        1,
        [None, {"url": "", "title": " T "}],
        session_timestamp="then",
        articles_count=9,
    )
    assert to_sorted_tuples(
        unwrap_envelopes(
            spark,
            land(session_envelopes=[populated, envelope(2, []), envelope(3, None)]),
        )
    ) == [
        (1, 0, None, None, None, None, None, None, "s", "then", 9),
        (1, 1, "", " T ", None, None, None, None, "s", "then", 9),
    ]


def test_fragment_duplicates(spark, land):
    url_title_pairs = [
        ("a#x", None),
        ("a", "Plain"),
        ("a#x", "Again"),
        ("a/", "Slash"),
        ("#x", "No story"),
        (None, "No url"),
    ]
    articles = [{"url": url, "title": title} for url, title in url_title_pairs]
    envelopes = [envelope(1, [None, *articles]), envelope(2, articles[1:2])]
    assert to_sorted_tuples(
        fragment_duplicates(spark, land(session_envelopes=envelopes))
    ) == [
        (1, "a", 1, "a#x", None, 3, 2),
        (1, "a/", 4, "a/", "Slash", 1, 1),
        (2, "a", 0, "a", "Plain", 1, 1),
    ]


def test_known_author_counts(spark, land):
    articles = [
        None,
        *(
            {"author": author}
            for author in (None, "By Unknown", "", "By ", "ByUnknown")
        ),
    ]
    envelopes = [
        envelope(1, articles, articles_count=50),
        envelope(2, None, session_id=None),
    ]
    assert to_sorted_tuples(
        known_author_counts(spark, land(session_envelopes=envelopes))
    ) == [
        (1, "s", 6, 3, 0.5),
        (2, None, 0, 0, None),
    ]


def test_field_drift_weekly(spark, land):
    files = [
        session_file(1, [{"url": "u", "title": None}, {"url": None}]),
        session_file(2, [{"url": "u"}], day=6),
        session_file(3, [], day=6),
        session_file(4, [{"url": "u", "Title": "T"}], day=14),
    ]
    assert to_sorted_tuples(field_drift_weekly(spark, land(session_files=files))) == [
        (1, day(0), "title", 2, 1, 3, 1, 0, False),
        (1, day(0), "url", 2, 2, 3, 3, 2, False),
        (1, day(14), "Title", 1, 1, 1, 1, 1, True),
        (1, day(14), "url", 1, 1, 1, 1, 1, False),
    ]


def test_session_completeness(spark, land):
    records = [record(0), record(0), record(1), record(4), record(5, pos=1)]
    records += [record(6, session_id="t", pos=0), record(7, session_id=None)]
    assert to_sorted_tuples(
        session_completeness(spark, land(article_records=records))
    ) == [
        (1, "s", 5, 1, 3, 1, 4, 2, 2, False),
        (1, "t", 1, 0, 1, 0, 0, 0, None, True),
    ]


def test_scrape_pace(spark, land):
    seconds_by_pos = {0: 0, 1: 2, 2: 1, 3: 12, 5: 100, 7: 200, 8: 210}
    records = [
        record(pos, scraped_at=at(seconds).isoformat())
        for pos, seconds in seconds_by_pos.items()
    ]
    records += [
        record(6, scraped_at="soon"),
        record(9, pos=1, scraped_at=at(50).isoformat()),
    ]
    assert to_sorted_tuples(scrape_pace(spark, land(article_records=records))) == [
        pytest.approx((1, 4, 5.5, 6, 10.85, 11, 1))
    ]


def test_site_day_rollup(spark, land):
    records = [
        record(1, title="a b"),
        record(1, title="a b"),
        record(2, DAY, url=f"{STORY}/1/#top", title=None, author="By Unknown"),
        record(3, site_id=2, url=f"{STORY}/1/", title="abc def", author=None),
    ]
    assert to_sorted_tuples(site_day_rollup(spark, land(article_records=records))) == [
        ("all", None, None, 3, 2, 1, 1, 10 / 3, 4 / 3),
        ("day", None, day(0), 2, 2, 1, 1, 5.0, 2.0),
        ("day", None, day(1), 1, 1, 1, 0, 0.0, 0.0),
        ("site", 1, None, 2, 1, 1, 1, 1.5, 1.0),
        ("site", 2, None, 1, 1, 1, 0, 7.0, 2.0),
        ("site_day", 1, day(0), 1, 1, 1, 1, 3.0, 2.0),
        ("site_day", 1, day(1), 1, 1, 1, 0, 0.0, 0.0),
        ("site_day", 2, day(0), 1, 1, 1, 0, 7.0, 2.0),
    ]


def test_post_stats_by_user(spark, land):
    rows = [
        (1, 7, "ab", "one two"),
        (1, 7, "ab", "one two"),
        (1, 7, "abcd", "one two three"),
        (2, 7, None, "thirteen long"),
        (3, None, None, None),
    ]
    posts = [dict(zip(("post_id", "user_id", "title", "body"), row)) for row in rows]
    assert to_sorted_tuples(post_stats_by_user(spark, land(posts=posts))) == [
        (None, 1, 1, 1, 0, None, None, None),
        (7, 2, 3, 0, 7, 3.0, 13, 1),
    ]


def test_fetch_health_daily(spark, land):
    pages = [
        fetch(1, "article", "/story/1", None, DAY - 1),
        fetch(2, "article", "/story/1#top", "", DAY + 1),
        fetch(3, "article", "/story/2", None),
        fetch(4, "article", "/story/3", "Loaded"),
        fetch(5, "article", "/story/3", None),
        fetch(6, "article", "/story/4", "Loaded"),
        fetch(7, "home", "/", "Loaded", DAY),
    ]
    assert to_sorted_tuples(fetch_health_daily(spark, land(crawl_pages=pages))) == [
        (1, day(0), "article", 4, 6, 3, 2, 1, 1, 0.25),
        (1, day(1), "home", 1, 1, 0, 0, 0, 0, 0.0),
    ]


def test_refetch_queue(spark, land):
    pages = [
        fetch(1, "home", "/", links([1, 2, "3#top"]) + "<a href=/about>About us</a>"),
        fetch(2, "category", "/all/", "<a href=/story/3></a>", 60) | {"crawl_id": 2},
        fetch(3, "article", "/story/1#top", ""),
        fetch(4, "article", "/story/2", None),
        fetch(5, "article", "/story/2", None),
        fetch(6, "article", "/story/9", links([4])),
    ]
    assert to_sorted_tuples(
        refetch_queue(spark, land(sites=[site(1)], crawl_pages=pages))
    ) == [
        (1, f"{STORY}/2", 1, at(0), at(0), 2),
        (1, f"{STORY}/3", 2, at(0), at(60), 0),
    ]
