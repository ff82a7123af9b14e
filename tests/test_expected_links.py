"""Tests comparing the full output of each link job on small pages with results hand-computed from its spec."""

import pytest

from newsloom.plans.scraping.graph import crawl_link_depth
from newsloom.plans.scraping.links import (
    link_drop_funnel,
    resolve_link_targets,
    selector_matches,
    selector_yield_daily,
)
from tests.awkward import site
from tests.tables import DAY, STORY, at, fetch, links, to_sorted_tuples

CRAWL = {"crawl_id": 1, "site_id": 1, "started_at": at(0)}
INDEX_HTML = """
    <a name=top></a>
    <A DATA-TESTID='SummaryItemWrapper' class="wide summary-item__href" href=/story/1>Rain &amp; <b>sun</b></A>
    <!-- <a href=/story/9>Hidden story</a> --><script>"<a href=/story/9>"</script>
    <a class=summary-item__href data-href=/story/2>No target</a>
    <a class=summary-item__hrefs href=/Story/3>Near misses</a>
    <a data-testid=SummaryItemWrapper href=" /about ">About us</a>
    <a href=/story/4>More</a>
    <a href=/story/1>Same again</a>
    <a href=/story/1#talk>Its comments</a>
"""


def test_selector_matches(spark, land):
    pages = [
        fetch(1, "home", "/", INDEX_HTML),
        fetch(2, "article", "/story/1", INDEX_HTML),
    ]
    assert to_sorted_tuples(selector_matches(spark, land(crawl_pages=pages))) == [
        *((1, 1, selector, "/story/1", "Rain & sun") for selector in (1, 2, 3)),
        (1, 2, 2, None, "No target"),
        (1, 4, 1, " /about ", "About us"),
        (1, 5, 3, "/story/4", "More"),
        (1, 6, 3, "/story/1", "Same again"),
        (1, 7, 3, "/story/1#talk", "Its comments"),
    ]


def test_link_drop_funnel(spark, land):
    pages = [
        fetch(1, "home", "/", INDEX_HTML),
        fetch(2, "category", "/all/", ""),
        fetch(3, "home", "/", None),
        fetch(4, "home", "/", INDEX_HTML) | {"site_id": 2},
    ]
    assert to_sorted_tuples(
        link_drop_funnel(spark, land(sites=[site(1)], crawl_pages=pages))
    ) == [
        (1, 8, 6, 1, 1, 1, 1, 2, 1),
        (2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_selector_yield_daily(spark, land):
    pages = [
        fetch(1, "home", "/", INDEX_HTML),
        fetch(2, "home", "/", None, DAY),
        fetch(3, "home", "/", links([1]), 2 * DAY),
    ]
    monday = at(0).date()
    wednesday = at(2 * DAY).date()
    assert to_sorted_tuples(selector_yield_daily(spark, land(crawl_pages=pages))) == [
        (1, monday, 1, 1, 2, 1, None, None, False),
        (1, monday, 2, 1, 2, 1, None, None, False),
        (1, monday, 3, 1, 4, 3, None, None, False),
        (1, wednesday, 1, 1, 0, 0, 2, 1, True),
        (1, wednesday, 2, 1, 0, 0, 2, 1, True),
        (1, wednesday, 3, 1, 1, 1, 4, 1, False),
    ]


def test_resolve_link_targets(spark, land):
    hrefs = [
        " ../../story/1#top ",
        "//other.test/story/2",
        "?p=2&amp;q=%2f",
        "",
        "mailto:desk@site1.test",
    ]
    html = "<a>No target</a>" + "".join(f'<a href="{href}"></a>' for href in hrefs)
    pages = [
        fetch(1, "article", "/news/today/?p=1#end", html),
        fetch(2, "home", "/", links([1])) | {"site_id": 2},
    ]
    assert to_sorted_tuples(
        resolve_link_targets(spark, land(sites=[site(1)], crawl_pages=pages))
    ) == [
        (1, 1, f"{STORY}/1#top", True),
        (1, 2, "https://other.test/story/2", False),
        (1, 3, "https://www.site1.test/news/today/?p=2&q=%2f", False),
        (1, 4, "https://www.site1.test/news/today/?p=1", False),
        (1, 5, "mailto:desk@site1.test", False),
        (2, 0, f"{STORY}/1", False),
    ]


def test_crawl_link_depth(spark, land):
    pages = [
        fetch(1, "home", "/", links([9])),
        fetch(2, "home", "/", links([1])),
        fetch(3, "category", "/all/", links([8])),
        fetch(4, "article", "/story/1", links([1, "2#top"])),
        fetch(5, "article", "/story/2", links([1, 3])),
        fetch(6, "article", "/story/3", None),
    ]
    assert to_sorted_tuples(
        crawl_link_depth(
            spark, land(sites=[site(1)], crawls=[CRAWL], crawl_pages=pages)
        )
    ) == [
        (1, f"{STORY}/1", 1, True),
        (1, f"{STORY}/2", 2, True),
        (1, f"{STORY}/3", 3, False),
    ]


@pytest.mark.parametrize("length", [9_600, 10_400])
def test_crawl_link_depth_fully_traverses_long_chain(spark, land, length):
    chain = [
        fetch(story_id, "article", f"/story/{story_id}", links([story_id + 1]))
        for story_id in range(1, length)
    ]
    data_dir = land(
        sites=[site(1)],
        crawls=[CRAWL],
        crawl_pages=[fetch(0, "home", "/", links([1])), *chain],
    )
    assert to_sorted_tuples(
        crawl_link_depth(spark, data_dir), "depth", "story_url", "has_page"
    ) == [
        (story_id, f"{STORY}/{story_id}", story_id < length)
        for story_id in range(1, length + 1)
    ]
