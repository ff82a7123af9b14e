"""Tests for jobs that access external systems, using stubbed sites and APIs and an in-memory database in the test JVM."""

import io
import sys
import uuid
from email.message import Message
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock
from urllib.response import addinfourl

import pytest
from newsloom.plans.external.fetching import (
    API_RETRY_DELAYS,
    api_fetch_with_retries,
    live_page_fetch,
)
from newsloom.plans.loading.silver import warehouse_load
from newsloom.plans.scraping.articles import scrape_articles
from newsloom.sources import browser, http
from tests.awkward import site
from tests.tables import article, session_file, to_sorted_tuples, write_rows


@pytest.fixture
def database(spark):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_crawl_fetches_only_pages_used_by_scraper(spark, land, output_dir):
    html_by_url = {
        "https://www.site1.test/": "".join(
            f"<a href=/story/{n}#top>Headline {n}</a>" for n in range(3)
        ),
        "https://www.site1.test/story/0": "<meta name=author content='Ka Lo'>",
        "https://www.site2.test/category/all/": "<a href=/story/9>Headline 9</a>",
    }
    sites = [site(1), site(2)]
    pages_df = live_page_fetch(
        spark,
        land(sites=sites),
        output_dir=output_dir,
        minimum=2,
        cap=2,
        download=lambda url, timeout: html_by_url[url],
    )
    failed_urls = [
        "https://www.site1.test/story/1",
        "https://www.site2.test/",
        "https://www.site2.test/story/9",
    ]
    assert dict(
        to_sorted_tuples(pages_df, "url", "html")
    ) == html_by_url | dict.fromkeys(failed_urls)

    write_rows(Path(output_dir, "sites.parquet"), "sites", sites)
    assert to_sorted_tuples(scrape_articles(spark, output_dir), "title", "author") == [
        ("Headline 0", "By Ka Lo"),
        *((f"Headline {number}", "By Unknown") for number in (1, 2, 9)),
    ]


def test_api_requests_are_deduplicated_retried_and_cached(
    spark, land, output_dir, tmp_path
):
    payload = session_file(1, [article()])["payload"]
    call_log = tmp_path / "calls"

    def fake_download(url, timeout):
        with call_log.open("a") as file:
            file.write(f"{url} {timeout}\n")
        if "down" in url:
            raise ConnectionError("refused")
        return (
            payload[:-9]
            if "flaky" in url and call_log.read_text().count(url) < 3
            else payload
        )

    requests = [
        (None, None),
        (None, 0),
        ("http://flaky.test", 5),
        ("http://down.test", 5),
    ]
    data_dir = land(
        flow_runs=[
            dict(run_id=n, api_url=url, row_limit=limit)
            for n, (url, limit) in enumerate(requests)
        ]
    )

    def run_fetch(**options):
        responses_df = api_fetch_with_retries(
            spark,
            data_dir,
            output_dir=output_dir,
            download=fake_download,
            retry_delays=(0, 0, 0),
            **options,
        )
        return [
            row[1:]
            for row in to_sorted_tuples(responses_df, "run_id", "attempts", "error")
        ]

    expected_failure = (4, "ConnectionError: refused")
    assert run_fetch() == [(1, None), (1, None), (3, None), expected_failure]
    assert call_log.read_text().count("http://api/api/v1/articles?_limit=20 30\n") == 1
    assert run_fetch() == [(0, None), (0, None), (0, None), expected_failure]
    assert run_fetch(cache_seconds=0) == [
        (1, None),
        (1, None),
        (1, None),
        expected_failure,
    ]

    write_rows(Path(output_dir, "sites.parquet"), "sites", [])
    assert warehouse_load(spark, output_dir).count() == 4


def test_failed_request_is_retried_after_2_5_and_10_seconds():
    delays = []
    download_truncated = partial(
        http.download_json, lambda url, timeout: '{"articles": ['
    )
    text, error, attempts, _ = http.fetch_with_retries(
        download_truncated, "http://api", 30, API_RETRY_DELAYS, delays.append
    )
    assert (text, attempts, delays) == (None, 4, [2, 5, 10]) and error.startswith(
        "JSONDecodeError"
    )


def test_response_is_decoded_with_declared_charset(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/html; charset=latin-1"
    monkeypatch.setattr(
        http,
        "urlopen",
        lambda url, timeout: addinfourl(io.BytesIO(b"Caf\xe9"), headers, url),
    )
    assert http.download_text("https://www.site1.test/", 1) == "Café"


@pytest.fixture
def chromium(monkeypatch):
    mock_api = MagicMock()
    monkeypatch.setitem(sys.modules, "playwright.sync_api", mock_api)
    return mock_api.sync_playwright().__enter__().chromium


def test_file_urls_are_rejected(chromium):
    with browser.open_browser() as render:
        for download in (http.download_text, render):
            with pytest.raises(ValueError, match="Not an HTTP url"):
                download("file:///site1.test/story/", 1)


def test_browser_is_reused_and_scrolls_each_page_before_reading(chromium):
    page = chromium.launch.return_value.__enter__().new_page()
    page.content.side_effect = (
        lambda: f"scrolled {page.keyboard.press.call_count} times"
    )
    with browser.open_browser() as render:
        assert [render("https://www.site1.test/", 15) for _ in range(2)] == [
            "scrolled 3 times",
            "scrolled 6 times",
        ]
    assert (chromium.launch.call_count, page.close.call_count) == (1, 2)
