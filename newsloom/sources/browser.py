"""Render pages in a headless browser, for sites that lazy-load links with JavaScript on scroll."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from newsloom.sources.http import Download, require_http

# Number of scrolls to the bottom of a page, and seconds to wait for more content after each.
SCROLLS = 3
SCROLL_PAUSE = 1.5


@contextmanager
def open_browser() -> Iterator[Download]:
    """Launch Chromium and yield a function that scrolls a page and returns its HTML. Requires the ``browser`` extra."""
    from playwright.sync_api import sync_playwright

    def render_page(url: str, timeout: float) -> str:
        require_http(url)
        with closing(browser.new_page()) as page:
            response = page.goto(url, timeout=timeout * 1000)
            if not response.ok:
                raise OSError(f"HTTP status {response.status}")
            for _ in range(SCROLLS):
                page.keyboard.press("End")
                page.wait_for_timeout(SCROLL_PAUSE * 1000)
            return page.content()

    with sync_playwright() as playwright, playwright.chromium.launch() as browser:
        yield render_page
