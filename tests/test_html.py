"""Tests for HTML parsing, using synthetic pages. Many are intentionally malformed."""

from html import unescape
from html.parser import HTMLParser
from random import Random

import pytest
from pyspark.sql.functions import col

from newsloom.functions import html
from tests.awkward import page
from tests.tables import evaluate_expression

ANCHOR_FIELDS = ("href", "class", "data-testid")
META_FIELDS = ("name", "property", "content")


class ElementCollector(HTMLParser):
    """Collect anchors and meta tags with the standard library's HTML parser."""

    def __init__(self, source: str):
        super().__init__()
        self.anchors = []
        self.meta_tags = []
        self._open_anchor = None
        self.feed(source)
        for anchor in self.anchors:
            anchor["text"] = " ".join(anchor["text"].split())

    def handle_starttag(self, tag, attrs):
        first_values = dict(reversed([(name, value or "") for name, value in attrs]))
        if tag == "a":
            self._open_anchor = {
                name: first_values.get(name) for name in ANCHOR_FIELDS
            } | {"text": ""}
            self.anchors.append(self._open_anchor)
        elif tag == "meta":
            self.meta_tags.append(
                {name: first_values.get(name) for name in META_FIELDS}
            )

    def handle_endtag(self, tag):
        if tag == "a":
            self._open_anchor = None

    def handle_data(self, data):
        if self._open_anchor and not self.cdata_elem:
            self._open_anchor["text"] += data


def links(spark, source):
    (anchors,) = evaluate_expression(
        spark, html.anchors("value", "href", html.TEXT), [source]
    )
    return [tuple(anchor.values()) for anchor in anchors]


def test_extracted_elements_match_stdlib_parser(spark):
    rng = Random(7)
    pages = [
        source
        for source in (page(rng, 1, 50, 12) for _ in range(300))
        if source and source.endswith(">")
    ]
    expected = list(map(ElementCollector, pages))
    assert evaluate_expression(
        spark, html.anchors("value", *ANCHOR_FIELDS, html.TEXT), pages
    ) == [e.anchors for e in expected]
    assert evaluate_expression(spark, html.meta_tags("value", *META_FIELDS), pages) == [
        e.meta_tags for e in expected
    ]


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<a href=x>Cut off in the te", [("x", "Cut off in the te")]),
        ('<a href=x>Whole</a><a href="cut > off', [("x", "Whole")]),
        ("<a href=x>Whole</a><!-- <a href=y>Never closed", [("x", "Whole")]),
        ("<script>'<a href=y>Never closed</a>'", []),
        ("<a href=x>Left open <a href=y>Next</a>", [("x", "Left open"), ("y", "Next")]),
        (
            "<!--><a href=x>After an empty comment</a>",
            [("x", "After an empty comment")],
        ),
        ("<a title=it's href=/x/>Slash and quote</a>", [("/x/", "Slash and quote")]),
        ("<a>None</a><a href>Empty</a>", [(None, "None"), ("", "Empty")]),
        ("", []),
    ],
)
def test_malformed_html_parsing_matches_browser_behavior(spark, source, expected):
    assert links(spark, source) == expected


def test_large_pages_are_parsed_without_truncation(spark):
    filler = "<p class='a'>x - y < z</p><!-- - --><script>a<b</script>" * 40_000
    assert links(spark, f"{filler}<a href=end>{'<b>.</b>' * 50_000}</a>") == [
        ("end", "." * 50_000)
    ]


def test_entities_are_decoded_once(spark):
    texts = [
        "&amp;lt;",
        "&#38;amp;",
        "&#x1F680;&#128640;",
        "&#0039 x",
        "&eacute;&apos;",
        "&#146;",
        "&#0;",
        "&#xD800;",
        "&#99999999999999999999;",
        "R&D &nosuch; & &#; &#x;",
    ]
    assert evaluate_expression(
        spark, html.decode_entities(col("value")), texts
    ) == list(map(unescape, texts))
