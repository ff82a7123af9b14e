"""Small landing tables full of edge cases: nulls, duplicates, ties, boundary timestamps, malformed JSON and HTML.

All data is synthetic, and much of it is deliberately corrupted. Values are sampled from small pools so that keys and
timestamps collide often.
"""

import json
from datetime import datetime, timedelta
from random import Random

from newsloom.schemas import ARTICLE
from tests.tables import MONDAY

KNOWN_SITES = (1, 2, 3, 4)
SOURCE_SITE_IDS = (1, 1, 1, 2, 3, 99)

NULLABLE_COLUMNS = {
    "sites": (),
    "crawls": ("finished_at",),
    "crawl_pages": ("html",),
    "session_files": ("payload",),
    "session_envelopes": (
        "session_id",
        "session_timestamp",
        "articles_count",
        "articles",
    ),
    "article_records": ("session_id", *ARTICLE.fields),
    "checkpoint_files": ("payload",),
    "flow_runs": ("api_url", "row_limit", "target_schema", "target_table", "file_id"),
    "posts": ("user_id", "title", "body"),
    "story_labels": ("section_name",),
}

TITLES = (
    None,
    "",
    " ",
    "\xa0\u3000",
    "\u200b",
    "Rain Again",
    "RAIN  again",
    " rain\u2003Again\n",
    "Sun Returns",
    "AI's climate: AI, airlines & security",
    "Café 東京 ١٢ x_y",
    "🚀 lift-off",
    "～ wave",
    'Say "no"\\\t\x1c\x85now',
)
AUTHORS = (
    None,
    "",
    "By ",
    "By Unknown",
    "By Unknown",
    "ByUnknown",
    "Unknown",
    " By\xa0Unknown ",
    "By Ka Lo",
    "ByKa Lo",
    "Ka\u2003 Lo",
    "By By Lo",
    "by ka lo",
    "By Ka Lo, Mi Ré",
    "By Mi Ré ,Mi Ré,, Unknown",
    "By ,",
    "By Unknown Poet",
)
DESCRIPTIONS = (
    None,
    "",
    " ",
    "Clouds.",
    "clouds.",
    "Security, said the AI.\nClimate-wise",
    "Long " * 400,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    " ",
    "2025-03-17",
    "2025-02-30T10:00:00",
    "2025-03-17T24:00:00",
    "2025-03-17T10:00:60",
    "2025-03-17 10:00:00",
    "2025-03-17T10:00:00Z",
    "2025-03-17T10:00:00\n",
    "2025-03-17T10:00:00.1234567",
    "2025-03-17T10:00:00.",
    "٢٠٢٥-03-17T10:00:00",
    "0000-01-01T00:00:00",
    "yesterday",
)
# Gaps at and around the time thresholds used by the jobs: ten seconds, ten minutes, one and two hours.
TIME_GAPS = tuple(
    timedelta(seconds=seconds, microseconds=micros)
    for seconds in (0, 0, 1, 10, 300, 600, 600, 3600, 7200)
    for micros in (0, 0, 1, 500_000)
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "  ",
    "null",
    "42",
    '"text"',
    "<html>502</html>",
    "{",
    '{"session_id": "s1", "articles": [{"url": "u"',
    "{} trailing",
    "[]]",
    "{}{}",
    "[],[]",
    "{'session_id': 's1'}",
)
EMPTY_PAYLOADS = (
    "[]",
    "{}",
    " \n[ ]\n",
    '{"articles": null}',
    '{"articles": [], "articles_count": null}',
    "[{}]",
)

HREFS = (
    "/story/{n}/",
    "/story/{n}/",
    "/story/{n}/#top",
    " /story/{n}/\n",
    "https://www.site{site}.test/story/{n}/",
    "//www.site{site}.test/story/{n}/",
    "../../story/{n}/",
    "story/{n}/",
    "./x/../../../story/./{n}/",
    "../{n}/",
    "/story/{n}/?a=1&amp;b=../2",
    "&#47;story&#x2F;{n}/",
    "/STORY/{n}/",
    "https://other.test/story/{n}/",
    "/story/{n}/..",
    "/gallery/{n}/",
    "?page=2",
    "#main",
    "",
    "mailto:desk@site{site}.test",
    "/x#site{site}.test/story/",
    "/story/é%20{n}",
)
MARKERS = (
    "",
    "",
    'data-testid="SummaryItemWrapper"',
    "DATA-TESTID=SummaryItemWrapper",
    'data-testid="summaryitemwrapper"',
    "class='card\tsummary-item__href'",
    'class="summary-item__href-wide"',
    'class="summary-item&#95;_href"',
    'class=summary-item__href data-testid = "SummaryItemWrapper"',
    'title="a > b href=/story/0/"',
    "hidden",
    "data-href='/story/0/'",
    'class="card" class="summary-item__href"',
    "title='class=\"summary-item__href\"'",
)
LINK_TEXTS = (
    "",
    "More",
    " Video ",
    "Six 🚀🚀",
    "Headline number {n}",
    "Headline number {n}",
    "\n <h3 title='>'>Nested {n}</h3>",
    "<em>Split</em> <!-- </a> -->text",
    "Fish &amp;amp; chips&nbsp;&nbsp;&#39;{n}&#x1F680;",
    "1 < 2 &lt;b&gt; R&D",
    "Very long " * 30,
    "<img alt='A picture only'>",
    "Code<script>'</a>'</script> inside",
)
HTML_NOISE = (
    "",
    "",
    "<p>Text</p>",
    "<article><abbr>x</abbr>",
    '<!-- <a href="/story/hidden/">Commented out</a> -->',
    "<script>'<a href=\"/story/hidden/\">In a script</a><meta name=author content=Script>'</script>",
    "<STYLE>a>b{} <a href=/story/hidden/>In a style</a></STYLE>",
    "<div title='<a href=/story/hidden/>In a value'>",
    "<script>'<!--'</script>",
    "<!-- <script> -->",
    "<metadata name=author content=Other>",
)
META_TAGS = (
    '<meta name="author" content="Ka Lo">',
    "<META CONTENT=' Mi&nbsp;Ré&nbsp;' NAME='author'/>",
    "<meta name=author>",
    '<meta name="author" content="">',
    '<meta name="author" content="  ">',
    '<meta name="Author" content="Wrong">',
    "<meta property=article:author content=Solo>",
    '<meta name="author" content=" Unknown ">',
    '<meta name="description" content=" A > B &amp;lt; &quot;C&quot; ">',
    '<meta name="description">',
    "<meta content='name=\"author\"' name=description>",
    '<meta property="og:description" content="Other">',
    '<meta name="&#97;uthor" content="Coded">',
    '<meta data-name="author" content="Wrong">',
    "<meta charset=utf-8>",
)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    crawls = [_random_crawl(rng, crawl_id) for crawl_id in range(1, 17)]
    return {
        "sites": [site(site_id) for site_id in KNOWN_SITES],
        "crawls": crawls[1:],
        "crawl_pages": _assign_shuffled_ids(
            "fetch_id",
            [page for crawl in crawls[:-1] for page in _random_pages(rng, crawl)],
            rng,
        ),
        "session_files": _assign_shuffled_ids(
            "file_id", _random_session_files(rng), rng
        ),
        "session_envelopes": _assign_shuffled_ids(
            "envelope_id", [_random_envelope(rng) for _ in range(25)], rng
        ),
        "article_records": _random_records(rng),
        "checkpoint_files": _assign_shuffled_ids(
            "checkpoint_id", [_random_checkpoint(rng) for _ in range(90)], rng
        ),
        "flow_runs": _assign_shuffled_ids("run_id", _random_runs(rng), rng),
        "posts": [_random_post(rng) for _ in range(80)]
        + [{"post_id": 1, "user_id": 77}] * 2,
        "story_labels": _assign_shuffled_ids(
            "label_id", [_label(rng) for _ in range(25)], rng
        ),
    }


def make_null_filled_tables() -> dict[str, list[dict]]:
    """Build non-empty tables with every nullable column null, so that jobs hit empty intermediate results."""
    return {
        name: [
            {
                column: row[column]
                for column in row
                if column not in NULLABLE_COLUMNS[name]
            }
            for row in rows
        ]
        for name, rows in make_edge_case_tables(seed=2).items()
    }


def site(site_id: int) -> dict:
    return {
        "site_id": site_id,
        "source_name": f"Site {site_id}",
        "session_prefix": f"site{site_id}",
        "home_url": f"https://www.site{site_id}.test/",
        "category_url": f"https://www.site{site_id}.test/category/all/",
        "story_pattern": f"site{site_id}.test/story/",
    }


def _assign_shuffled_ids(id_column: str, rows: list[dict], rng: Random) -> list[dict]:
    return [
        {**row, id_column: row_id}
        for row_id, row in enumerate(rng.sample(rows, len(rows)), start=1)
    ]


def _random_boundary_time(rng: Random) -> datetime:
    """Sample a boundary timestamp, such as the start of a week or cutoff, or an hour in the European DST gap."""
    return MONDAY + timedelta(
        days=rng.choice((0, 0, 6, 7, 13, 15, 28, 35)), hours=rng.choice((0, 0, 2, 23))
    )


def _random_url(rng: Random) -> str | None:
    story_url = f"https://www.site{rng.choice((1, 1, 2))}.test/story/{rng.randrange(9)}"
    return rng.choice(
        (
            None,
            "",
            "#top",
            f"{story_url}?q=1",
            f"{story_url}#a#b",
            f"{story_url}#",
            *[story_url] * 9,
        )
    )


def _random_article(rng: Random, scraped_at: datetime) -> dict:
    timestamps = (scraped_at.isoformat(),) * 7 + (
        scraped_at.isoformat(timespec="milliseconds"),
        rng.choice(INVALID_TIMESTAMPS),
    )
    return {
        "url": _random_url(rng),
        "title": rng.choice(TITLES + ("Rain Again",) * 4),
        "author": rng.choice(AUTHORS),
        "description": rng.choice(
            DESCRIPTIONS + tuple(f"Text {number}" for number in range(30))
        ),
        "scraped_at": rng.choice(timestamps),
        "source": rng.choice((None, "", "Agency")),
    }


def _random_records(rng: Random) -> list[dict]:
    rows = []
    for _ in range(70):
        session = {
            "site_id": rng.choice(SOURCE_SITE_IDS),
            "session_id": rng.choice(
                (None, "", "S1", *(f"s{number}" for number in range(22)))
            ),
        }
        scraped_at = received_at = _random_boundary_time(rng)
        gaps = rng.choice((TIME_GAPS, TIME_GAPS[:16]))
        for pos in range(rng.choice((0, 0, 2)), rng.randrange(3, 18)):
            scraped_at += rng.choice(gaps) * rng.choice((1, 1, 1, -1))
            received_at += rng.choice(gaps)
            if rng.random() < 0.9:
                rows.append(
                    {
                        **session,
                        "pos": pos,
                        **_random_article(rng, scraped_at),
                        "received_at": received_at,
                    }
                )
    ids = rng.sample(range(-50, 5000), len(rows) - 2) + [2**63 - 1, 2**63 - 2]
    rows = [{**row, "record_id": record_id} for row, record_id in zip(rows, ids)]
    return rows + rng.choices(rows, k=60) + [rows[0]] * 600


def _random_payload(rng: Random, bare_share: float) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_PAYLOADS + EMPTY_PAYLOADS)
    omitted_fields = rng.sample(ARTICLE.fields, rng.choice((0, 0, 0, 0, 1, 2)))
    extra_fields = rng.sample(
        ("body", "Body", "URL", "lang", "a.b c", "session_id", ""),
        rng.choice((0, 0, 0, 1, 3)),
    )
    records = []
    for _ in range(rng.choice((1, 2, 3, 5, 24))):
        record = _random_article(rng, _random_boundary_time(rng)) | {
            key: rng.choice(TITLES) for key in extra_fields
        }
        keys = [
            key
            for key in rng.sample(list(record), len(record))
            if key not in omitted_fields and rng.random() < 0.9
        ]
        records.append({key: record[key] for key in keys})
    header = {
        "session_id": rng.choice((None, "", "s1", "S1", "s2", "s3")),
        "timestamp": rng.choice((None, "2025-03-17T10:00:00", "soon")),
        "articles_count": rng.choice((None, 0, 2**40, len(records), len(records))),
    }
    envelope = {"articles": records} | {
        key: value for key, value in header.items() if rng.random() < 0.85
    }
    document = records if rng.random() < bare_share else envelope
    return json.dumps(
        document, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
    )


def _random_session_files(rng: Random) -> list[dict]:
    payloads = [_random_payload(rng, bare_share=0.2) for _ in range(70)]
    payloads += [*MALFORMED_PAYLOADS, *EMPTY_PAYLOADS, *rng.choices(payloads, k=40)]
    return [
        {
            "site_id": rng.choice(SOURCE_SITE_IDS),
            "file_path": f"landing/{rng.randrange(40)}.json",
            "landed_at": _random_boundary_time(rng) - rng.choice(TIME_GAPS[:4]),
            "payload": payload,
        }
        for payload in payloads
    ]


def _random_envelope(rng: Random) -> dict:
    articles = [
        _random_article(rng, _random_boundary_time(rng)) if rng.random() < 0.9 else None
        for _ in range(20)
    ]
    return {
        "site_id": rng.choice(SOURCE_SITE_IDS),
        "session_id": rng.choice((None, "s1", "s2")),
        "session_timestamp": rng.choice((None, "2025-03-17T10:00:00")),
        "articles_count": rng.choice((None, 3, 20)),
        "articles": rng.choice((None, [], [None], articles[:3], articles, articles)),
    }


def _random_checkpoint(rng: Random) -> dict:
    name = f"extracted_data_2025031{rng.randrange(3)}_120000.json"
    names = (name,) * 8 + (
        name.upper(),
        f"{name}\n",
        f"x{name}",
        "extracted_data_9.json",
        "note.txt",
        ".json",
    )
    return {
        "site_id": rng.choice(SOURCE_SITE_IDS),
        "folder": f"checkpoints/{rng.randrange(25)}",
        "file_name": rng.choice(names),
        "payload": _random_payload(rng, bare_share=0.8),
    }


def _random_runs(rng: Random) -> list[dict]:
    runs = []
    requested_at = MONDAY + timedelta(days=12)
    for _ in range(250):
        requested_at += rng.choice(TIME_GAPS[:-4])
        runs.append(
            {
                "requested_at": requested_at,
                "api_url": rng.choice((None, None, "", "http://api.site1.test")),
                "row_limit": rng.choice((None, 0, -3, 20, 20, 1, 2, 2**40)),
                "target_schema": rng.choice((None, "", "silver", "Silver", "../up")),
                "target_table": rng.choice((None, "", "posts", "a b/*", "長" * 40)),
                "use_hybrid": rng.random() < 0.3,
                "save_intermediate": rng.random() < 0.5,
                "file_id": rng.choice((None, 7, 9999, *rng.sample(range(1, 131), 5))),
            }
        )
    return runs


def _random_post(rng: Random) -> dict:
    return {
        "post_id": rng.randrange(12),
        "user_id": rng.choice((None, 1, 1, 2, 3)),
        "title": rng.choice(TITLES[:2] + TITLES[-3:]),
        "body": rng.choice(TITLES),
    }


def _label(rng: Random) -> dict:
    return {
        "url": _random_url(rng) or "#",
        "section_name": rng.choice((None, "science", "politics")),
    }


def _random_crawl(rng: Random, crawl_id: int) -> dict:
    started_at = _random_boundary_time(rng)
    return {
        "crawl_id": crawl_id,
        "site_id": rng.choice(SOURCE_SITE_IDS),
        "started_at": started_at,
        "finished_at": (
            started_at + rng.choice(TIME_GAPS) if rng.random() < 0.85 else None
        ),
    }


def _random_pages(rng: Random, crawl: dict) -> list[dict]:
    site_config = site(crawl["site_id"])
    n_stories = rng.choice((12, 90))
    requests = [
        ("home", url)
        for url in rng.choices((site_config["home_url"],) * 4 + ("no-scheme/",), k=2)
    ]
    requests += [
        ("category", f"{site_config['category_url']}?sort=new#list")
    ] * rng.choice((0, 1, 1, 2))
    requests += [
        (
            "article",
            f"{site_config['home_url']}story/{rng.randrange(min(n_stories, 30))}/{rng.choice(('', '', '#c'))}",
        )
        for _ in range(30)
    ]
    return [
        {
            "crawl_id": crawl["crawl_id"],
            "site_id": crawl["site_id"] if rng.random() < 0.95 else 2,
            "page_kind": kind,
            "url": url,
            "fetched_at": crawl["started_at"] + rng.choice(TIME_GAPS[:-8]),
            "html": page(
                rng,
                crawl["site_id"],
                n_stories,
                4 if kind == "article" else rng.choice((6, 150, 320)),
            ),
        }
        for kind, url in requests
    ]


def page(rng: Random, site_id: int, n_stories: int, max_anchors: int) -> str | None:
    """Generate HTML with up to ``max_anchors`` anchors. The result may be None (failed fetch), empty or truncated."""
    parts = [
        *rng.choices(META_TAGS, k=rng.randrange(5)),
        *rng.choices(HTML_NOISE, k=max_anchors),
    ]
    parts += [
        _random_anchor(rng, site_id, rng.randrange(n_stories))
        for _ in range(max_anchors)
    ]
    html = "<!DOCTYPE html><html>" + "".join(rng.sample(parts, len(parts)))
    return rng.choice(
        (None, "", html[: html.find(" ", rng.randrange(len(html)))], *[html] * 9)
    )


def _random_anchor(rng: Random, site_id: int, story_id: int) -> str:
    href = rng.choice(HREFS).format(n=story_id, site=site_id)
    href_variants = [f'href="{href}"'] * 5 + [
        f"HREF = '{href}'",
        f'href="{href}" href="/second/"',
        "",
        "href",
    ]
    if href and not any(map(str.isspace, href)):
        href_variants.append(f"href={href}")
    attributes = " ".join(
        rng.sample([rng.choice(href_variants), rng.choice(MARKERS)], 2)
    )
    tag = rng.choice("aaaA")
    return f"<{tag}\n{attributes}>{rng.choice(LINK_TEXTS).replace('{n}', str(story_id))}</{tag} >"
