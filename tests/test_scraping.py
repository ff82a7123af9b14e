import json
from pathlib import Path

import numpy as np
import pytest

from newsloom.plans.scraping.articles import (
    scrape_articles,
    scrape_session_export,
    scrape_to_warehouse,
    story_links,
)
from newsloom.plans.scraping.graph import story_link_rank
from newsloom.session import temporary_settings
from newsloom.statements import load_statement
from tests.awkward import site
from tests.tables import (
    HOT_KEY_SETTINGS,
    MONDAY,
    fetch,
    run_duckdb_query,
    to_sorted_tuples,
)


def make_listing_html(*numbers):
    return "".join(
        f'<a href="/story/{number}/">Café number {number}</a>' for number in numbers
    )


@pytest.fixture
def crawl_dir(land):
    """Crawl 1 has three home page links and two more on its category page. Crawl 2 has none; 3 is unfinished."""
    pages = [
        fetch(1, "home", "/", make_listing_html(0, 1, 2)),
        fetch(2, "category", "/all/", make_listing_html(2, 3, 4)),
    ]
    pages += [
        fetch(10 + n, "article", f"/story/{n}/", f"<meta name=author content=A{n}>")
        for n in range(5)
    ]
    crawls = [
        {
            "crawl_id": crawl_id,
            "site_id": 1,
            "started_at": MONDAY,
            "finished_at": finished_at,
        }
        for crawl_id, finished_at in ((1, MONDAY), (2, MONDAY), (3, None))
    ]
    return land(sites=[site(1)], crawls=crawls, crawl_pages=pages)


@pytest.mark.parametrize("minimum, links", [(3, 3), (4, 5)])
def test_falls_back_to_category_page_only_below_minimum_link_count(
    spark, crawl_dir, minimum, links
):
    assert story_links(spark, crawl_dir, minimum=minimum).count() == links


def test_links_beyond_cap_pad_to_minimum_with_unknown_author(
    spark, crawl_dir, output_dir
):
    scrape_articles(spark, crawl_dir, output_dir=output_dir, minimum=4, cap=2)
    articles_df = spark.read.parquet(f"{output_dir}/articles")
    assert to_sorted_tuples(articles_df, "pos", "author") == [
        (0, "By A0"),
        (1, "By A1"),
        (2, "By Unknown"),
        (3, "By Unknown"),
    ]


def test_exports_one_document_per_finished_crawl(spark, crawl_dir, output_dir):
    scrape_session_export(spark, crawl_dir, output_dir=output_dir, minimum=1, cap=1)
    text = "".join(
        file.read_text(encoding="utf-8")
        for file in Path(output_dir).rglob("part-*.json")
    )
    documents = {
        document["crawl_id"]: document
        for document in map(json.loads, text.splitlines())
    }
    assert "Café" in text
    assert (sorted(documents), documents[2]["articles"]) == ([1, 2], [])
    assert documents[1] == {
        "crawl_id": 1,
        "site_id": 1,
        "session_id": "site1_session_20250317_000000",
        "timestamp": "2025-03-17T00:00:00",
        "articles_count": 1,
        "articles": [
            {
                "url": "https://www.site1.test/story/0/",
                "title": "Café number 0",
                "author": "By A0",
                "description": "",
                "scraped_at": "2025-03-17T00:00:00",
                "source": "Site 1",
            }
        ],
    }


def test_end_to_end_pipeline_rejects_crawl_without_links(spark, crawl_dir, warehouse):
    scrape_to_warehouse(spark, crawl_dir, output_dir=warehouse.root, run_time=MONDAY)
    articles_df = warehouse.table("silver", "articles").read()
    assert to_sorted_tuples(articles_df, "author", "processed_at") == [
        (f"By A{number}", MONDAY) for number in range(5)
    ]
    assert to_sorted_tuples(
        warehouse.table("operations", "rejected_files").read(), "file_id", "status"
    ) == [(2, "empty")]
    assert to_sorted_tuples(
        warehouse.table("operations", "run_metrics").read(), "value"
    ) == [(1,), (5,), (5,), (5,)]


@pytest.mark.parametrize(
    "tables, settings",
    [("sample_dir", {}), ("awkward_dir", {}), ("awkward_dir", HOT_KEY_SETTINGS)],
)
def test_link_rank_is_within_one_percent_of_exact_pagerank(
    spark, request, tables, settings
):
    data_dir = request.getfixturevalue(tables)
    links = run_duckdb_query(
        data_dir,
        f"""
        SELECT DISTINCT split_part(pages.url, '#', 1) AS source, story_url AS target
        FROM crawl_pages AS pages
        JOIN sites USING (site_id)
        LEFT JOIN ({load_statement("page_links")}) AS links
            ON links.fetch_id = pages.fetch_id AND contains(story_url, story_pattern)
        WHERE pages.page_kind = 'article' AND html IS NOT NULL AND source <> ''
        """,
    ).to_pydict()
    stories = sorted({*links["source"], *links["target"]} - {None})
    story_index = {story: i for i, story in enumerate(stories)}
    adjacency = np.zeros((len(stories), len(stories)))
    for source, target in zip(links["source"], links["target"]):
        if target not in (None, source):
            adjacency[story_index[target], story_index[source]] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(stories)
    )
    exact_ranks = np.linalg.solve(
        np.eye(len(stories)) - 0.85 * transition_matrix, np.full(len(stories), 0.15)
    )

    with temporary_settings(spark, settings):
        ranked_rows = to_sorted_tuples(story_link_rank(spark, data_dir))
    assert [row[:3] for row in ranked_rows] == list(
        zip(stories, adjacency.sum(axis=1), out_degrees)
    )
    np.testing.assert_allclose([row[3] for row in ranked_rows], exact_ranks, rtol=0.01)


def test_link_rank_is_empty_without_pages(spark, empty_dir, barren_dir):
    assert (
        story_link_rank(spark, empty_dir).collect()
        == story_link_rank(spark, barren_dir).collect()
        == []
    )
