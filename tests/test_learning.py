"""Evaluate the models on held-out stories and test them on edge cases."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from newsloom.operators.classifier import predict_among_many
from newsloom.plans.learning.labels import (
    classify_story_sections,
    suggest_unknown_authors,
)
from newsloom.plans.learning.topics import cluster_story_topics
from newsloom.statements import load_statement
from tests.tables import create_df, run_duckdb_query, record, to_sorted_tuples

POST_TRAINING_OFFSET_SECONDS = 40 * 24 * 3600
LABELS_SQL = "SELECT split_part(url, '#', 1) AS story_url, arg_max(section_name, label_id) AS section FROM story_labels"
EXAMPLE_SCHEMA = "site long, label string, terms array<string>"
TEXT_SCHEMA = "site long, number long, terms array<string>"


def story(record_id, title, seconds=0, **fields):
    return record(
        record_id,
        seconds,
        title=title,
        description=None,
        **{"url": f"u{record_id}", **fields},
    )


def stories(data_dir, group_key):
    """Return each story's label, latest author name, initial terms, and whether it arrived before the training cutoff."""
    sql = rf"""
        SELECT
            {group_key},
            any_value(section) AS section,
            arg_max(name, record_id) AS author_name,
            arg_min(received_at, record_id) < '2025-04-14' AS is_early,
            arg_min(regexp_extract_all(lower(concat(title, ' ', description)), '[\pL\p{{Nd}}]+'), record_id) AS terms
        FROM ({load_statement("feed")})
        LEFT JOIN ({LABELS_SQL} GROUP BY ALL) USING (story_url)
        WHERE story_url IS NOT NULL
        GROUP BY ALL
        ORDER BY {group_key}"""
    return run_duckdb_query(data_dir, sql).to_pylist()


def accuracy(pairs):
    matches = [label == prediction for label, prediction in pairs if label is not None]
    return sum(matches) / len(matches)


@pytest.mark.parametrize(
    "tables, least_accuracy", [("sample_dir", 0.6), ("large_sample_dir", 0.9)]
)
def test_section_classifier_accuracy_on_held_out_stories(
    spark, request, warehouse, tables, least_accuracy
):
    data_dir = request.getfixturevalue(tables)
    predictions = to_sorted_tuples(
        classify_story_sections(spark, data_dir, output_dir=warehouse.root)
    )
    held_out = [
        row
        for row in stories(data_dir, "story_url")
        if not (row["section"] and row["is_early"])
    ]
    assert [row[:2] for row in predictions] == [
        (row["story_url"], row["section"]) for row in held_out
    ]
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)
    (report,) = warehouse.table("operations", "model_accuracy").read().collect()
    assert report.accuracy == pytest.approx(accuracy(row[1:3] for row in predictions))
    assert report.accuracy >= least_accuracy


def test_author_suggestions_outperform_majority_class_baseline(
    spark, sample_dir, warehouse
):
    train_author_counts = defaultdict(Counter)
    held_out = []
    for row in stories(sample_dir, "site_id, story_url"):
        if row["author_name"] and row["is_early"]:
            train_author_counts[row["site_id"]][row["author_name"]] += 1
        else:
            held_out.append((row["site_id"], row["story_url"], row["author_name"]))
    top_author_by_site = {
        site: min(counts, key=lambda name: (-counts[name], name))
        for site, counts in train_author_counts.items()
    }
    baseline = accuracy(
        (author, top_author_by_site.get(site)) for site, _, author in held_out
    )

    suggestions = to_sorted_tuples(
        suggest_unknown_authors(spark, sample_dir, output_dir=warehouse.root)
    )
    assert [row[:3] for row in suggestions] == held_out
    assert all(
        suggested in (train_author_counts.get(site) or [None])
        for site, _, _, suggested, _ in suggestions
    )
    assert accuracy(row[2:4] for row in suggestions) >= baseline + 0.1
    assert warehouse.table(
        "operations", "model_accuracy"
    ).read().first().baseline_accuracy == pytest.approx(baseline)


def test_author_suggestions_use_only_training_stories_from_same_site(spark, land):
    train_records = [story(n, "the rain forecast", author="By Wet") for n in range(20)]
    train_records += [
        story(n, "the market prices", author="By Dry") for n in range(20, 50)
    ]
    test_records = [
        story(90, "RAIN forecast!", POST_TRAINING_OFFSET_SECONDS, author="By Newcomer"),
        story(91, None, author="By Unknown"),
        story(92, "rain", author=None, site_id=2),
    ]
    suggestions_df = suggest_unknown_authors(
        spark, land(article_records=train_records + test_records)
    )
    assert to_sorted_tuples(suggestions_df.drop("confidence")) == [
        (1, "u90", "Newcomer", "Wet"),
        (1, "u91", None, "Dry"),
        (2, "u92", None, None),
    ]
    assert [
        confidence is None for *_, confidence in to_sorted_tuples(suggestions_df)
    ] == [False, False, True]


@pytest.mark.parametrize("job", [classify_story_sections, suggest_unknown_authors])
def test_rare_and_shared_terms_both_affect_predictions(spark, land, job):
    examples = [(f"L{n % 6}", f"shared own{n % 6}") for n in range(24)] + [
        ("Rare", f"odd{n}") for n in range(4)
    ]
    examples += [(f"Usual{n % 12}", f"usual{n % 12}") for n in range(60)] + [
        ("Smallest", "tiny")
    ]
    train_records = [
        story(n, text, author=label) for n, (label, text) in enumerate(examples)
    ]
    labels = [
        {"label_id": n, "url": f"u{n}", "section_name": label}
        for n, (label, _) in enumerate(examples)
    ]
    test_records = [
        story(n, text, POST_TRAINING_OFFSET_SECONDS)
        for n, text in enumerate(["odd0", "shared", "unseen"], start=100)
    ]
    data_dir = land(article_records=train_records + test_records, story_labels=labels)
    rare_pred, shared_pred, unseen_pred = (
        prediction for *_, prediction, _ in to_sorted_tuples(job(spark, data_dir))
    )
    assert rare_pred == "Rare" != unseen_pred and shared_pred.startswith("L")


def test_shuffle_size_is_bounded_when_all_labels_share_a_term(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    train_df = create_df(
        spark, [(1, f"L{n}", ["the", f"own{n}"]) for n in range(1000)], EXAMPLE_SCHEMA
    )
    test_df = create_df(
        spark, [(1, n, ["the", f"own{n}"]) for n in range(1000)], TEXT_SCHEMA
    )
    existing_files = list_shuffle_files()
    predictions_df = predict_among_many(train_df, test_df, ["site"])
    assert [row[1:3] for row in to_sorted_tuples(predictions_df)] == [
        (n, f"L{n}") for n in range(1000)
    ]
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 1_000_000
    )


def test_predictions_are_independent_of_block_size(spark):
    def sample_terms():
        return sorted(
            {f"t{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(8))}
        )

    rng = random.Random(0)
    train_rows = [
        (rng.choice([1, 1, 2, None]), f"L{rng.randrange(30)}", sample_terms())
        for _ in range(200)
    ]
    train_df = create_df(spark, [*train_rows, (3, "Wordless", [])], EXAMPLE_SCHEMA)
    test_rows = [
        (rng.choice([1, 1, 2, 3, 4, None]), n, sample_terms()) for n in range(100)
    ]
    test_df = create_df(spark, [*test_rows, (1, 100, None)], TEXT_SCHEMA)
    predictions = to_sorted_tuples(predict_among_many(train_df, test_df, ["site"]))
    assert (
        to_sorted_tuples(
            predict_among_many(train_df, test_df, ["site"], block_terms=20)
        )
        == predictions
    )
    assert len(predictions) == 101
    assert {row[2:] for row in predictions if row[0] == 3} == {
        ("Wordless", 1.0, "Wordless")
    }
    assert {row[2:] for row in predictions if row[0] in (4, None)} == {
        (None, None, None)
    }


def test_section_prediction_is_null_without_labels(spark, land):
    assert to_sorted_tuples(
        classify_story_sections(spark, land(article_records=[story(1, "x")]))
    ) == [("u1", None, None, None)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_topics_cover_all_stories_with_terms_and_use_member_terms_as_keywords(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = [row for row in stories(data_dir, "story_url") if row["terms"]]
    assignments = to_sorted_tuples(cluster_story_topics(spark, data_dir))
    assert [row[:2] for row in assignments] == [
        (row["story_url"], len(row["terms"])) for row in expected
    ]

    terms_by_topic = defaultdict(set)
    topics_by_terms = defaultdict(set)
    for (_, _, topic, keywords), row in zip(assignments, expected):
        terms_by_topic[topic, *keywords].update(row["terms"])
        topics_by_terms[*sorted(row["terms"])].add(topic)
    assert len(terms_by_topic) == len({topic for topic, *_ in terms_by_topic})
    assert all(len(topics) == 1 for topics in topics_by_terms.values())
    for (topic, *keywords), terms in terms_by_topic.items():
        assert (
            0 <= topic < 8
            and 1 <= len(set(keywords)) == len(keywords) <= 10
            and set(keywords) <= terms
        )


def test_topics_align_with_section_labels(spark, sample_dir):
    topic_by_url = dict(
        to_sorted_tuples(cluster_story_topics(spark, sample_dir), "story_url", "topic")
    )
    section_counts_by_topic = defaultdict(Counter)
    for row in stories(sample_dir, "story_url"):
        if row["section"] and row["terms"]:
            section_counts_by_topic[topic_by_url[row["story_url"]]][row["section"]] += 1
    majority_count = sum(
        max(counts.values()) for counts in section_counts_by_topic.values()
    )
    assert len(set(topic_by_url.values())) >= 6
    assert majority_count >= 0.45 * sum(
        counts.total() for counts in section_counts_by_topic.values()
    )


def test_rare_terms_distinguish_topics(spark, land):
    common_text = " ".join(f"word{number}" for number in range(1500))
    data_dir = land(
        article_records=[
            story(number, f"{common_text} rare{number % 2}") for number in range(6)
        ]
    )
    topics = [
        topic
        for _, _, topic, _ in to_sorted_tuples(
            cluster_story_topics(spark, data_dir, topics=2)
        )
    ]
    assert topics in ([0, 1] * 3, [1, 0] * 3)


def test_clustering_handles_single_story(spark, land):
    data_dir = land(article_records=[story(1, "Only only"), story(2, "?!")])
    assert to_sorted_tuples(cluster_story_topics(spark, data_dir)) == [
        ("u1", 2, 0, ["only"])
    ]


@pytest.mark.parametrize(
    "job", [classify_story_sections, suggest_unknown_authors, cluster_story_topics]
)
def test_output_is_empty_without_stories(spark, empty_dir, barren_dir, job):
    assert job(spark, empty_dir).collect() == job(spark, barren_dir).collect() == []
