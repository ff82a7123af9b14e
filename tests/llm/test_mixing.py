import random
from collections import Counter, defaultdict

import pytest

from newsloom.llm.mixing import MixConfig, mix_documents, plan_mix
from newsloom.session import temporary_settings
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def imbalanced_rows():
    """Return skewed rows that include a dominant source, a source too small for its weight, and a null source."""
    rng = random.Random(0)
    sources = ["B"] * 60 + ["a"] * 200 + ["b"] * 4 + ["é"] * 70 + [None] * 50
    return [
        (doc_id, random_text(doc_id, rng.randrange(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def expected_capped_targets(sizes, weights, budget, max_epochs=3):
    """Allocate the budget by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights[source]
        ]
        remaining_budget, total_weight = budget - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | allocations
        capped |= newly_capped


def source_sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.fixture(scope="module")
def plan(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return plan_mix(documents(spark, imbalanced_rows())).collect()


def test_source_totals_approximate_redistributed_targets(plan):
    sizes = source_sizes(imbalanced_rows())
    targets = expected_capped_targets(
        sizes, {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}, sum(sizes.values())
    )
    assert targets["b"] == 3 * sizes["b"]
    sampled_words = Counter()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 40 for source in sizes)
    assert abs(sum(sampled_words.values()) - sum(sizes.values())) <= 20


def test_each_epoch_completes_before_next_starts(plan):
    sample_counts = defaultdict(set)
    for row in plan:
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sample_counts[row.source].add(len(row.positions))
    assert all(max(counts) - min(counts) <= 1 for counts in sample_counts.values())


def test_every_mix_prefix_is_contiguous_and_proportional(plan):
    budget = sum(row.size for row in plan)
    targets = {row.source: row.target for row in plan}
    cumulative_words = Counter()
    for position, row in sorted(
        (position, row) for row in plan for position in row.positions
    ):
        assert position == sum(cumulative_words.values())
        assert all(
            abs(cumulative_words[source] - position * target / budget) <= 60
            for source, target in targets.items()
        )
        cumulative_words[row.source] += row.size


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, plan):
    docs = documents(spark, reversed(imbalanced_rows())).repartition(5)
    positions = as_multiset(
        (row.doc_id, position) for row in plan for position in row.positions
    )
    assert (
        as_multiset(mix_documents(docs, position_column="at").select("doc_id", "at"))
        == positions
    )
    assert (
        as_multiset(mix_documents(docs, MixConfig(seed=1), "at").select("doc_id", "at"))
        != positions
    )


def test_named_weights_exclude_unlisted_sources_and_max_epochs_caps_budget(spark):
    config = MixConfig({"b": 1, None: 5, "missing": 9}, budget_share=4, max_epochs=2)
    for row in plan_mix(documents(spark, imbalanced_rows()), config).collect():
        epochs = 2 if row.source in ("b", None) else 0
        assert (row.taken, row.target) == (epochs * row.size, epochs * row.source_size)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    plan = plan_mix(docs).collect()
    assert as_multiset((row.doc_id, row.size) for row in plan) == as_multiset(
        (row[0], len(split_words(row[1]))) for row in edge_case_rows()
    )
    assert all(row.taken == 0 and not row.positions for row in plan if row.size == 0)
    mixed_df = mix_documents(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert as_multiset(mixed_df.select("doc_id")) == as_multiset(
        (row.doc_id,) for row in plan for _ in row.positions
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert as_multiset(
        plan_mix(docs).select("doc_id", "target", "taken")
    ) == as_multiset((row[0], 0.0, 0) for row in rows)


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
