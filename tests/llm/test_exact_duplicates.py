import hashlib
import random
from collections import Counter, defaultdict

import pytest

from newsloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_frequent_digests,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    executed_plan,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (doc_id, text or "")
        )
    for digest, members in groups.items():
        members.sort(key=lambda member: (-len(member[1]), member[0] is None, member[0]))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def skewed_rows():
    rng = random.Random(0)
    texts = ["the hot text"] * 100 + [f"text {rng.randrange(90)}" for _ in range(200)]
    rng.shuffle(texts)
    return [
        (doc_id, text.replace(" ", rng.choice([" ", "", "\t\n", "  "])))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_groups_are_independent_of_frequent_digest_selection(spark, counters):
    rows = skewed_rows()
    docs = documents(spark, rows)
    expected = list(expected_groups(rows))
    assert as_multiset(exact_duplicate_groups(docs, counters)) == as_multiset(expected)
    assert as_multiset(
        drop_exact_duplicates(docs, counters).select("doc_id")
    ) == as_multiset(row[:1] for row in expected if row[3])


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(
        spark,
        [
            (1, "ab"),
            (None, "a  b"),
            (9, "a\t\nb"),
            (5, " ab "),
            (2, "a\xa0b"),
            (3, "AB"),
        ],
    )
    keep_id_by_doc = {
        row.doc_id: row.keep_id for row in exact_duplicate_groups(docs).collect()
    }
    assert keep_id_by_doc == {1: 5, None: 5, 9: 5, 5: 5, 2: 2, 3: 3}


def test_sketch_is_bounded_and_contains_all_frequent_digests(spark):
    rng = random.Random(1)
    values = [int(rng.paretovariate(0.7)) for _ in range(3000)]
    frequent_digests = {
        row.digest
        for row in find_frequent_digests(
            spark.createDataFrame(zip(values), "digest long"), 15
        ).collect()
    }
    assert len(frequent_digests) <= 15
    assert (
        frequent_digests
        >= {
            value
            for value, count in Counter(values).items()
            if count > len(values) / 16
        }
        != set()
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    expected = list(expected_groups(edge_case_rows()))
    assert as_multiset(exact_duplicate_groups(docs)) == as_multiset(expected)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        row[:1] for row in expected if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, sample_dir):
    plan = executed_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "Arrow" not in plan
