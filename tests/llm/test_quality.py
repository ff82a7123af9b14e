import random
from collections import Counter

from pyspark.sql.functions import avg, col

from newsloom.llm.quality import (
    BASE_POLICY,
    POLICIES,
    RULES,
    STRICT_POLICY,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    build_ledger,
    drop_low_quality,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    executed_plan,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)

BASE_MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, keyed by the single rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 26)} {random_text(3, 48)} {random_text(2, 26)}",
    "many_symbols": random_text(4, 60).replace(" ", "## "),
    "few_letter_words": random_text(5, 40)
    + " "
    + " ".join(map(str, range(1000, 1020))),
    "shouting": random_text(6, 60).upper(),
    "short_words": " ".join(chr(0x4E00 + offset) for offset in range(60)),
    "long_words": random_text(7, 60).replace("word", "averyverylongword"),
    "garbled": random_text(8, 60).replace("word1", "w\ufffdrd"),
    "repeated_lines": random_text(9, 60) + "\nmenu" * 2,
    "too_long": random_text(10, 100_001),
}


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def low_quality_documents(spark):
    return documents(
        spark,
        enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                random_text(11, 50),
                LOW_QUALITY_TEXTS["shouting"][:200],
            ]
        ),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é😀", "<#>", " ", " ", "\n", "\r\n", "\t", "\xa0", "\x1c"]
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(300)
    ] + edge_case_rows()
    ledger = build_ledger(with_clashing_columns(documents(spark, rows)))
    assert as_multiset(ledger.select("doc_id", *BASE_MEASUREMENTS)) == as_multiset(
        (row[0], *measure(row[1])) for row in rows
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    failure_bits = dict(
        build_ledger(low_quality_documents(spark))
        .select("doc_id", "failure_bits")
        .collect()
    )
    assert {
        name: failure_bits[doc_id] for doc_id, name in enumerate(LOW_QUALITY_TEXTS)
    } == {rule.name: 1 << rule.bit for rule in RULES}
    assert failure_bits[len(LOW_QUALITY_TEXTS)] == 0


def test_policies_apply_to_saved_ledger(spark, output_dir):
    build_ledger(low_quality_documents(spark), output_dir)
    ledger = spark.read.parquet(output_dir)
    assert [
        apply_policy(ledger, policy).filter("kept").count() for policy in POLICIES
    ] == [9, 3, 1]
    assert all(
        policy.mask & BASE_POLICY.mask == BASE_POLICY.mask for policy in POLICIES
    )


def test_ablations_match_applying_modified_policies(spark):
    ledger = build_ledger(low_quality_documents(spark))
    entries = ledger.collect()
    rules_by_version = {policy.version: set(policy.rules) for policy in POLICIES}

    def count_kept(rules):
        word_counts = [
            entry.n_words
            for entry in entries
            if not entry.failure_bits & QualityPolicy(0, tuple(rules)).mask
        ]
        return len(word_counts), sum(word_counts)

    report = compute_ablations(ledger).collect()
    assert len(report) == len(POLICIES) * len(RULES)
    for row in report:
        rules = rules_by_version[row.policy_version]
        assert row.in_policy == (row.rule in rules)
        assert row.docs_failing == len(entries) - count_kept([row.rule])[0]
        assert (row.docs_kept_with, row.words_kept_with) == count_kept(
            rules | {row.rule}
        )
        assert (row.docs_kept_without, row.words_kept_without) == count_kept(
            rules - {row.rule}
        )


def test_drop_low_quality_preserves_schema_and_computes_metrics_once(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    filtered_docs = drop_low_quality(docs, STRICT_POLICY)
    assert filtered_docs.dtypes == docs.dtypes
    assert as_multiset(filtered_docs.select("doc_id")) == as_multiset(
        zip([None, 4, 4, 5, 5, -6])
    )
    plan = executed_plan(filtered_docs)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    ledger = build_ledger(documents(spark, []))
    assert (
        ledger.count()
        == compute_ablations(ledger).count()
        == drop_low_quality(documents(spark, [])).count()
        == 0
    )


def test_standard_policy_agrees_with_quality_labels(spark, large_sample_dir):
    policy_results = apply_policy(
        build_ledger(spark.read.parquet(f"{large_sample_dir}/documents.parquet"))
    )
    eval_docs = policy_results.filter(BASE_POLICY.keeps(col("failure_bits")))
    eval_docs = eval_docs.join(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        eval_docs.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05
