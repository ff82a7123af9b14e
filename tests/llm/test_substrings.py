import random
from collections import Counter

import pytest

from newsloom.llm.substrings import remove_repeated_substrings, iter_repeat_levels
from tests.llm.corpora import (
    as_multiset,
    documents,
    executed_plan,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def naive_deduplicate_substrings(rows, window_size):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def get_cleaned_rows(docs, **options):
    return as_multiset(
        remove_repeated_substrings(docs, **options).select(
            "doc_id", "n_words", "n_removed", "text"
        )
    )


def make_overlapping_rows():
    """Generate texts from a few shared passages and a vocabulary small enough that short windows repeat."""
    rng = random.Random(0)
    passages = [random_text(seed, 90).split() for seed in range(4)]

    def sample_segment():
        start = rng.randrange(60)
        shared_words = rng.choice(passages)[start : start + rng.randrange(50)]
        return (
            shared_words
            if rng.random() < 0.5
            else random_text(rng.randrange(10**9), rng.randrange(30), 3).split()
        )

    texts = [
        rng.choice([" ", "\n", "\t "]).join(
            word for _ in range(4) for word in sample_segment()
        )
        for _ in range(80)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "window, first_level, block_bytes",
    [(20, 5, 1500), (20, 5, 10**7), (13, 2, 4000), (3, 5, 4000), (1, 1, 9000)],
)
def test_deduplication_matches_sequential_scan(spark, window, first_level, block_bytes):
    rows = make_overlapping_rows()
    result = get_cleaned_rows(
        documents(spark, rows),
        window=window,
        first_level=first_level,
        block_bytes=block_bytes,
    )
    assert result == as_multiset(naive_deduplicate_substrings(rows, window))


def test_keeps_first_occurrences_and_reports_removed_spans(spark):
    passage = random_text(1, 20)
    short_passage = random_text(2, 19)
    texts = [
        f"{short_passage} x {passage}",
        f"a b {passage} c {short_passage} d {passage}",
        f"{passage} {'la ' * 25}",
    ]
    result = (
        remove_repeated_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(2, 22), (43, 63)],
        [(0, 20), (21, 45)],
    ]
    assert [row.text for row in result] == [texts[0], f"a b c {short_passage} d", "la"]


def test_windows_do_not_cross_document_boundaries(spark):
    words = random_text(1, 20).split()
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:])), (3, " ".join(words))]
    assert not any(
        row.n_removed
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*edge_case_rows(), (9, random_text(1, 70))]
    assert get_cleaned_rows(
        with_clashing_columns(documents(spark, rows)), block_bytes=10**5
    ) == as_multiset(naive_deduplicate_substrings(rows, 20))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert get_cleaned_rows(documents(spark, rows)) == as_multiset(
        (doc_id, 0, 0, "") for doc_id, _ in rows
    )
    assert list(iter_repeat_levels(documents(spark, rows))) == []


def test_window_length_doubles_until_no_window_repeats(spark):
    rows, expected, length = make_overlapping_rows(), {}, 5
    while True:
        windows_by_doc = {
            doc_id: sliding_windows(split_words(text), length) for doc_id, text in rows
        }
        counts = Counter(
            window for windows in windows_by_doc.values() for window in windows
        )
        repeated_positions = {
            doc_id: {
                start + offset
                for start, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(length)
            }
            for doc_id, windows in windows_by_doc.items()
        }
        if not any(repeated_positions.values()):
            break
        expected[length] = {
            doc_id: len(positions)
            for doc_id, positions in repeated_positions.items()
            if positions
        }
        length *= 2
    levels = iter_repeat_levels(documents(spark, rows), block_bytes=8000)
    assert {length: dict(coverage.collect()) for length, coverage in levels} == expected
    assert len(expected) >= 4


def test_all_levels_reuse_one_text_shuffle(spark, sample_dir):
    plan = executed_plan(
        remove_repeated_substrings(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == 1
