import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import crowds
from newsloom.llm.lsh_forest import LshForest
from newsloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from newsloom.llm.shingles import Shingles, SimilarityConfig
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingle_set(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_groups(rows):
    shingle_sets, groups = [shingle_set(row[1]) for row in rows], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            member[0]
            for member, member_group in zip(rows, groups)
            if member_group == group and member[0] is not None
        ]
        yield row[0], len(shingles), min(ids, default=None), row[0] == min(
            ids, default=None
        )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def near_duplicate_rows():
    """Return many variants of an absent original, a chain of small edits, texts sharing a passage, and small groups."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(1, 200), rng.randint(2, 4), rng)
        for _ in range(150)
    ] + [random_text(2, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{random_text(3, 80)} {random_text(seed, rng.randrange(5, 40))}"
        for seed in range(100, 160)
    ]
    texts += [
        apply_random_edits(random_text(seed, 100), n_edits, rng)
        for seed in range(200, 215)
        for n_edits in (0, 0, 1, 2)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_groups_match_brute_force_comparison(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 10_000)
    rows = near_duplicate_rows()
    assert as_multiset(near_duplicate_groups(documents(spark, rows))) == as_multiset(
        brute_force_groups(rows)
    )


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = random_text(9, 104).split()
    rows = [
        *edge_case_rows(),
        (10, random_text(1, 70).upper()),
        *enumerate(["a b c", "A\tb C", "a b b c", "Ä b", "ä b", "ONE"], 11),
        *enumerate([" ".join(words), " ".join(words[:89]), " ".join(words[16:])], 20),
    ]
    expected = list(brute_force_groups(rows))
    assert [row[2] for row in expected[-9:]] == [11, 11, 13, 14, 15, 16, 20, 20, 22]
    docs = with_clashing_columns(documents(spark, rows))
    assert as_multiset(near_duplicate_groups(docs)) == as_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        zip([1, 2, 3, 4, 5, 5, -6, 7, 8, 10, 11, 13, 14, 15, 16, 20, 22])
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [
        random_text(1, 300),
        apply_random_edits(random_text(1, 300), 12, random.Random(0)),
        "",
    ]
    left, right, _ = map(shingle_set, texts)
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.minhashes(3000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        len(left & right) / len(left | right), abs=0.03
    )
    assert shingles.overlap_matrix(np.array([0]), np.array([1, 2])).tolist() == [
        [len(left & right), 0]
    ]


def test_lsh_prefix_extends_only_for_oversized_regions(spark):
    oversized_region_paths = [
        0x10 << 48 | 1,
        0x10 << 48 | 2 << 40,
        0x10 << 48 | 3 << 40,
        0x20 << 48,
        0x30 << 48,
    ]
    entries = [
        (1, node, 10, path, 5, 0) for node, path in enumerate(oversized_region_paths)
    ]
    entries += [(2, node, 10, node << 48, 3, 7) for node in (7, 8, 9)]
    schema = "region long, node long, n_shingles long, path long, region_size long, anchor long"
    pairs = LshForest(leaf_size=3).candidates(
        spark.createDataFrame(entries, schema), SimilarityConfig()
    )
    leaf_pairs = [(1, 0), (2, 0), (2, 1)]
    adjacent_pairs = [(3, 2), (4, 3)]
    anchor_pairs = [(3, 0), (4, 0)]
    assert as_multiset(pairs) == as_multiset(
        [*leaf_pairs, *adjacent_pairs, *anchor_pairs, (8, 7), (9, 7), (9, 8)]
    )
