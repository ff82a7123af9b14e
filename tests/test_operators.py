"""Test the generic operators against plain Python reference implementations."""

from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from newsloom.operators import skew
from newsloom.operators.components import find_component_roots
from newsloom.operators.expiry import compute_fill_times
from newsloom.operators.quantiles import exact_quantiles
from newsloom.operators.reachability import START, compute_link_depths
from newsloom.operators.running import (
    RANGE_ID,
    find_consecutive_runs,
    with_preceding_max,
    assign_range_ids,
    with_preceding_sum,
    with_group_min,
)
from tests.tables import create_df, to_sorted_tuples


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("hot_keys")


@pytest.fixture
def skewed_values():
    """Return values by key, skewed towards key 0 and including some nulls."""
    rng = Random(3)
    sizes = {0: 200, 1: 30, 2: 3, 3: 1}
    return {
        key: [rng.choice((None, *range(-9, 99))) for _ in range(size)]
        for key, size in sizes.items()
    }


def create_df_from_groups(spark, groups):
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    return create_df(spark, rows, "key int, place int, value bigint")


@pytest.mark.parametrize("broadcast_keys", [1000, 1])
def test_groups_are_routed_by_size(
    spark, hot_keys, skewed_values, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    routed_df = skew.apply_by_group_size(
        create_df_from_groups(spark, skewed_values),
        ["key"],
        ordinary=lambda df: df.withColumn("way", lit("ordinary")),
        hot=lambda df: df.withColumn("way", lit("hot")),
    )
    expected = [(0, "hot", 200), (1, "hot", 30), (2, "ordinary", 3), (3, "ordinary", 1)]
    assert to_sorted_tuples(routed_df.groupBy("key", "way").count()) == expected


def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, hot_keys
):
    keys = [1] * 400 + [None] * 50 + [2, 3] + [4] * 50
    df = create_df(spark, enumerate(keys), "id int, key int")
    lookup_df = create_df(
        spark, [(1, "hot"), (2, "rare"), (9, "unused")], "key int, name string"
    )
    joined_df = skew.salted_left_join(df, "key", spread_by="id")(lookup_df)
    assert to_sorted_tuples(joined_df, "id", "name") == list(
        enumerate(map({1: "hot", 2: "rare"}.get, keys))
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(keys) / 2
    )


def test_range_ids_are_ordered_and_balanced(spark, hot_keys, skewed_values):
    ranged_df = assign_range_ids(
        create_df_from_groups(spark, skewed_values), "key", "place"
    )
    range_ids = [
        range_id
        for *_, range_id in to_sorted_tuples(ranged_df, "key", "place", RANGE_ID)
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < len(range_ids) / 4


def test_preceding_sum_preceding_max_and_group_min(spark, either_way, skewed_values):
    df = create_df_from_groups(spark, skewed_values)
    value_col = col("value")
    df = with_preceding_sum(df, "sum", value_col, keys=["key"], order=["place"])
    df = with_preceding_max(df, "max", value_col, keys=["key"], order=["place"])
    df = with_group_min(df, "min", value_col, keys=["key"])

    def non_null(values):
        return [value for value in values if value is not None]

    assert to_sorted_tuples(df, "key", "place", "sum", "max", "min") == [
        (
            key,
            i,
            sum(non_null(values[:i])),
            max(non_null(values[:i]), default=None),
            min(non_null(values)),
        )
        for key, values in skewed_values.items()
        for i in range(len(values))
    ]


def test_preceding_max_preserves_duplicate_rows(spark, either_way):
    df = create_df(
        spark,
        [(0, 0, 5)] * 5000 + [(0, 1, 3)] * 2 + [(0, 2, 9)] * 2,
        "key int, place int, value bigint",
    )
    result_df = with_preceding_max(
        df, "max", col("value"), keys=["key"], order=["place"]
    )
    expected = [(0, None, 1), (0, 5, 4999), (1, 5, 2), (2, 5, 1), (2, 9, 1)]
    assert to_sorted_tuples(result_df.groupBy("place", "max").count()) == expected


@pytest.mark.parametrize("numbers_per_piece", [1, 4, 4096])
def test_consecutive_runs_span_bucket_boundaries(spark, numbers_per_piece):
    numbers = sorted(Random(5).sample(range(120), 95))
    df = create_df(
        spark,
        [(1, number, -number) for number in numbers],
        "key int, number bigint, score bigint",
    )
    runs = [
        [number for _, number in run]
        for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    ]
    result_df = find_consecutive_runs(df, ["key"], "number", "score", numbers_per_piece)
    assert to_sorted_tuples(result_df, "first", "last", "score") == [
        (run[0], run[-1], -run[-1]) for run in runs
    ]


def test_exact_quantiles(spark):
    rng = Random(11)
    groups = {
        0: [int(rng.gauss(0, 1e6)) for _ in range(999)],
        1: [5] * 40 + [6],
        2: [7],
        3: [-1, 10**12],
    }
    result_df = exact_quantiles(
        create_df_from_groups(spark, groups),
        ["key"],
        "value",
        {"least": 0, "median": 0.5, "p95": 0.95},
    )
    expected = [
        (key, *np.quantile(values, [0, 0.5, 0.95])) for key, values in groups.items()
    ]
    np.testing.assert_allclose(to_sorted_tuples(result_df), expected, rtol=1e-12)


def test_cache_entry_is_refilled_only_after_expiry(spark, either_way):
    times = list(accumulate(Random(2).choices((1, 2, 3, 10, 25), k=60)))
    fill_times = [times[0]]
    for time in times:
        if time >= fill_times[-1] + 10:
            fill_times.append(time)
    candidates_df = create_df(
        spark,
        [*(("busy", time) for time in times), ("quiet", 4), ("quiet", 5)],
        "entry string, at bigint",
    )
    assert to_sorted_tuples(compute_fill_times(candidates_df, lifetime=10)) == [
        *(("busy", time) for time in fill_times),
        ("quiet", 4),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
    ]
    roots_df = find_component_roots(
        create_df(spark, [*edges, *edges[:5], (9000, 9000)], "one bigint, other bigint")
    )
    components = (range(500), [*range(1000, 1200), 2000], range(7000, 7003))
    assert to_sorted_tuples(roots_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def depths_of(spark, pages):
    rows = [(fetch_id, *page) for fetch_id, page in enumerate(pages)]
    schema = "fetch_id bigint, crawl_id bigint, story_url string, links array<string>"
    return to_sorted_tuples(compute_link_depths(create_df(spark, rows, schema)))


def test_link_depth_uses_shortest_path_in_cyclic_graph(spark, either_way):
    links = {
        START: ["a", "gone"],
        "a": ["a", "b"],
        "b": ["c", "a"],
        "c": ["d", "gone"],
        "island": ["a", "far"],
    }
    pages = [
        *((1, story, targets) for story, targets in links.items()),
        (2, "a", ["b"] * 9),
        (3, START, []),
    ]
    expected = [
        ("a", 1, True),
        ("b", 2, True),
        ("c", 3, True),
        ("d", 4, False),
        ("gone", 1, False),
    ]
    assert depths_of(spark, pages) == [(1, *row) for row in expected]


def test_link_depth_matches_bfs_on_deep_crawl_with_shortcuts(spark, hot_keys):
    links = {START: ["0"]} | {
        str(node): [str(node + 1), str(max(node - 1, 0))] for node in range(3000)
    }
    links["3"].append("2990")
    links["2995"].append("200")
    depths, queue = {START: 0}, [START]
    for story in queue:
        for target in links.get(story, []):
            if target not in depths:
                depths[target] = depths[story] + 1
                queue.append(target)
    expected = sorted(
        (1, story, depth, story in links) for story, depth in depths.items() if depth
    )
    assert max(depths.values()) > 1000
    assert (
        depths_of(spark, [(1, story, targets) for story, targets in links.items()])
        == expected
    )
