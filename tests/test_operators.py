"""Tests comparing the skew-resistant operators with plain Spark or brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens.operators import cooccurrence, ordered, skew
from cartlens.operators.cooccurrence import (
    nearest_neighbors,
    repeated_pairs,
    spanning_pairs,
)
from cartlens.operators.graph import (
    Graph,
    louvain_communities,
    connected_components,
    canonicalize_labels,
    pagerank,
)
from cartlens.operators.ranking import top_per_group
from cartlens.operators.set_similarity import similar_sets
from cartlens.operators.skew import (
    transform_by_key_size,
    explode_range,
    skew_join,
    tiled_join,
)
from cartlens.scratch import materialize
from tests.support import frame, plan_of, rows_of, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed 900-row DataFrame where one hot key has two thirds of the rows and some keys are null."""
    rng = random.Random(0)
    keys = ["hot"] * 600 + [rng.choice([None, *"abcdefgxyz"]) for _ in range(300)]
    rows = [
        (key, i, rng.randrange(9), i if i % 250 == 7 else None)
        for i, key in enumerate(keys)
    ]
    return materialize(
        frame(spark, rows, "key string, place long, value long, rare long")
    )


def random_sets(num_sets: int, universe_size: int, seed: int) -> dict[str, set[str]]:
    """Generate sets of widely varying size, with members drawn from a Zipf distribution."""
    rng = random.Random(seed)
    members = [f"m{i}" for i in range(universe_size)]
    weights = [1 / (rank + 1) for rank in range(universe_size)]
    return {
        f"s{i}": set(rng.choices(members, weights, k=rng.choice([1, 3, 8, 60])))
        for i in range(num_sets)
    }


def stored_sets(spark, sets: dict[str, set[str]], schema: str):
    return materialize(
        frame(
            spark,
            [(name, member) for name, members in sets.items() for member in members],
            schema,
        )
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(rows_of(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_ordered_scans_match_window_functions_and_split_hot_key(lopsided):
    value, sparse = F.col("value"), F.col("rare")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("place")
    cases = {
        "number": (ordered.row_number(), F.row_number().over(ordered_window)),
        "running": (ordered.running_sum(value), F.sum(value).over(ordered_window)),
        "total": (ordered.group_sum(value), F.sum(value).over(key_window)),
        "before": (ordered.lag(value), F.lag(value).over(ordered_window)),
        "after": (ordered.lead(value), F.lead(value).over(ordered_window)),
        "known": (
            ordered.forward_fill(sparse),
            F.last(sparse, ignorenulls=True).over(ordered_window),
        ),
    }
    actual = ordered.scan_in_order(
        lopsided, ["key"], ["place"], **{name: pair[0] for name, pair in cases.items()}
    )
    assert sorted_rows(actual) == sorted_rows(
        lopsided.withColumns({name: pair[1] for name, pair in cases.items()})
    )
    assert largest_task_share(actual) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    right = frame(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, extra int"
    )
    assert sorted_rows(skew_join(lopsided, right, ["key"], how)) == sorted_rows(
        lopsided.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(lopsided):
    assert (
        largest_task_share(
            skew_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        )
        < 0.3
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    key = (
        F.when(F.col("id") < 1500 * 60, F.col("id") % 1500)
        .otherwise(F.col("id"))
        .alias("key")
    )
    df = materialize(spark.range(1500 * 60 + 10).select(key, "id"))
    salt = skew.Salt.for_lookups(df, ["key"])
    salts_per_key = (
        salt.spread(df, "lane")
        .groupBy("key")
        .agg(F.countDistinct("lane").alias("lanes"))
    )
    assert sorted_rows(salts_per_key.groupBy("lanes").count()) == [(1, 10), (3, 1500)]
    assert [subset.count() for subset in salt.part(df)] == [10, 1500 * 60]
    assert salt.join(df, df.groupBy("key").count()).count() == 1500 * 60 + 10


def test_transform_by_key_size_routes_each_row_to_one_branch(spark):
    df = frame(spark, [("hot",), (None,)] * 50 + [("calm",)] * 3, "key string")
    routed_df = transform_by_key_size(
        df,
        ["key"],
        ordinary=lambda subset: subset.withColumn("way", F.lit("ordinary")),
        hot=lambda subset: subset.withColumn("way", F.lit("hot")),
    )
    assert Counter(rows_of(routed_df)) == {
        ("hot", "hot"): 50,
        (None, "hot"): 50,
        ("calm", "ordinary"): 3,
    }


def test_tiled_join_matches_plain_join_and_balances_partitions(lopsided):
    left = lopsided.select("key", "place")
    right = lopsided.where("value = 0").select("key", "place").toDF("key", "to")
    joined_df = tiled_join(left, right, ["key"])
    assert sorted_rows(joined_df) == sorted_rows(left.join(right, "key"))
    assert largest_task_share(joined_df) < 0.3


def test_explode_range_spans_chunk_boundaries(spark):
    sizes_df = frame(spark, [(0,), (1,), (7,), (30,), (None,)], "size int")
    expected = [(size, number) for size in (1, 7, 30) for number in range(1, size + 1)]
    assert sorted_rows(explode_range(sizes_df, F.col("size"), "number")) == expected


def test_top_per_group_applies_limit_before_shuffle(lopsided):
    plan = plan_of(top_per_group(lopsided, ["key"], ["place"], 3, "rank"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("large_group", [1, 14, 100])
def test_repeated_pairs_and_nearest_neighbors_match_brute_force(
    spark, monkeypatch, large_group
):
    monkeypatch.setattr(cooccurrence, "LARGE_GROUP", large_group)
    item_groups = {
        item: groups | {"giant"} for item, groups in random_sets(60, 30, seed=1).items()
    }
    members = stored_sets(spark, item_groups, "item string, group string").select(
        "group", "item"
    )

    def overlap(item: str, other: str) -> int:
        return len(item_groups[item] & item_groups[other])

    def nearest(item: str) -> list[str]:
        candidates = sorted(item_groups.keys() - {item})
        return sorted(
            candidates,
            key=lambda other: -Fraction(
                overlap(item, other) ** 2, len(item_groups[other])
            ),
        )[:4]

    assert sorted(
        (*sorted(pair), count) for *pair, count in rows_of(repeated_pairs(members))
    ) == [
        (*pair, overlap(*pair))
        for pair in combinations(sorted(item_groups), 2)
        if overlap(*pair) > 1
    ]
    assert sorted_rows(nearest_neighbors(members, 4).drop("cosine")) == sorted(
        (item, rank, other, overlap(item, other))
        for item in item_groups
        for rank, other in enumerate(nearest(item), 1)
    )


def test_large_group_is_not_expanded_into_pairs(spark):
    large_df = spark.range(100_000).select(
        F.lit("giant").alias("group"), F.col("id").cast("string").alias("item")
    )
    members = materialize(
        large_df.union(
            frame(spark, [("small", "1"), ("small", "2")], "group string, item string")
        )
    )
    assert rows_of(repeated_pairs(members)) == [("1", "2", 2)]


def test_spanning_pairs_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "LARGE_GROUP", 14)
    rng = random.Random(3)
    item_groups = {
        f"i{i}": {f"g{rng.randrange(45)}" for _ in range(rng.randint(1, 4))}
        for i in range(250)
    }
    members = stored_sets(spark, item_groups, "item string, group string").select(
        "group", "item"
    )
    actual, expected = (
        sorted_rows(
            canonicalize_labels(
                connected_components(
                    pairs.select("item", "other").toDF("source", "target")
                )
            )
        )
        for pairs in (spanning_pairs(members), repeated_pairs(members))
    )
    assert actual == expected and len({component for _, component, _ in expected}) > 10


def test_identical_large_groups_are_not_expanded_into_pairs(spark):
    members = materialize(
        spark.range(100_000)
        .select(F.explode(F.lit(["a", "b"])), "id")
        .toDF("group", "item")
    )
    assert sorted_rows(spanning_pairs(members)) == [
        (item, 0) for item in range(1, 100_000)
    ]
    assert sorted_rows(nearest_neighbors(members, 2)) == [
        (item, rank, other, 2, 1.0)
        for item in range(100_000)
        for rank, other in zip((1, 2), (other for other in range(3) if other != item))
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5)])
def test_similar_sets_match_brute_force(spark, threshold):
    sets = random_sets(120, 25, seed=2)
    jaccard_by_pair = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right])
        )
        for left, right in combinations(
            sorted(name for name in sets if len(sets[name]) >= 2), 2
        )
    }
    actual = similar_sets(
        stored_sets(spark, sets, "owner string, item string"), threshold, min_size=2
    )
    expected = [
        (*pair, float(jaccard))
        for pair, jaccard in jaccard_by_pair.items()
        if jaccard >= threshold
    ]
    assert expected and sorted_rows(actual.drop("shared")) == expected


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_reference_power_iteration(spark, iterations):
    edge_rows = [
        ("a", "b", 3),
        ("a", "dead end", 1),
        ("b", "a", 1),
        ("entrance", "a", 2),
    ]
    dangling_nodes = ["dead end", "island"]
    out_weights = {"a": 4, "b": 1, "entrance": 2}
    scores = dict.fromkeys([*out_weights, *dangling_nodes], 1 / 5)
    for _ in range(iterations):
        inflows = dict.fromkeys(
            scores, sum(scores[node] for node in dangling_nodes) / 5
        )
        for source, target, weight in edge_rows:
            inflows[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.2 / 5 + 0.8 * inflow for node, inflow in inflows.items()}

    rows = edge_rows + [(node, None, 1) for node in dangling_nodes]
    graph = Graph.numbered(
        frame(spark, rows, "source string, target string, weight long")
    )
    assert dict(rows_of(pagerank(graph, iterations, damping=0.8))) == pytest.approx(
        scores
    )


def test_connected_components_handle_long_chains(spark):
    edges = frame(
        spark,
        [(node, node + 1) for node in range(400) if node != 299],
        "source long, target long",
    )
    components = canonicalize_labels(connected_components(edges))
    assert sorted_rows(components) == [
        (node, 0, 300) if node < 300 else (node, 300, 101) for node in range(401)
    ]


def test_louvain_merges_communities_beyond_local_move_optimum(spark):
    """In a ring of 40 triangles, no single-node move improves modularity, but merging adjacent triangles does."""
    edges = [(node, (node + 1) % 120, 1) for node in range(120)] + [
        (node, node + 2, 1) for node in range(0, 120, 3)
    ]
    graph = Graph.numbered(frame(spark, edges, "source long, target long, weight long"))
    labels = dict(rows_of(louvain_communities(graph, least_gain=0.01)))
    volumes = Counter(labels[node] for edge in edges for node in edge[:2])
    internal_fraction = sum(
        labels[source] == labels[target] for source, target, _ in edges
    ) / len(edges)
    baseline = 3 / 4 - 1 / 40
    assert (
        internal_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > baseline + 0.08
    )
