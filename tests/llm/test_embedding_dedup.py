"""Tests for HNSW search and embedding deduplication against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartlens.llm.embedding_dedup import (
    EmbeddingIndex,
    EmbeddingDedupConfig,
    tune_beam_width,
)
from cartlens.llm.hnsw import Hnsw
from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import frame, rows_of, sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def synthetic_vectors(seed: int) -> np.ndarray:
    """Generate random vectors mixed with near and exact duplicates.

    Includes pairs on both sides of the similarity threshold, a tight cluster, a loose cluster and a transitive chain.
    """
    rng = np.random.default_rng(seed)
    base = normalize(rng.standard_normal((2500, 64)))

    def perturb(centres: np.ndarray, count: int, noise: float) -> np.ndarray:
        return centres + noise * normalize(rng.standard_normal((count, 64)))

    angles = np.arange(8)[:, None] * 0.4
    chain = np.cos(angles) * base[500] + np.sin(angles) * base[501]
    clusters = [
        perturb(base[502], 600, 0.05),
        perturb(base[503], 80, 0.33),
        base[[504] * 50 + [0] * 3],
    ]
    return rng.permutation(
        np.vstack([base, 3 * perturb(base[:400], 400, 0.47), chain, *clusters])
    )


def test_edges_and_components_approximate_brute_force(spark, as_if_large):
    vectors = synthetic_vectors(1)
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    true_counts = adjacency.sum(axis=1) - 1
    true_groups = np.array(
        list(
            reference_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )

    index = EmbeddingIndex.of(frame(spark, enumerate(vectors.tolist()), SCHEMA))
    vec_ids, counts, groups, is_kept = map(
        np.array, zip(*sorted_rows(index.duplicates()))
    )
    assert (
        vec_ids.tolist() == list(range(len(vectors)))
        and (is_kept == (groups == vec_ids)).all()
    )
    assert (
        (counts <= true_counts).all()
        and (true_groups[groups] == true_groups).all()
        and counts.sum() % 2 == 0
    )
    assert (counts / np.maximum(true_counts, 1))[true_counts > 0].mean() >= 0.99
    assert (groups == true_groups).mean() >= 0.995
    assert all(
        recall >= 0.95 for (recall,) in rows_of(index.nodes.select("recall").distinct())
    )


def test_beam_width_increases_until_recall_target_is_met():
    vectors = normalize(np.random.default_rng(2).standard_normal((1500, 32))).astype(
        np.float32
    )
    graph = Hnsw.build(vectors, degree=3, beam=6)
    relaxed, strict = (
        tune_beam_width(graph, EmbeddingDedupConfig(first_beam=1, least_recall=recall))
        for recall in (0.3, 1.0)
    )
    assert 1 < relaxed[0] < strict[0] and 0.3 <= relaxed[1] < strict[1] == 1


@pytest.mark.parametrize("size", [1, 2, 3, 17, 300])
def test_full_beam_width_returns_every_node_once(size):
    vectors = normalize(np.random.default_rng(size).standard_normal((size, 8))).astype(
        np.float32
    )
    matches = [
        node
        for _, nodes in Hnsw.build(vectors, 2, 4).within(vectors[-1:], -2, size)
        for node in nodes
    ]
    assert sorted(matches) == list(range(size))


@pytest.mark.parametrize("shard_rows", [1, 1000])
def test_handles_edge_case_vectors_and_ties(spark, shard_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [5.0, 0.0]),
        (2, [4.0, 3.0]),
        (3, [1e300, -1e299]),
        (4, [5.0, 0.0]),
        (5, [-5.0, 0.0]),
    ]
    rows += [(6, [5.0, 0.0, 0.0]), (7, [1e-320]), (8, [2.0])]
    rows += [
        (2, [4.0, 3.0]),
        (2, [-5.0, 0.0]),
        (None, [5.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "shard", "copies", "kept"
    )
    assert sorted_rows(
        EmbeddingIndex.of(
            vectors, EmbeddingDedupConfig(threshold=0.8, shard_rows=shard_rows)
        ).duplicates()
    ) == [
        (1, 3, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 3, 1, False),
        (5, 0, 5, True),
        (6, 0, 6, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]


def test_high_dimensional_vectors_use_more_shards(spark):
    vectors = np.random.default_rng(3).standard_normal((40, 500))
    rows = enumerate(np.vstack([vectors, 3 * vectors]).tolist())
    index = EmbeddingIndex.of(
        frame(spark, rows, SCHEMA), EmbeddingDedupConfig(shard_components=4000)
    )
    assert index.shards >= 10
    assert sorted_rows(index.duplicates()) == [
        (vec_id, 1, vec_id % 40, vec_id < 40) for vec_id in range(80)
    ]
