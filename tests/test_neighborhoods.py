"""Tests that neighbor aggregations do not shuffle the edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartlens.operators.graph import Graph, louvain_communities
from cartlens.operators.neighborhoods import neighbor_summaries
from cartlens.scratch import materialize
from tests.support import frame, shuffled_rows, sorted_rows


@pytest.mark.parametrize("hub_edges", [0, 100])
def test_neighbor_summaries_match_plain_join(spark, as_if_large, hub_edges):
    edge_rows = [(node, (node + step) % 100) for node in range(100) for step in (1, 7)]
    edges = materialize(
        frame(
            spark,
            edge_rows + [(0, node) for node in range(hub_edges)],
            "source long, target long",
        )
    )
    sources = materialize(
        frame(
            spark, [(node, node + 1) for node in range(100)], "source long, factor long"
        )
    )
    targets = frame(
        spark, [(node, node * node) for node in range(95)], "target long, value long"
    )

    def weighted_sum(df, group_cols):
        return df.groupBy(*group_cols, "source").agg(
            F.sum(F.col("factor") * F.col("value")).alias("total")
        )

    with neighbor_summaries(edges, sources, weighted_sum) as aggregate_neighbors:
        actual = sorted_rows(aggregate_neighbors(targets))
    assert actual == sorted_rows(
        weighted_sum(edges.join(sources, "source").join(targets, "target"), [])
    )


def test_louvain_local_move_shuffles_labels_not_edges(spark):
    n_nodes = 60
    edge_rows = [
        (src, dst, 1)
        for src in range(n_nodes)
        for dst in range(src % 2, n_nodes, 2)
        if dst != src
    ]
    graph = Graph.numbered(
        frame(spark, edge_rows, "source long, target long, weight long")
    )
    with shuffled_rows(spark, in_plans_with="volume") as counts:
        assert louvain_communities(graph, least_gain=0.9).count() == n_nodes
    assert n_nodes <= max(counts) <= 2 * n_nodes
