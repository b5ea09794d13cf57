"""Tests that vectors propagated along edges are partially aggregated before the shuffle."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartlens.learning.embeddings import embed_items
from cartlens.operators.stripes import striped_join
from cartlens.scratch import materialize
from tests.support import action, events_of, frame, shuffled_rows, sorted_rows


def test_striped_join_matches_plain_join_and_distributes_hub_edges(spark, monkeypatch):
    monkeypatch.setattr("cartlens.operators.stripes.EDGES_PER_TILE", 100)
    edge_rows = [edge for node in range(400) for edge in ((0, node), (node, 0))]
    edges = materialize(frame(spark, edge_rows, "source long, target long"))
    values = frame(
        spark, [(node, -node) for node in range(390)], "source long, value long"
    )
    with striped_join(edges) as join_edges:
        assert sorted_rows(join_edges(values)) == sorted_rows(
            edges.join(values, "source").drop("source")
        )
        partition_sizes = sorted_rows(
            join_edges(values).groupBy(F.spark_partition_id()).count()
        )
    assert max(count for _, count in partition_sizes) < len(edge_rows) / 2


def test_shuffled_vectors_per_item_are_bounded_regardless_of_degree(spark):
    rng, num_items = random.Random(0), 50
    events = events_of(
        spark,
        [action(second, item=f"i{rng.randrange(num_items)}") for second in range(2000)],
    )
    with shuffled_rows(spark, in_plans_with="axis_0") as counts:
        assert len(sorted_rows(embed_items(events, dimensions=2, steps=2))) == num_items
    assert num_items <= max(counts) <= 4 * num_items
