"""PageRank and community detection on the graph of item-to-item browsing transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_behavior, row_count
from cartlens.functions.times import event_second
from cartlens.operators.graph import (
    Graph,
    louvain_communities,
    canonicalize_labels,
    pagerank,
)
from cartlens.operators.ordered import lead, scan_large_groups, scan_small_groups
from cartlens.operators.placement import repartition_by_size
from cartlens.operators.ranking import mode_per_key
from cartlens.operators.skew import transform_by_key_size, skew_join
from cartlens.plans.visits import SESSION_GAP_SECONDS
from cartlens.schema import VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

PAGERANK_ITERATIONS = 20
DAMPING = 0.85
MIN_MODULARITY_GAIN = 0.002


def browsing_graph(events: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> Graph:
    """Build a graph of all viewed items, where ``weight`` counts user transitions from one item to another.

    Views in the same second are ordered by item ID. Views more than ``max_gap`` seconds apart are not linked.
    """
    keys = ["user_id"]
    order_by = ["second", "item_id"]
    next_view = lead(F.struct(*order_by))
    # Duplicate views only produce self-transitions, which add no edge, so only hot users need deduplication.
    transitions = transform_by_key_size(
        events.where(is_behavior(VIEW)).select(
            "user_id", event_second().alias("second"), "item_id"
        ),
        keys,
        ordinary=lambda views: scan_small_groups(
            repartition_by_size(views, *keys), keys, order_by, next=next_view
        ),
        hot=lambda views: scan_large_groups(
            views.distinct(), keys, order_by, next=next_view
        ),
    )
    is_edge = (F.col("next.item_id") != F.col("item_id")) & (
        F.col("next.second") - F.col("second") <= max_gap
    )
    target = F.when(is_edge, F.col("next.item_id")).alias("target")
    edges = transitions.groupBy(F.col("item_id").alias("source"), target).agg(
        row_count().alias("weight")
    )
    return Graph.numbered(materialize(edges))


def hub_scores(
    events: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the weighted PageRank of every viewed item."""
    return pagerank(browsing_graph(events), iterations, damping).toDF(
        "item_id", "score"
    )


def browsed_together(
    events: DataFrame, least_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Assign every viewed item to a Louvain community, identified by its smallest item ID.

    A category that spans several communities may need subcategories. An item whose ``category`` differs from
    its ``community_category`` (the most frequent category in the community) may be miscategorized.
    """
    items = mode_per_key(events.where(is_behavior(VIEW)), "item_id", "category")
    communities = canonicalize_labels(
        louvain_communities(browsing_graph(events), least_gain)
    )
    members = materialize(
        communities.toDF("item_id", "community_id", "community_size").join(
            items, "item_id"
        )
    )
    top_categories = mode_per_key(members, "community_id", "category").toDF(
        "community_id", "community_category"
    )
    return skew_join(members, top_categories, ["community_id"]).select(
        "item_id", "community_id", "community_size", "category", "community_category"
    )


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank on the browsing graph, to find the hubs of the catalogue."""
    return hub_scores(load_events(spark, data_dir, VIEW))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items that are browsed together, to validate and refine the category tree."""
    return browsed_together(load_events(spark, data_dir, VIEW))
