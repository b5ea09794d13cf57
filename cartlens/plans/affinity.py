"""Affinity analysis: market baskets, item similarity by buyers and user similarity by viewed items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_behavior
from cartlens.operators.cooccurrence import (
    repeated_pairs_with_counts,
    nearest_neighbors,
    spanning_pairs,
)
from cartlens.operators.graph import connected_components, canonicalize_labels
from cartlens.operators.set_similarity import similar_sets
from cartlens.schema import BUY, VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

NUM_NEIGHBORS = 10
LOOK_ALIKE_JACCARD = Fraction(1, 2)
LOOK_ALIKE_MIN_ITEMS = 5


def _distinct_purchased_items(events: DataFrame, group_key: Column) -> DataFrame:
    purchases = events.where(is_behavior(BUY))
    return materialize(
        purchases.select(
            group_key.alias("group"), F.col("item_id").alias("item")
        ).distinct()
    )


def _baskets(events: DataFrame) -> DataFrame:
    """Group purchases into one basket per user and date. The fixed-width date prefix prevents key collisions."""
    return _distinct_purchased_items(
        events, F.concat(F.col("event_date").cast("string"), "user_id")
    )


def basket_pairs(events: DataFrame) -> DataFrame:
    """Return ordered item pairs that co-occur in at least two baskets, with confidence and lift."""
    baskets = _baskets(events)
    total_baskets = baskets.agg(F.countDistinct("group")).scalar()
    pair_count = F.col("shared")
    expected_count = (
        F.col("item_groups").cast("double") * F.col("other_groups") / total_baskets
    )
    return repeated_pairs_with_counts(baskets).select(
        F.col("item").alias("item_id"),
        F.col("other").alias("other_item_id"),
        pair_count.alias("baskets"),
        (pair_count / F.col("item_groups")).alias("confidence"),
        (pair_count / expected_count).alias("lift"),
    )


def basket_groups(events: DataFrame) -> DataFrame:
    """Assign each purchased item to a connected component, linking items that co-occur in at least two baskets."""
    baskets = _baskets(events)
    edges = spanning_pairs(baskets).toDF("source", "target")
    nodes = baskets.select(F.col("item").alias("node")).distinct()
    labels = nodes.join(connected_components(edges), "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    return canonicalize_labels(labels).toDF("item_id", "group_id", "group_size")


def also_bought(events: DataFrame, num_neighbors: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each item's ``num_neighbors`` nearest neighbors by the cosine similarity of their buyer sets."""
    neighbors = nearest_neighbors(
        _distinct_purchased_items(events, F.col("user_id")), num_neighbors
    )
    return neighbors.toDF(
        "item_id", "neighbor_rank", "other_item_id", "shared_buyers", "similarity"
    )


def look_alike_users(
    events: DataFrame,
    threshold: Fraction = LOOK_ALIKE_JACCARD,
    min_items: int = LOOK_ALIKE_MIN_ITEMS,
) -> DataFrame:
    """Return pairs of users whose sets of viewed items have a Jaccard index of at least ``threshold``."""
    viewed = (
        events.where(is_behavior(VIEW))
        .select("user_id", "item_id")
        .toDF("owner", "item")
        .distinct()
    )
    return similar_sets(materialize(viewed), threshold, min_items).toDF(
        "user_a", "user_b", "shared_items", "jaccard"
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items bought by the same user on the same day, for product bundling."""
    return basket_pairs(load_events(spark, data_dir, BUY))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items connected by repeated co-purchases, so they can be stocked together."""
    return basket_groups(load_events(spark, data_dir, BUY))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten most similar items by buyer overlap, for "customers also bought" recommendations."""
    return also_bought(load_events(spark, data_dir, BUY))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who viewed nearly the same items, for look-alike audiences and duplicate-account review."""
    return look_alike_users(load_events(spark, data_dir, VIEW))
