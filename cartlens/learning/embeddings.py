"""Item embeddings that give similar vectors to items viewed in the same browsing sequences.

Each item is initialized with a random vector, then iteratively updated to the weighted mean of its neighbours'.
This is a random projection of the transition probabilities of a short random walk (Chen et al., "Fast and Accurate
Network Embeddings via Very Sparse Random Projection", 2019). Each iteration is one striped join and one aggregation,
so the neighbours of a high-degree node are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.graph import symmetrize, node_degrees
from cartlens.operators.stripes import striped_join
from cartlens.plans.browsing import browsing_graph
from cartlens.schema import VIEW
from cartlens.scratch import IterationCheckpoints
from cartlens.sources.tables import load_events

DIMENSIONS = 32
WALK_STEPS = 4


def _l2_normalize(vector: Column) -> Column:
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.zip_with(vector, F.array_repeat(norm, F.size(vector)), F.try_divide)


def embed_items(
    events: DataFrame,
    dimensions: int = DIMENSIONS,
    steps: int = WALK_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` for each viewed item, so dot products equal cosine similarity."""
    graph = browsing_graph(events)
    axes = [f"axis_{index}" for index in range(dimensions)]
    # Add a self-loop of weight 1 to each item so that isolated items also get a vector.
    edges = symmetrize(graph.edges).union(graph.loops(1))
    degrees = node_degrees(edges)

    # Scale down high-degree items and subtract most of the mean, or all embeddings would converge to the same vector.
    noise = (
        (
            F.xxhash64("source", F.lit(f"{seed} {axis}")) / 2.0**63 / F.sqrt("degree")
        ).alias(axis)
        for axis in axes
    )
    initial_vectors = degrees.select("source", "degree", *noise)
    means = initial_vectors.agg(
        *(F.sum(F.col(axis) * F.col("degree")) / (F.sum("degree") + 1) for axis in axes)
    ).first()
    vectors = initial_vectors.select(
        "source",
        *((F.col(axis) - (mean or 0.0)).alias(axis) for axis, mean in zip(axes, means)),
    )

    weighted_means = [
        (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)
        for axis in axes
    ]
    checkpoints = IterationCheckpoints()
    with striped_join(edges) as join_edges:
        for _ in range(steps):
            vectors = checkpoints.store(
                join_edges(vectors)
                .groupBy("target")
                .agg(*weighted_means)
                .toDF("source", *axes)
            )
    item_vectors = graph.named(
        vectors.select(F.col("source").alias("id"), F.array(*axes).alias("vector"))
    )
    return item_vectors.select("node", _l2_normalize(F.col("vector"))).toDF(
        "item_id", "embedding"
    )


def item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item embeddings for finding substitutes and for use as model features."""
    return embed_items(load_events(spark, data_dir, VIEW))
