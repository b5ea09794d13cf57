"""Repeated neighbor aggregation without reshuffling the edges.

Edges stay partitioned by source. Each target row is sent once to every partition with an edge to it, and each
source is aggregated within its partition. Only hubs, whose edges are partitioned by target, need a further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.skew import Salt, Transform
from cartlens.session import default_settings

EDGES_PER_PARTITION = 2_000_000
MIN_EDGES_PER_PARTITION = 50_000

# Allow a join on (_part, target) to reuse a partitioning on _part alone.
_SPARK_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@contextmanager
def neighbor_summaries(
    edges: DataFrame,
    sources: DataFrame,
    summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> Iterator[Transform]:
    """Yield a reusable transform that joins a table to materialized ``edges`` on ``target`` and aggregates by ``source``.

    ``summarize`` receives the joined rows, including the matching ``sources`` columns, and the extra keys it must
    include in every ``groupBy``. Materialize results before exiting the context.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    parallelism = min(
        edge_count // MIN_EDGES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(math.ceil(edge_count / EDGES_PER_PARTITION), parallelism, 2)

    def partition_by_source(df: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.xxhash64("source"), F.lit(num_partitions)).cast("int")
        return df.withColumn("_part", partition_id).repartitionById(
            num_partitions, "_part"
        )

    with default_settings(spark, _SPARK_CONF), ExitStack() as cleanup_stack:

        def cache_eagerly(df: DataFrame) -> DataFrame:
            cleanup_stack.callback(df.persist().unpersist)
            # The planner only knows a cached DataFrame's partitioning once the cache is populated.
            df.count()
            return df

        salt, non_hub_edges, hub_edges = (
            Salt.for_lookups(edges, ["source"]),
            edges,
            None,
        )
        if salt.hot_keys():
            non_hub_edges, hub_edges = salt.part(edges)
            hub_edges = cache_eagerly(
                salt.join(hub_edges, sources).repartition(num_partitions, "target")
            )
        partitioned_edges = cache_eagerly(
            partition_by_source(non_hub_edges).join(
                partition_by_source(sources).hint("shuffle_hash"), ["_part", "source"]
            )
        )
        target_partitions = (
            partitioned_edges.select("_part", "target")
            .distinct()
            .repartition(num_partitions, "target")
        )
        routing_table = cache_eagerly(
            target_partitions.groupBy("target").agg(
                F.collect_list("_part").alias("_parts")
            )
        )

        def aggregate_neighbors(targets: DataFrame) -> DataFrame:
            targets = targets.repartition(num_partitions, "target").hint("shuffle_hash")
            replicas = (
                routing_table.join(targets, "target")
                .withColumn("_part", F.explode("_parts"))
                .drop("_parts")
            )
            joined = partitioned_edges.join(
                replicas.repartitionById(num_partitions, "_part").hint("shuffle_hash"),
                ["_part", "target"],
            )
            summaries = summarize(joined, ["_part"]).drop("_part")
            return (
                summaries
                if hub_edges is None
                else summaries.unionByName(
                    summarize(hub_edges.join(targets, "target"), [])
                )
            )

        yield aggregate_neighbors
