"""2D edge partitioning for joining wide rows, such as vectors, to graph edges before summing them per target.

A plain join on the source gives each task edges to all targets, so it shuffles about one partial sum per edge.
Here the edges are partitioned into a few bands by source and more stripes by target, and each task joins one tile
of that grid. Each target then receives one partial sum per band, and all stripes reuse the same shuffle of the rows.
The edges of a high-degree node are distributed across a whole band and a whole stripe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.skew import Transform
from cartlens.session import run_concurrently

EDGES_PER_TILE = 3_000_000
# Stripes are cheaper than bands: an extra band writes more partial sums, while an extra stripe only rereads the rows.
STRIPES_PER_BAND = 6


@contextmanager
def striped_join(edges: DataFrame) -> Iterator[Transform]:
    """Yield a reusable function that joins a table to materialized ``edges`` on ``source``, shuffling them once."""
    spark = edges.sparkSession
    num_tiles = max(
        math.ceil(edges.count() / EDGES_PER_TILE), spark.sparkContext.defaultParallelism
    )
    num_bands = max(math.isqrt(num_tiles // STRIPES_PER_BAND), 2)
    num_stripes = math.ceil(num_tiles / num_bands)
    stripe_id = F.pmod(F.xxhash64("target"), F.lit(num_stripes))
    stripes = [
        edges.where(stripe_id == i).repartition(num_bands, "source").persist()
        for i in range(num_stripes)
    ]

    def join_edges(table: DataFrame) -> DataFrame:
        partitioned = table.repartition(num_bands, "source")
        joined_stripes = (
            stripe.hint("shuffle_hash").join(partitioned, "source").drop("source")
            for stripe in stripes
        )
        return reduce(DataFrame.union, joined_stripes)

    try:
        # Populate the caches first, as the planner only sees their partitioning once they are materialized.
        run_concurrently(spark, lambda i: stripes[i].count(), range(num_stripes))
        yield join_edges
    finally:
        for stripe in stripes:
            stripe.unpersist()
