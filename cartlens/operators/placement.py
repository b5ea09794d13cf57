"""Size-based repartitioning that scales the partition count with the input to bound per-task memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from cartlens.session import shuffle_partitions

# Compressed rows expand to roughly 50x their on-disk size in a task's sort buffers and hash tables.
STORED_BYTES_PER_TASK = 8 << 20

_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the size of its source tables.

    By default, Spark never exceeds the session's shuffle partition count, and it coalesces those partitions by
    compressed size regardless of how much memory the next operator needs.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_partitions = (
        math.ceil(size / STORED_BYTES_PER_TASK)
        if size < _UNKNOWN_SIZE
        else shuffle_partitions(spark)
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
