"""Bounded lookback and lookahead windows that avoid processing a key's entire history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.functions.times import SECONDS_PER_DAY, floor_div


def partition_by_time(
    df: DataFrame, keys: Sequence[str], reach: int, is_context: Column | None = None
) -> tuple[DataFrame, WindowSpec]:
    """Assign rows to time buckets and return them with a window spec partitioned by key and bucket.

    ``df`` must have a ``second`` column and should be aggregated per second, so that bucket size is bounded by
    duration rather than event volume. ``reach`` is the window range in seconds: positive for lookahead, negative
    for lookback. Rows needed by an adjacent bucket (limited to those matching ``is_context``, if given) are
    replicated into it with ``is_copy`` set; drop these after applying the window.
    """
    bucket_seconds = max(SECONDS_PER_DAY, abs(reach))
    bucket = floor_div(F.col("second"), bucket_seconds)
    adjacent = floor_div(F.col("second") - reach, bucket_seconds)
    needs_copy = (
        bucket != adjacent if is_context is None else (bucket != adjacent) & is_context
    )
    bucketed = df.withColumn(
        "_time_slice",
        F.explode(
            F.when(needs_copy, F.array(bucket, adjacent)).otherwise(F.array(bucket))
        ),
    )
    return bucketed.withColumn(
        "is_copy", F.col("_time_slice") != bucket
    ), Window.partitionBy(*keys, "_time_slice")
