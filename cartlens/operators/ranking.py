"""Per-group ranking: top-N rows and most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    For limits up to 1,000, Spark applies the group limit on the map side, so a skewed group shuffles at most
    ``limit`` rows per task.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).where(F.col(rank_col) <= limit)


def mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent value of ``value_col`` for each ``key``, breaking ties by the smallest value."""
    counts = df.groupBy(key, value_col).count()
    return counts.groupBy(key).agg(
        F.min_by(value_col, F.struct(-F.col("count"), value_col)).alias(value_col)
    )
