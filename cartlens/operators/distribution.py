"""Compute exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.operators.ordered import group_sum, running_sum, scan_in_order


def distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Build a histogram with one row per group and distinct value of ``value_col``, plus any extra ``aggregates``.

    ``frequency`` is the value's row count, ``cumulative`` the inclusive running count and ``total`` the group size.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        row_count().alias("frequency"), *aggregates
    )
    frequency = F.col("frequency")
    return scan_in_order(
        histogram,
        keys,
        [value_col],
        cumulative=running_sum(frequency),
        total=group_sum(frequency),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile (0-100) of a ``distribution``."""
    return F.min(
        F.when(F.col("cumulative") * 100 >= F.col("total") * percent, F.col(value_col))
    )
