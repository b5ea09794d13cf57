"""Rollups with exact distinct user counts at multiple aggregation levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    ADDITIVE_MEASURES,
    additive_totals,
    row_count,
    sum_columns,
)
from cartlens.operators.placement import repartition_by_size


def aggregate_per_user(events: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the additive measures by ``dimensions`` and user."""
    return events.groupBy(*dimensions, "user_id").agg(*additive_totals())


def subtotals(user_totals: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Roll up the output of ``aggregate_per_user`` to each named ``level``, adding ``uv`` and ``buyers``.

    Dimensions outside a level's grouping set are null. A plain cube would shuffle every user once per level.
    Here the input is repartitioned by user once, so each task can count distinct users locally. Skew is
    bounded because each user contributes at most one row per combination of dimension values.
    """
    dimensions = list(
        dict.fromkeys(name for group_cols in levels.values() for name in group_cols)
    )
    level = F.col("level")
    masked_dimensions = [
        F.when(
            level.isin(
                [name for name, group_cols in levels.items() if dimension in group_cols]
            ),
            F.col(dimension),
        )
        for dimension in dimensions
    ]
    return (
        repartition_by_size(user_totals, "user_id")
        .withColumn("level", F.explode(F.lit(list(levels))))
        .withColumns(dict(zip(dimensions, masked_dimensions)))
        .groupBy("level", *dimensions, "user_id")
        .agg(*sum_columns(*ADDITIVE_MEASURES))
        .groupBy("level", *dimensions)
        .agg(
            *sum_columns(*ADDITIVE_MEASURES),
            row_count().alias("uv"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
        )
    )
