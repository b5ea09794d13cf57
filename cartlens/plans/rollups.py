"""Cubes and rollups of the core measures, with distinct user counts recomputed at every level."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import round_to_cents
from cartlens.operators.subtotals import aggregate_per_user, subtotals
from cartlens.sources.tables import load_events, load_provinces

CUBE_DIMENSIONS = ("event_date", "category", "province")


def cube(events: DataFrame) -> DataFrame:
    """Aggregate by every subset of date, category and province; rolled-up dimensions are null."""
    grouping_sets = (
        dims
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    )
    levels = {str(index): dims for index, dims in enumerate(grouping_sets)}
    return subtotals(aggregate_per_user(events, *CUBE_DIMENSIONS), levels).select(
        *CUBE_DIMENSIONS,
        "events",
        "pv",
        "uv",
        "orders",
        round_to_cents("pay_amount").alias("gmv"),
    )


def rollup_by_area(events: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate by province, sales area and country. Unmapped provinces roll up into a single null area."""
    user_totals = aggregate_per_user(events, "province").join(
        provinces, "province", "left"
    )
    levels = {"province": ("area", "province"), "area": ("area",), "total": ()}
    return subtotals(user_totals, levels).select(
        F.col("level").alias("tier"),
        "area",
        "province",
        "uv",
        "pv",
        "orders",
        round_to_cents("pay_amount").alias("gmv"),
    )


def rollup_by_period(events: DataFrame) -> DataFrame:
    """Aggregate by week (starting Monday) and by month, including active days, buyers and GMV per buyer."""
    user_totals = aggregate_per_user(events, "event_date").withColumns(
        {"week": F.trunc("event_date", "week"), "month": F.trunc("event_date", "month")}
    )
    levels = {
        "week": ("week",),
        "month": ("month",),
        "day": ("week", "month", "event_date"),
    }
    is_day = F.col("level") == "day"
    # Day-level rows are only used to count the active days in each week and month.
    grains = F.when(is_day, F.lit(["week", "month"])).otherwise(F.array("level"))
    period_start = F.when(F.col("grain") == "week", F.col("week")).otherwise(
        F.col("month")
    )
    measures = ("pv", "uv", "orders", "buyers", "pay_amount")
    return (
        subtotals(user_totals, levels)
        .withColumn("grain", F.explode(grains))
        .groupBy("grain", period_start.alias("period_start"))
        .agg(
            F.count_if(is_day).cast("int").alias("active_days"),
            *(F.max(F.when(~is_day, F.col(name))).alias(name) for name in measures),
        )
        .withColumn("gmv", round_to_cents("pay_amount"))
        .withColumn("gmv_per_buyer", F.try_divide("gmv", "buyers"))
        .drop("pay_amount")
    )


def report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core measures for every combination of date, category and province, for drill-down."""
    return cube(load_events(spark, data_dir))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the province report to sales areas and a national total."""
    return rollup_by_area(load_events(spark, data_dir), load_provinces(spark, data_dir))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly business summaries."""
    return rollup_by_period(load_events(spark, data_dir))
