"""Traffic and sales time series.

Events are pre-aggregated to one row per date and category or hour, so window partition size is bounded
by the date range rather than by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    gmv_or_zero,
    round_to_cents,
    order_count,
    sum_columns,
    view_count,
    zero_if_missing,
)
from cartlens.functions.times import dates_between, floor_div
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

ANOMALY_SCORE = 5


def daily_category_totals(events: DataFrame) -> DataFrame:
    """Materialize ``pv`` and ``gmv`` for each category and date that has events."""
    return materialize(
        events.groupBy("category", "event_date").agg(
            view_count().alias("pv"), gmv_or_zero().alias("gmv")
        )
    )


def full_date_range(df: DataFrame) -> Column:
    """Return an array of all dates from the earliest to the latest ``event_date``."""
    return df.agg(dates_between(F.min("event_date"), F.max("event_date"))).scalar()


def fill_dates(daily_totals: DataFrame, dates: Column) -> DataFrame:
    """Zero-fill the output of ``daily_category_totals`` so every category has a row for each of ``dates``."""
    date_spine = (
        daily_totals.select("category")
        .distinct()
        .select("category", F.explode(dates).alias("event_date"))
    )
    return date_spine.join(
        daily_totals, ["category", "event_date"], "left"
    ).withColumns(zero_if_missing("pv", "gmv"))


def weekday_hours(events: DataFrame) -> DataFrame:
    """Return totals for all 168 hours of the week, with average views per occurrence of that weekday."""
    measures = ("pv", "orders", "pay_amount")
    hourly_totals = materialize(
        events.groupBy("event_date", "event_hour").agg(
            view_count().alias("pv"),
            order_count().alias("orders"),
            *sum_columns("pay_amount"),
        )
    )
    hour_of_week = F.col("id").cast("int")
    grid = events.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(hour_of_week / 24) + 1).cast("int").alias("weekday_no"),
        (hour_of_week % 24).alias("event_hour"),
    )
    totals = hourly_totals.groupBy(
        (F.weekday("event_date") + 1).alias("weekday_no"), "event_hour"
    ).agg(*sum_columns(*measures))

    min_date, max_date = (
        hourly_totals.agg(agg_fn("event_date")).scalar() for agg_fn in (F.min, F.max)
    )
    days_until_weekday = F.pmod(F.col("weekday_no") - 1 - F.weekday(min_date), F.lit(7))
    weekday_occurrences = (
        floor_div(F.datediff(max_date, min_date) - days_until_weekday, 7) + 1
    )
    return (
        grid.join(totals, ["weekday_no", "event_hour"], "left")
        .withColumns(zero_if_missing(*measures))
        .select(
            "weekday_no",
            "event_hour",
            "pv",
            "orders",
            round_to_cents("pay_amount").alias("gmv"),
            F.try_divide("pv", weekday_occurrences).alias("pv_per_day"),
        )
    )


def daily_sales_trend(events: DataFrame) -> DataFrame:
    """Return gap-filled daily ``gmv`` per category, with 1- and 7-day lag ratios and rolling and cumulative sums."""
    daily_totals = daily_category_totals(events)
    category_window = Window.partitionBy("category").orderBy("event_date")
    return fill_dates(daily_totals, full_date_range(daily_totals)).select(
        "category",
        "event_date",
        "gmv",
        F.try_divide("gmv", F.lag("gmv", 1).over(category_window)).alias("day_ratio"),
        F.try_divide("gmv", F.lag("gmv", 7).over(category_window)).alias("week_ratio"),
        round_to_cents(F.sum("gmv").over(category_window.rowsBetween(-6, 0))).alias(
            "gmv_7d"
        ),
        round_to_cents(
            F.sum("gmv").over(category_window.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("gmv_to_date"),
    )


def traffic_anomalies(events: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Return days whose views are more than ``threshold`` median absolute deviations from the category median."""
    daily_totals = daily_category_totals(events)
    category_window = Window.partitionBy("category")
    deviation = F.col("pv") - F.col("median_pv")
    return (
        fill_dates(daily_totals, daily_totals.agg(F.collect_set("event_date")).scalar())
        .select(
            "category",
            "event_date",
            "pv",
            F.median("pv").over(category_window).alias("median_pv"),
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(category_window))
        .withColumn("score", F.try_divide(deviation, "mad"))
        .where(F.abs("score") > threshold)
    )


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete weekday-by-hour grid of traffic and sales, for scheduling promotions."""
    return weekday_hours(load_events(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with day-on-day and week-on-week ratios."""
    return daily_sales_trend(load_events(spark, data_dir))


def category_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in a category's daily views, e.g. from promotions or tracking outages."""
    return traffic_anomalies(load_events(spark, data_dir))
