"""Datasets for the six charts, with plot order and formatted labels.

Each feed reshapes one of the localized report tables. These tables are small (one row per date, category,
hour or top-ten rank), so it is safe to number their rows with an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.labels import item_label, percent_text, whole_number_text
from cartlens.plans import localized
from cartlens.plans.reports import Report
from cartlens.sources.tables import load_log

PROVINCE_BARS = 10


def _row_no(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.orderBy(*order_by)).alias("row_no")


def _gmv_text() -> Column:
    return whole_number_text(F.col("gmv")).alias("gmv_text")


def trend_lines(daily: DataFrame) -> DataFrame:
    date_text = F.col("event_date").cast("string").alias("date_text")
    return daily.select(_row_no("event_date"), date_text, "pv", "orders", "gmv")


def hour_lines(hourly: DataFrame) -> DataFrame:
    return hourly.select("event_hour", "pv", "orders").orderBy("event_hour")


def category_bars(categories: DataFrame) -> DataFrame:
    return categories.select(_row_no("gmv", "category"), "category", "gmv", _gmv_text())


def province_bars(provinces: DataFrame) -> DataFrame:
    order_by = localized.PROVINCE.order
    return (
        provinces.orderBy(*order_by)
        .limit(PROVINCE_BARS)
        .select(_row_no(*order_by), "province", "gmv", _gmv_text())
    )


def item_bars(top_items: DataFrame) -> DataFrame:
    """Label the top items and number them by ascending GMV, since horizontal bars are drawn bottom-up."""
    return top_items.select(
        _row_no("gmv", "sales_volume", F.desc("item_id"), F.desc("category")),
        item_label(F.col("item_id"), F.col("category")).alias("item_label"),
        "gmv",
        _gmv_text(),
    )


def behavior_wedges(behaviors: DataFrame) -> DataFrame:
    share_pct = 100.0 * F.col("events") / F.sum("events").over(Window.partitionBy())
    return behaviors.select(
        _row_no(*localized.BEHAVIOR.order),
        "label",
        "events",
        share_pct.alias("share_pct"),
    ).withColumn("share_text", percent_text(F.col("share_pct")))


def chart_feeds(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all six chart feeds from the result of ``localized.build_tables``."""
    tables_by_report = {
        report: tables[name] for name, report in localized.TABLES.items()
    }
    return {
        "daily_trend": trend_lines(tables_by_report[localized.DAILY]),
        "hourly": hour_lines(tables_by_report[localized.HOURLY]),
        "category_gmv": category_bars(tables_by_report[localized.CATEGORY]),
        "province_top10": province_bars(tables_by_report[localized.PROVINCE]),
        "top_items": item_bars(tables_by_report[localized.TOP_ITEMS]),
        "behavior_share": behavior_wedges(tables_by_report[localized.BEHAVIOR]),
    }


def _table(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    """Build a single report table, skipping ``uv`` because no chart uses it."""
    measures = tuple(name for name in report.measures if name != "uv")
    return replace(report, measures=measures).unsorted(
        localized.labelled_rows(load_log(spark, data_dir))
    )


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of views, favourites, cart additions and purchases for the pie chart."""
    return behavior_wedges(_table(spark, data_dir, localized.BEHAVIOR))


def feed_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, orders and GMV by date."""
    return trend_lines(_table(spark, data_dir, localized.DAILY))


def feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and orders by hour of day."""
    return hour_lines(_table(spark, data_dir, localized.HOURLY))


def feed_category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV per category in ascending order, with bar labels."""
    return category_bars(_table(spark, data_dir, localized.CATEGORY))


def feed_province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by GMV, with bar labels."""
    return province_bars(_table(spark, data_dir, localized.PROVINCE))


def feed_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by GMV in ascending order, with item and bar labels."""
    return item_bars(_table(spark, data_dir, localized.TOP_ITEMS))
