"""Merchandising analytics: best sellers, ABC classification, regional preferences and price bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    gmv,
    gmv_or_zero,
    is_behavior,
    is_finite,
    order_count,
    rate,
    row_count,
    view_count,
)
from cartlens.operators.ordered import group_sum, row_number, running_sum, scan_in_order
from cartlens.operators.ranking import top_per_group
from cartlens.plans.reports import DEFAULT_TOP_N, TOP_ITEMS
from cartlens.schema import BUY, VIEW
from cartlens.sources.tables import load_events

# Lower bounds of the price bands, and the sentinel for null, NaN and negative prices.
PRICE_BANDS = (0, 50, 100, 200, 500, 1000)
NO_BAND = -1

# An item is class A (or else B) if the cumulative GMV percentage of higher-ranked items is below the threshold.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def best_sellers(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` items by GMV in each category, with view and distinct buyer counts."""
    is_purchase = is_behavior(BUY)
    items = (
        events.where(is_behavior(VIEW, BUY))
        .groupBy("category", "item_id")
        .agg(
            view_count().alias("pv"),
            F.countDistinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
            F.sum(F.when(is_purchase, F.col("quantity"))).alias("sales_volume"),
            gmv(F.when(is_purchase, F.col("pay_amount"))).alias("gmv"),
        )
        .where(F.col("buyers") > 0)
    )
    ranked = top_per_group(items, ["category"], TOP_ITEMS.order, top_n, "item_rank")
    return ranked.select(
        "category", "item_rank", "item_id", "pv", "buyers", "sales_volume", "gmv"
    )


def abc_classes(events: DataFrame) -> DataFrame:
    """Rank items with positive GMV and assign ABC classes by cumulative share.

    GMV is summed as a decimal so that items exactly on a class boundary are classified correctly.
    Items with infinite or NaN GMV have no defined share and are excluded; GMV of 1e34 or more raises an error.
    """
    items = (
        events.where(is_behavior(BUY))
        .groupBy("item_id")
        .agg(gmv().alias("gmv"))
        .where((F.col("gmv") > 0) & is_finite(F.col("gmv")))
        .withColumn("descending_gmv", -F.col("gmv"))
    )
    decimal_gmv = F.coalesce(
        F.col("gmv").try_cast("decimal(36,2)"),
        F.raise_error("sales are too large to add up"),
    )
    ranked = scan_in_order(
        items,
        keys=[],
        order=["descending_gmv", "item_id"],
        item_rank=row_number(),
        cumulative=running_sum(decimal_gmv),
        total=group_sum(decimal_gmv),
    )
    preceding_gmv = F.col("cumulative") - decimal_gmv
    total_gmv = F.col("total")
    abc_class = (
        F.when(preceding_gmv * 100 < total_gmv * CLASS_A_PERCENT, "A")
        .when(preceding_gmv * 100 < total_gmv * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = F.try_divide(F.col("cumulative").cast("double"), total_gmv.cast("double"))
    return ranked.select(
        "item_id",
        "item_rank",
        "gmv",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def regional_preferences(events: DataFrame) -> DataFrame:
    """Compare each category's share of orders in each province with its national share."""
    order_counts = (
        events.where(is_behavior(BUY))
        .groupBy("province", "category")
        .agg(row_count().alias("orders"))
    )
    province_total, category_total = (
        F.sum("orders").over(Window.partitionBy(key))
        for key in ("province", "category")
    )
    return order_counts.withColumns(
        {
            "province_share": F.col("orders") / province_total,
            "national_share": category_total
            / order_counts.agg(F.sum("orders")).scalar(),
        }
    ).withColumn("preference", F.col("province_share") / F.col("national_share"))


def price_bands(events: DataFrame) -> DataFrame:
    """Aggregate item count, traffic, sales and conversion by category and price band, using each event's price."""
    price = F.col("price")
    band = F.when(price.isNull() | F.isnan(price) | (price < PRICE_BANDS[0]), NO_BAND)
    for lower_bound in reversed(PRICE_BANDS):
        band = band.when(price >= lower_bound, lower_bound)
    return (
        events.groupBy("category", band.alias("band_from"))
        .agg(
            F.countDistinct("item_id").alias("item_count"),
            view_count().alias("pv"),
            order_count().alias("orders"),
            gmv_or_zero().alias("gmv"),
        )
        .withColumn("conversion_rate", rate("orders", "pv"))
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by GMV in each category."""
    return best_sellers(load_events(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items with sales as A, B or C by GMV contribution, for assortment planning."""
    return abc_classes(load_events(spark, data_dir, BUY))


def province_category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories over- or under-index in each province relative to their national order share."""
    return regional_preferences(load_events(spark, data_dir, BUY))


def price_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, sales and conversion by category and price band."""
    return price_bands(load_events(spark, data_dir))
