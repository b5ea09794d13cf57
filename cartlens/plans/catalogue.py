"""Item catalogue history, and reports that compare the event log against it.

The change feed contains duplicate and backdated records. An item's state always comes from its change with the
latest ``changed_at``, with ties broken by the highest ``change_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_behavior
from cartlens.functions.times import MICROS_PER_SECOND, event_second, floor_div
from cartlens.operators.ordered import (
    lead,
    forward_fill,
    lag,
    row_number,
    scan_in_order,
    scan_large_groups,
    scan_small_groups,
)
from cartlens.operators.skew import transform_by_key_size, skew_join
from cartlens.schema import BUY, CART, VIEW
from cartlens.sources.tables import load_events, load_listings

UNSOLD_DAYS = 30


def _latest_value(value: Column) -> Column:
    """Return an aggregate expression that selects ``value`` from the latest change in the group."""
    return F.max_by(value, F.struct("changed_at", "change_id"))


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest change record for each item, including withdrawn items."""
    state = F.struct(*(column for column in listings.columns if column != "item_id"))
    latest = listings.groupBy("item_id").agg(_latest_value(state).alias("state"))
    return latest.select("item_id", "state.*").select(*listings.columns)


def _versions(listings: DataFrame, scan_fn: Callable[..., DataFrame]) -> DataFrame:
    keys, order_by = ["item_id"], ["valid_from"]
    state = _latest_value(F.struct("on_sale", "category", "price")).alias("state")
    changes = listings.groupBy("item_id", F.col("changed_at").alias("valid_from")).agg(
        state
    )
    version_starts = (
        scan_fn(changes, keys, order_by, before=lag(F.col("state")))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions = scan_fn(
        version_starts,
        keys,
        order_by,
        version_no=row_number(),
        valid_to=lead(F.col("valid_from")),
    )
    return versions.select(
        "item_id", F.col("version_no").cast("int"), "valid_from", "valid_to", "state.*"
    )


def build_item_history(listings: DataFrame) -> DataFrame:
    """Build contiguous validity intervals (SCD Type 2) for each item's availability, category and price."""
    return transform_by_key_size(
        listings,
        ["item_id"],
        ordinary=lambda changes: _versions(
            changes.repartition("item_id"), scan_small_groups
        ),
        hot=lambda changes: _versions(changes, scan_large_groups),
    )


def audit_prices(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each purchase price with the list price in effect at purchase time (an as-of join).

    Listing changes and distinct purchase times are unioned into one timeline per item, and the listing is
    forward-filled. This avoids a join fan-out between a popular item's purchases and its changes.
    """
    join_keys = ["item_id", "second"]
    purchases = events.where(is_behavior(BUY)).select(
        "user_id", "item_id", event_second().alias("second"), "price"
    )
    # Round up: a change made partway through a second applies to purchases from the next whole second.
    effective_from = floor_div(
        F.unix_micros("changed_at") + (MICROS_PER_SECOND - 1), MICROS_PER_SECOND
    )
    timeline = (
        listings.withColumn("second", effective_from)
        .unionByName(purchases.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            _latest_value(
                F.when(F.col("on_sale").isNotNull(), F.struct("on_sale", "price"))
            ).alias("change"),
            F.bool_or(F.col("on_sale").isNull()).alias("has_purchase"),
        )
    )
    effective_listings = (
        scan_in_order(
            timeline, ["item_id"], ["second"], listing=forward_fill(F.col("change"))
        )
        .where(F.col("has_purchase"))
        .select(
            *join_keys, "listing.on_sale", F.col("listing.price").alias("list_price")
        )
    )

    price = F.col("price")
    list_price = F.col("list_price")
    status = (
        F.when(F.col("on_sale").isNull(), "unlisted")
        .when(~F.col("on_sale"), "withdrawn")
        .when(
            price.isNull() | list_price.isNull() | F.isnan(price) | F.isnan(list_price),
            "no_price",
        )
        .when(price < list_price, "below")
        .when(price > list_price, "above")
        .otherwise("equal")
    )
    return skew_join(purchases, effective_listings, join_keys).select(
        "user_id",
        "item_id",
        F.timestamp_seconds("second").alias("buy_ts"),
        price,
        list_price,
        status.alias("status"),
    )


def unsold(
    events: DataFrame, listings: DataFrame, lookback_days: int = UNSOLD_DAYS
) -> DataFrame:
    """Return on-sale items with no purchases in the log's last ``lookback_days``, with that period's views and carts."""
    last_date = events.agg(F.max("event_date")).scalar()
    is_recent = F.col("recent")
    engagement = (
        events.where(is_behavior(VIEW, CART, BUY))
        .withColumn("recent", F.datediff(last_date, "event_date") < lookback_days)
        .groupBy("item_id")
        .agg(
            F.count_if(is_recent & is_behavior(VIEW)).alias("pv"),
            F.count_if(is_recent & is_behavior(CART)).alias("carts"),
            F.count_if(is_recent & is_behavior(BUY)).alias("orders"),
            F.max(F.when(is_behavior(BUY), F.col("event_date"))).alias("last_buy_date"),
        )
    )
    return (
        current_listings(listings.drop("title"))
        .where(F.col("on_sale"))
        .join(engagement, "item_id", "left")
        .fillna(0, ["pv", "carts", "orders"])
        .where(F.col("orders") == 0)
        .select(
            "item_id",
            "category",
            F.col("price").alias("list_price"),
            "pv",
            "carts",
            "last_buy_date",
        )
    )


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the catalogue's change feed into validity intervals of each item's price, category and availability."""
    return build_item_history(load_listings(spark, data_dir))


def purchase_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit purchases against list prices, to find discounts, overcharges and sales of unlisted items."""
    return audit_prices(
        load_events(spark, data_dir, BUY), load_listings(spark, data_dir)
    )


def unsold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-sale items with no purchases in the last 30 days, with their view and add-to-cart counts."""
    return unsold(load_events(spark, data_dir), load_listings(spark, data_dir))
