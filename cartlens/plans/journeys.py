"""User-item journey analytics, from first view to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import gmv_or_zero, is_behavior, row_count, sum_columns
from cartlens.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    event_second,
    utc_date,
)
from cartlens.operators.distribution import distribution, percentile
from cartlens.operators.skew import skew_join
from cartlens.operators.timeline import partition_by_time
from cartlens.schema import BEHAVIORS, BUY, CART, FAVOURITE, VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

USER_ITEM_KEYS = ("user_id", "item_id")
JOURNEY_KEYS = (*USER_ITEM_KEYS, "category")
USER_ITEM_TIME_KEYS = (*USER_ITEM_KEYS, "second")

# Behaviours eligible for attribution, in ascending priority for breaking ties within the same second.
TOUCHES = (VIEW, FAVOURITE, CART)
NO_TOUCH = "direct"


def _second_of(*behaviors: str) -> Column:
    return F.when(is_behavior(*behaviors), event_second())


def _actions(events: DataFrame, *behaviors: str) -> DataFrame:
    return events.where(is_behavior(*behaviors)).select(
        *JOURNEY_KEYS, event_second().alias("second")
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count journeys per category at each ordered funnel stage: view, favourite or cart addition, purchase.

    A journey converts if and only if a favourite or cart addition falls between its first view and last
    purchase, inclusive. ``direct`` counts the remaining journeys with a purchase at or after their first view.
    """
    first_view = F.col("first_view")
    journeys = (
        events.where(is_behavior(*BEHAVIORS))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(_second_of(VIEW)).alias("first_view"),
            F.max(_second_of(FAVOURITE, CART)).alias("last_interest"),
            F.max(_second_of(BUY)).alias("last_buy"),
        )
        .where(first_view.isNotNull())
    )
    has_interest = F.col("last_interest") >= first_view
    has_purchase = F.col("last_buy") >= first_view
    stage_counts = journeys.groupBy("category").agg(
        row_count().alias("viewed"),
        F.count_if(has_interest).alias("interested"),
        F.count_if(has_purchase).alias("bought"),
    )
    conversion_counts = (
        skew_join(
            _actions(events, FAVOURITE, CART),
            journeys.where(has_interest & has_purchase),
            JOURNEY_KEYS,
        )
        .where(F.col("second").between(first_view, F.col("last_buy")))
        .groupBy("category")
        .agg(F.countDistinct("user_id", "item_id").alias("converted"))
    )
    return (
        stage_counts.join(conversion_counts, "category", "left")
        .fillna(0, ["converted"])
        .select(
            "category",
            "viewed",
            "interested",
            "converted",
            (F.col("bought") - F.col("converted")).alias("direct"),
            (F.col("converted") / F.col("viewed")).alias("funnel_rate"),
        )
    )


def purchase_waits(events: DataFrame) -> DataFrame:
    """Summarize, per category, the seconds from a journey's first view to the first purchase at or after it."""
    first_views = (
        _actions(events, VIEW)
        .groupBy(*JOURNEY_KEYS)
        .agg(F.min("second").alias("first_view"))
    )
    durations = (
        skew_join(_actions(events, BUY), first_views, JOURNEY_KEYS)
        .where(F.col("second") >= F.col("first_view"))
        .groupBy(*JOURNEY_KEYS)
        .agg(F.min(F.col("second") - F.col("first_view")).alias("wait"))
    )
    journey_count = F.sum("frequency")
    return (
        distribution(durations, ["category"], "wait")
        .groupBy("category")
        .agg(
            journey_count.alias("journeys"),
            (
                F.sum(F.col("wait").cast("double") * F.col("frequency")) / journey_count
            ).alias("mean_seconds"),
            percentile("wait", 50).alias("p50_seconds"),
            percentile("wait", 90).alias("p90_seconds"),
            F.max("wait").alias("max_seconds"),
        )
    )


def abandoned_carts(
    events: DataFrame, timeout_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count cart additions per day and category as bought within ``timeout_seconds``, pending or abandoned.

    An unpurchased addition is pending if its timeout has not expired by the end of the log.
    """
    is_cart = is_behavior(CART)
    activity_by_second = (
        events.where(is_behavior(CART, BUY))
        .groupBy(
            *USER_ITEM_KEYS,
            event_second().alias("second"),
            is_cart.alias("is_cart"),
            "category",
        )
        .agg(
            row_count().alias("carts"),
            F.sum(F.col("price") * F.col("quantity")).alias("value"),
        )
    )
    is_purchase = ~F.col("is_cart")
    partitioned, partition_window = partition_by_time(
        activity_by_second,
        USER_ITEM_KEYS,
        reach=timeout_seconds,
        is_context=is_purchase,
    )
    # Sorting by descending time makes the next purchase a running minimum, which Spark computes in one pass.
    next_purchase = F.min(F.when(is_purchase, F.col("second"))).over(
        partition_window.orderBy(F.desc("second"))
    )
    deadline = F.col("second") + timeout_seconds
    outcome = (
        F.when(next_purchase <= deadline, "bought")
        .when(deadline > events.agg(F.max(event_second())).scalar(), "pending")
        .otherwise("abandoned")
    )

    def count_carts(outcome_name: str) -> Column:
        return F.sum(
            F.when(F.col("outcome") == outcome_name, F.col("carts")).otherwise(0)
        ).alias(outcome_name)

    return (
        partitioned.withColumn("outcome", outcome)
        .where(F.col("is_cart"))
        .groupBy(
            utc_date(F.timestamp_seconds("second")).alias("event_date"), "category"
        )
        .agg(
            *sum_columns("carts"),
            *map(count_carts, ("bought", "pending", "abandoned")),
            gmv_or_zero(F.when(F.col("outcome") == "abandoned", F.col("value"))).alias(
                "abandoned_value"
            ),
        )
    )


def _attribute_touches(
    touches: DataFrame, purchases: DataFrame, lookback_seconds: int
) -> DataFrame:
    """For each purchase time, count ``touches`` in the lookback window and find the ``latest`` touch up to then.

    The count is the difference of two running totals, which avoids a many-to-many join between touches
    and purchases.
    """
    activity_by_second = (
        touches.unionByName(
            purchases.select(*USER_ITEM_TIME_KEYS), allowMissingColumns=True
        )
        .groupBy(*USER_ITEM_TIME_KEYS)
        .agg(
            F.count("strength").alias("touches"),
            F.max("strength").alias("strength"),
            F.bool_or(F.col("strength").isNull()).alias("has_purchase"),
        )
    )
    has_touches = F.col("touches") > 0
    partitioned, partition_window = partition_by_time(
        activity_by_second,
        USER_ITEM_KEYS,
        reach=-lookback_seconds,
        is_context=has_touches,
    )
    ordered_window = partition_window.orderBy("second")
    expired_touches = F.sum("touches").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -lookback_seconds - 1)
    )
    return partitioned.select(
        *USER_ITEM_TIME_KEYS,
        (F.col("has_purchase") & ~F.col("is_copy")).alias("wanted"),
        (
            F.sum("touches").over(ordered_window)
            - F.coalesce(expired_touches, F.lit(0))
        ).alias("touches"),
        F.max(F.when(has_touches, F.struct("second", "strength")))
        .over(ordered_window)
        .alias("latest"),
    ).where(F.col("wanted"))


def attribute_purchases(
    events: DataFrame, lookback_seconds: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Return each purchase with its user-item touch count and last touch within ``lookback_seconds``.

    Most touches are on items the user never buys, so those are filtered out before sorting.
    """
    timed_events = events.withColumn("second", event_second())
    purchases = materialize(
        timed_events.where(is_behavior(BUY)).select(*USER_ITEM_TIME_KEYS, "pay_amount")
    )
    touch_priority = F.array_position(F.lit(list(TOUCHES)), F.col("behavior")).cast(
        "int"
    )
    touches = timed_events.where(is_behavior(*TOUCHES)).select(
        *USER_ITEM_TIME_KEYS, touch_priority.alias("strength")
    )
    candidate_touches = skew_join(
        touches,
        purchases.select(*USER_ITEM_KEYS).distinct(),
        USER_ITEM_KEYS,
        "left_semi",
    )

    has_touches = F.col("touches") > 0
    touch_behavior = F.element_at(F.lit(list(TOUCHES)), F.col("latest.strength"))
    return skew_join(
        purchases,
        _attribute_touches(candidate_touches, purchases, lookback_seconds),
        USER_ITEM_TIME_KEYS,
    ).select(
        *USER_ITEM_KEYS,
        F.timestamp_seconds("second").alias("buy_ts"),
        "pay_amount",
        "touches",
        F.when(has_touches, touch_behavior).otherwise(NO_TOUCH).alias("touch_behavior"),
        F.when(has_touches, F.timestamp_seconds("latest.second")).alias("touch_ts"),
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion funnel per category, from view to favourite or cart addition to purchase."""
    return funnel(load_events(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from first item view to purchase, per category."""
    return purchase_waits(load_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of cart additions not purchased within a day."""
    return abandoned_carts(load_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its last touch (view, favourite or cart addition) with a one-week lookback."""
    return attribute_purchases(load_events(spark, data_dir))
