"""Growth analytics: cohort spend, week-over-week changes and trending items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    gmv_or_zero,
    is_behavior,
    round_to_cents,
    order_count,
    row_count,
    sum_columns,
    zero_if_missing,
)
from cartlens.operators.ranking import top_per_group
from cartlens.operators.subtotals import aggregate_per_user
from cartlens.plans.reports import DEFAULT_TOP_N
from cartlens.schema import VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

TREND_DAYS = 7


def _with_week(events: DataFrame) -> DataFrame:
    return events.withColumn("week_start", F.trunc("event_date", "week"))


def _buyer_count() -> Column:
    return F.count_if(F.col("orders") > 0).alias("buyers")


def _date_span(
    start_col: str = "event_date", end_col: str = "event_date"
) -> list[Column]:
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]


def _coverage(weekly: DataFrame) -> dict[str, Column]:
    """Return how many days of each week the log spans, and whether it fully spans that week and the previous one."""
    first_date = weekly.agg(F.min("first_date")).scalar()
    last_date = weekly.agg(F.max("last_date")).scalar()
    week_start = F.col("week_start")
    week_end = F.date_add("week_start", 6)
    return {
        "days_covered": F.datediff(
            F.least(week_end, last_date), F.greatest(week_start, first_date)
        )
        + 1,
        "is_complete": (first_date <= F.date_sub(week_start, 7))
        & (week_end <= last_date),
    }


def spend_by_cohort(events: DataFrame) -> DataFrame:
    """Compute GMV and cumulative GMV per user for each active week, with cohorts defined by first-seen week."""
    cohort_window = Window.partitionBy("cohort_week")
    week_offset = (
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        aggregate_per_user(_with_week(events), "week_start")
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(
            row_count().alias("active_users"),
            _buyer_count(),
            gmv_or_zero().alias("gmv"),
        )
        .withColumn("cohort_users", F.max("active_users").over(cohort_window))
        .withColumn(
            "value_per_user",
            round_to_cents(F.sum("gmv").over(cohort_window.orderBy("week_offset")))
            / F.col("cohort_users"),
        )
    )


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned users per week.

    ``lost_users`` (churned) were active in the previous week but not this one, so the week-over-week change
    in ``uv`` is ``new_users + revived_users - lost_users``. ``is_complete`` is false if the log only
    partially covers the two weeks, in which case the changes may be due solely to missing days.
    """
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = F.col("gap")
    weekly = materialize(
        _with_week(events)
        .groupBy("user_id", "week_start")
        .agg(*_date_span())
        .withColumn("gap", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            row_count().alias("uv"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("revived_users"),
            *_date_span("first_date", "last_date"),
        )
    )
    previous_week = weekly.select(F.date_add("week_start", 7), "uv").toDF(
        "week_start", "previous_uv"
    )
    return (
        weekly.join(previous_week, "week_start", "full")
        .where(F.col("week_start") <= weekly.agg(F.max("week_start")).scalar())
        .fillna(0)
        .withColumn("lost_users", F.col("previous_uv") - F.col("retained_users"))
        .drop("previous_uv", "first_date", "last_date")
        .withColumns(_coverage(weekly))
    )


def sales_bridge(events: DataFrame) -> DataFrame:
    """Decompose each category's week-over-week GMV change into additive audience, conversion and spend effects.

    GMV = users * conversion rate * spend per buyer. The factors are updated in that order, and each effect
    is the incremental change from its update. If the previous week had no buyers, there is no baseline
    rate, so the entire change is attributed to spend. ``is_complete`` is false if the log only partially
    covers the two weeks, in which case the effects may be due solely to missing days.
    """
    weekly = materialize(
        _with_week(events)
        .groupBy("category", "week_start", "user_id")
        .agg(order_count().alias("orders"), *sum_columns("pay_amount"), *_date_span())
        .groupBy("category", "week_start")
        .agg(
            row_count().alias("uv"),
            _buyer_count(),
            gmv_or_zero().alias("gmv"),
            *_date_span("first_date", "last_date"),
        )
    )
    rename_map = {name: f"previous_{name}" for name in ("uv", "buyers", "gmv")}
    previous_week = weekly.select(
        "category", F.date_add("week_start", 7).alias("week_start"), *rename_map
    )

    def scale_previous_gmv(factor: str) -> Column:
        """Scale the previous week's GMV to this week's user or buyer count."""
        return F.coalesce(F.try_divide(factor, f"previous_{factor}"), F.lit(0)) * F.col(
            "previous_gmv"
        )

    return (
        weekly.join(
            previous_week.withColumnsRenamed(rename_map),
            ["category", "week_start"],
            "full",
        )
        .where(F.col("week_start") > weekly.agg(F.min("week_start")).scalar())
        .where(F.col("week_start") <= weekly.agg(F.max("week_start")).scalar())
        .withColumns(zero_if_missing(*rename_map, *rename_map.values()))
        .select(
            "category",
            "week_start",
            "previous_gmv",
            (scale_previous_gmv("uv") - F.col("previous_gmv")).alias("audience_effect"),
            (scale_previous_gmv("buyers") - scale_previous_gmv("uv")).alias(
                "conversion_effect"
            ),
            (F.col("gmv") - scale_previous_gmv("buyers")).alias("spend_effect"),
            "gmv",
        )
        .withColumns(_coverage(weekly))
    )


def rising_items(
    events: DataFrame, window_days: int = TREND_DAYS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each category's ``top_n`` items by viewer growth in the last ``window_days`` versus the prior window.

    Items are ranked by ``score``, the z-score of the increase, so growth from 1 viewer to 3 does not outrank
    growth from 100 to 200. Viewers are distinct users, so one highly active account cannot inflate the count.
    """
    views = events.where(is_behavior(VIEW))
    age_days = F.col("age")
    viewers = F.col("viewers")
    previous_viewers = F.col("previous_viewers")
    items = (
        views.withColumn(
            "age", F.datediff(views.agg(F.max("event_date")).scalar(), "event_date")
        )
        .where(age_days < 2 * window_days)
        .select(
            "category", "item_id", "user_id", (age_days < window_days).alias("recent")
        )
        .distinct()
        .groupBy("category", "item_id")
        .agg(
            F.count_if("recent").alias("viewers"),
            F.count_if(~F.col("recent")).alias("previous_viewers"),
        )
        .where(viewers > previous_viewers)
        .withColumn(
            "score",
            F.sqrt((viewers - previous_viewers) ** 2 / (viewers + previous_viewers)),
        )
    )
    ranked = top_per_group(
        items, ["category"], [F.desc("score"), "item_id"], top_n, "item_rank"
    )
    return ranked.select(
        "category", "item_rank", "item_id", "viewers", "previous_viewers", "score"
    )


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative spend per user for each weekly cohort, for comparison with acquisition cost."""
    return spend_by_cohort(load_events(spark, data_dir))


def weekly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly growth accounting: new, retained, reactivated and churned users."""
    return user_lifecycle(load_events(spark, data_dir))


def weekly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's week-over-week GMV change to audience, conversion and spend."""
    return sales_bridge(load_events(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with the strongest viewer growth in each category, for restocking and promotion."""
    return rising_items(load_events(spark, data_dir, VIEW))
