"""Audience metrics: active users, retention and purchase behavior.

Per-user windows run on distinct dates, so even the shared guest account contributes only one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    gmv_or_zero,
    is_behavior,
    order_count,
    row_count,
    sum_columns,
)
from cartlens.operators.distribution import distribution, percentile
from cartlens.plans.trends import full_date_range
from cartlens.schema import BUY
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

ACTIVE_USER_WINDOWS = {"uv": 1, "uv_7d": 7, "uv_30d": 30}
RFM_PERCENTILES = (20, 40, 60, 80)


def _active_days(events: DataFrame) -> DataFrame:
    return events.select("user_id", "event_date").distinct()


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct users per calendar date, plus new and returning users.

    A user is counted once per window, at their first visit within it. This depends only on the gap since their
    previous visit, so visits are pre-aggregated by date and gap before being exploded over later dates.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    prev_visit_date = F.lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    visits = materialize(
        _active_days(events)
        .withColumn("gap", F.datediff("event_date", prev_visit_date))
        .groupBy(
            "event_date", F.least("gap", F.lit(max_window_days)).alias("capped_gap")
        )
        .agg(
            row_count().alias("users"),
            F.count_if(F.col("gap").isNull()).alias("new_users"),
        )
    )
    age_days = F.col("age")

    def count_users_in_window(days: int) -> Column:
        return F.sum(
            F.when(
                (age_days < days) & (age_days + F.col("capped_gap") >= days),
                F.col("users"),
            )
        )

    counts = (
        visits.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1)))
        )
        .groupBy(F.date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("new_users"))).alias("new_users"),
            *(
                count_users_in_window(days).alias(name)
                for name, days in ACTIVE_USER_WINDOWS.items()
            ),
        )
    )
    calendar = events.sparkSession.range(1).select(
        F.explode(full_date_range(visits)).alias("event_date")
    )
    returning_users = (F.col("uv") - F.col("new_users")).alias("returning_users")
    return (
        calendar.join(counts, "event_date", "left")
        .fillna(0)
        .select("event_date", "uv", "new_users", returning_users, "uv_7d", "uv_30d")
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by first-seen date."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        _active_days(events)
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(row_count().alias("active_users"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def first_purchases(events: DataFrame) -> DataFrame:
    """Estimate the cumulative conversion rate by days since first visit (Kaplan-Meier).

    A naive rate would treat recent users as never converting. Here a user is in the risk set (``waiting_users``)
    only until they buy or are censored at the end of the log. There is one row per day offset where either occurs.
    """
    users = events.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        F.min(F.when(is_behavior(BUY), F.col("event_date"))).alias("buy_date"),
        F.max("event_date").alias("last_date"),
    )
    cohort_counts = materialize(
        users.groupBy("first_date", "buy_date").agg(
            row_count().alias("users"),
            F.count("buy_date").alias("first_buyers"),
            F.max("last_date").alias("last_date"),
        )
    )
    observation_end = F.coalesce(
        "buy_date", cohort_counts.agg(F.max("last_date")).scalar()
    )
    # There is at most one row per day offset, so unpartitioned windows are safe.
    survival = F.product(1 - F.col("first_buyers") / F.col("waiting_users")).over(
        Window.orderBy("day_offset")
    )
    return (
        cohort_counts.withColumn(
            "day_offset", F.datediff(observation_end, "first_date")
        )
        .groupBy("day_offset")
        .agg(*sum_columns("users", "first_buyers"))
        .withColumn(
            "waiting_users", F.sum("users").over(Window.orderBy(F.desc("day_offset")))
        )
        .select(
            "day_offset",
            "waiting_users",
            "first_buyers",
            (1 - survival).alias("share_bought"),
        )
    )


def repurchase_stats(events: DataFrame) -> DataFrame:
    """Compute each category's repeat buyers (those with multiple purchase dates) and mean repurchase interval.

    A buyer's intervals sum to the span from first to last purchase, so no sort is needed.
    """
    buyers = (
        events.where(is_behavior(BUY))
        .groupBy("category", "user_id")
        .agg(
            (F.countDistinct("event_date") - 1).alias("gaps"),
            F.datediff(F.max("event_date"), F.min("event_date")).alias("span"),
        )
    )
    repeat_buyers = F.count_if(F.col("gaps") > 0)
    return buyers.groupBy("category").agg(
        row_count().alias("buyers"),
        repeat_buyers.alias("repeat_buyers"),
        (repeat_buyers / row_count()).alias("repurchase_rate"),
        F.try_divide(F.sum("span"), F.sum("gaps")).alias("mean_gap_days"),
    )


def recency_frequency_spend(events: DataFrame) -> DataFrame:
    """Assign each buyer a quintile score from 1 to 5 per RFM metric, with ties taking the lower score.

    A score is 1 plus the number of exact quintile cutoffs that the buyer exceeds. Buyers are compared only
    against these twelve cutoffs, so a value shared by most buyers does not cause skew.
    """
    # Non-purchase events aggregate into one null-user group, which is kept only to find the log's last date.
    buyer_id = F.when(is_behavior(BUY), F.col("user_id")).alias("user_id")
    totals = materialize(
        events.groupBy(buyer_id).agg(
            F.max("event_date").alias("last_date"),
            order_count().alias("orders"),
            gmv_or_zero().alias("gmv"),
        )
    )
    recency = F.datediff(totals.agg(F.max("last_date")).scalar(), "last_date").alias(
        "recency_days"
    )
    buyers = totals.where(F.col("user_id").isNotNull()).select(
        "user_id", recency, "orders", "gmv"
    )

    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("gmv"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    cutoffs = materialize(
        distribution(metric_values, ["score"], "merit")
        .groupBy("score")
        .agg(
            F.array(
                *(percentile("merit", percent) for percent in RFM_PERCENTILES)
            ).alias("cuts")
        )
    )

    def score_metric(name: str) -> Column:
        metric_cutoffs = cutoffs.where(F.col("score") == name).select("cuts").scalar()
        return sum(
            (
                (metrics[name] > metric_cutoffs[i]).cast("int")
                for i in range(len(RFM_PERCENTILES))
            ),
            1,
        )

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute audience sizes and their Jaccard index for each pair of categories with a user in common.

    Users are first grouped by their set of categories, so pairs are generated once per distinct set rather
    than once per user. Set size is bounded by the number of categories.
    """
    category_sets = materialize(
        events.select("user_id", "category")
        .distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
        .groupBy("categories")
        .agg(row_count().alias("users"))
    )
    members = category_sets.select(
        "*", F.posexplode("categories").alias("position", "category_a")
    )
    audience_sizes = members.groupBy("category_a").agg(*sum_columns("users"))
    remaining_categories = F.slice(
        "categories", F.col("position") + 2, F.size("categories")
    )
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return (
        members.groupBy("category_a", remaining_categories.alias("later"))
        .agg(*sum_columns("users"))
        .select("category_a", F.explode("later").alias("category_b"), "users")
        .groupBy("category_a", "category_b")
        .agg(F.sum("users").alias("shared_users"))
        .join(audience_sizes.toDF("category_a", "users_a"), "category_a")
        .join(audience_sizes.toDF("category_b", "users_b"), "category_b")
        .select("category_a", "category_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", F.col("shared_users") / union_size)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, 7-day and 30-day active users, with new and returning users per day."""
    return active_users(load_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and day-N retention of each daily cohort of new users."""
    return retention(load_events(spark, data_dir))


def first_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly new users convert to buyers, for timing welcome offers."""
    return first_purchases(load_events(spark, data_dir))


def repurchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repurchase rate and mean days between purchases for each category."""
    return repurchase_stats(load_events(spark, data_dir, BUY))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value (RFM), for campaign targeting."""
    return recency_frequency_spend(load_events(spark, data_dir))


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience overlap between pairs of categories, for cross-promotion."""
    return audience_overlap(load_events(spark, data_dir))
