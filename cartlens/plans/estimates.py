"""Sketch- and sample-based approximations with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    gmv_or_zero,
    is_behavior,
    is_finite,
    order_count,
    row_count,
    sum_columns,
)
from cartlens.schema import BUY, EVENT_FIELDS, EVENT_SCHEMA, VIEW
from cartlens.scratch import output_folder
from cartlens.sources.tables import load_events
from cartlens.storage import read_table

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%; nearly exact at low cardinality.
HLL_PRECISION = 14
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
HEAVY_HITTER_SHARE = 0.0015
SAMPLE_FRACTION = 0.1

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_TRACKED_KEYS = 10_000
_SKETCH_MERGE_PARTITIONS = 256


def _user_sketch() -> Column:
    # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION).alias("sketch")


def _merged_uv_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv_estimate")


def _explode_dimensions(
    df: DataFrame, dimensions: dict[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per dimension, with ``dimension`` and a string ``group_key``."""
    groups = [
        F.struct(
            F.lit(dimension).alias("dimension"), key.cast("string").alias("group_key")
        )
        for dimension, key in dimensions.items()
    ]
    return df.select(F.inline(F.array(*groups)), *passthrough_cols)


def estimate_users(events: DataFrame) -> DataFrame:
    """Estimate distinct users overall and per day, category, province and item.

    Each event updates only two HLL sketches: one at item grain and one at (date, category, province) grain.
    The four coarser dimensions are rolled up by merging the latter.
    """
    base_sketches = events.groupBy("event_date", "category", "province").agg(
        _user_sketch()
    )
    rollup_dimensions = {
        "overall": F.lit("all"),
        "daily": F.col("event_date"),
        "category": F.col("category"),
        "province": F.col("province"),
    }
    item_sketches = events.groupBy("item_id").agg(_user_sketch())
    return (
        _explode_dimensions(base_sketches, rollup_dimensions, "sketch")
        .groupBy("dimension", "group_key")
        .agg(_merged_uv_estimate())
        .union(
            item_sketches.select(
                F.lit("item"), "item_id", F.hll_sketch_estimate("sketch")
            )
        )
    )


def store_user_sketches(events: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with one mergeable HLL sketch of users per date and category."""
    events.groupBy("event_date", "category").agg(_user_sketch()).write.mode(
        "overwrite"
    ).parquet(path)


def users_per_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimate weekly and monthly distinct users from stored sketches, per category and overall (null category)."""
    sketches = spark.read.schema(
        "event_date date, category string, sketch binary"
    ).parquet(path)
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("event_date", grain).alias("period_start"),
        )
        for grain in ("week", "month")
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "category", "sketch")
        .withColumn("category", F.explode(F.array("category", F.lit(None))))
        .groupBy("grain", "period_start", "category")
        .agg(_merged_uv_estimate())
    )


def order_value_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = QUANTILE_PERCENTS
) -> DataFrame:
    """Approximate order value ``percentiles`` per category without interpolation, using only finite amounts."""
    quantiles = F.percentile_approx(
        "pay_amount", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.where(is_behavior(BUY) & is_finite(F.col("pay_amount")))
        .groupBy("category")
        .agg(row_count().alias("orders"), quantiles.alias("quantiles"))
        .select(
            "category",
            "orders",
            F.posexplode("quantiles").alias("position", "order_value"),
        )
        .select(
            "category",
            F.lit(list(percentiles))[F.col("position")].alias("percent_point"),
            "orders",
            "order_value",
        )
    )


def heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find items and users with an estimated view share of at least ``min_share``, in one bounded-memory scan.

    Only sketches are shuffled, and they are merged in two stages so that no task receives them all.
    """
    views = _explode_dimensions(
        events.where(is_behavior(VIEW)),
        {"item": F.col("item_id"), "user": F.col("user_id")},
    )
    sketch_size = F.lit(_TRACKED_KEYS)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    return (
        views.groupBy(
            "dimension",
            (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("group_key"), sketch_size
            ).alias("sketch"),
            row_count().alias("total_pv"),
        )
        .groupBy("dimension")
        .agg(merged_sketch.alias("sketch"), *sum_columns("total_pv"))
        .select(
            "dimension",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), sketch_size)
            ),
            "total_pv",
        )
        .toDF("dimension", "group_key", "pv_estimate", "total_pv")
        .where(F.col("pv_estimate") >= min_share * F.col("total_pv"))
    )


def sample_users(
    events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return all events for about ``fraction`` of users, sampled deterministically by user ID and ``seed``."""
    num_buckets = 1 << 32
    return events.where(
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(num_buckets))
        < fraction * num_buckets
    )


def approx_uv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users overall and per day, category, province and item."""
    return estimate_users(load_events(spark, data_dir))


def uv_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and roll them up to weekly and monthly estimates without rescanning the log."""
    path = output or output_folder(spark, "user-sketches")
    store_user_sketches(load_events(spark, data_dir), path)
    return users_per_period(spark, path)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of order value per category."""
    return order_value_quantiles(load_events(spark, data_dir, BUY))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items and users that account for a disproportionate share of views."""
    return heavy_hitters(load_events(spark, data_dir, VIEW))


def user_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return a per-user summary."""
    path = output or output_folder(spark, "user-sample")
    sample = sample_users(load_events(spark, data_dir), seed=seed)
    sample.select(*EVENT_FIELDS).write.mode("overwrite").parquet(path)
    return (
        read_table(spark, path, EVENT_SCHEMA)
        .groupBy("user_id")
        .agg(
            row_count().alias("events"),
            order_count().alias("orders"),
            gmv_or_zero().alias("gmv"),
        )
    )
