"""Data drift detection between a new batch and history, to catch broken tracking, renamed codes and unit changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_finite
from cartlens.operators.cleaning import annotate
from cartlens.operators.ordered import running_sum, scan_in_order
from cartlens.operators.skew import skew_join
from cartlens.scratch import materialize
from cartlens.sources.tables import load_log, load_next_delivery

DRIFT_LIMIT = 0.1
CATEGORICAL_COLUMNS = ("event_hour", "category", "behavior", "province")
NUMERIC_COLUMNS = ("price", "quantity")
_SIDES = ("history", "delta")


def _value_counts(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Count each column's values in both datasets. A ``value`` is a categorical code, a numeric amount or null."""
    combined = annotate(
        history.withColumn("is_new", F.lit(False)).unionByName(
            delta.withColumn("is_new", F.lit(True))
        )
    )

    def encode_value(name: str) -> Column:
        code, amount = (
            (F.col(name), F.lit(None))
            if name in CATEGORICAL_COLUMNS
            else (F.lit(None), F.col(name))
        )
        is_valid = code.isNotNull() | is_finite(amount)
        return F.when(
            is_valid,
            F.struct(
                code.cast("string").alias("code"), amount.cast("double").alias("amount")
            ),
        )

    return materialize(
        combined.unpivot(
            "is_new",
            [
                encode_value(name).alias(name)
                for name in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
            ],
            "column_name",
            "value",
        )
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("history"),
            F.count_if("is_new").alias("delta"),
        )
    )


def measure_drift(
    history: DataFrame, delta: DataFrame, threshold: float = DRIFT_LIMIT
) -> DataFrame:
    """Compare the column distributions of two raw logs, including incomplete rows.

    ``distance`` is the total variation distance for categorical columns and the exact Kolmogorov-Smirnov
    statistic for numeric columns. A column is flagged as ``drifted`` if its distance or the change in its
    null rate exceeds ``threshold``, or if either dataset has no values to compare.
    """
    counts = _value_counts(history, delta)
    is_not_null = F.col("value").isNotNull()
    totals = materialize(
        counts.groupBy("column_name").agg(
            *(
                F.sum(F.when(is_not_null, F.col(side))).alias(f"{side}_known")
                for side in _SIDES
            ),
            *(_null_rate(side).alias(f"{side}_null_share") for side in _SIDES),
            F.count_if(is_not_null & (F.col("history") == 0)).alias("unseen_values"),
        )
    )

    is_numeric = F.col("column_name").isin(*NUMERIC_COLUMNS)
    numeric_counts = counts.where(is_not_null & is_numeric).select(
        "column_name", "value.amount", *_SIDES
    )
    running_sums = {f"{side}_so_far": running_sum(F.col(side)) for side in _SIDES}
    cumulative_counts = scan_in_order(
        numeric_counts, ["column_name"], ["amount"], **running_sums
    ).select("column_name", *running_sums)
    distributions = (
        counts.where(is_not_null & ~is_numeric)
        .select("column_name", *_SIDES)
        .union(cumulative_counts)
    )
    abs_diff = F.abs(
        F.try_divide("history", "history_known") - F.try_divide("delta", "delta_known")
    )
    distance = (
        F.when(is_numeric, F.max(abs_diff))
        .otherwise(F.sum(abs_diff) / 2)
        .alias("distance")
    )
    distances = (
        skew_join(distributions, totals, ["column_name"])
        .groupBy("column_name")
        .agg(distance)
    )

    column_names = history.sparkSession.range(1).select(
        F.explode(F.lit([*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])).alias("column_name")
    )
    drift_score = F.greatest(
        "distance", F.abs(F.col("history_null_share") - F.col("delta_null_share"))
    )
    return (
        column_names.join(totals, "column_name", "left")
        .join(distances, "column_name", "left")
        .select(
            "column_name",
            "history_null_share",
            "delta_null_share",
            "unseen_values",
            "distance",
        )
        .fillna(0, ["unseen_values"])
        .withColumn("drifted", F.col("distance").isNull() | (drift_score > threshold))
    )


def _null_rate(side: str) -> Column:
    return F.try_divide(
        F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)), F.sum(side)
    )


def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the next batch for drift against historical data before it is ingested."""
    return measure_drift(load_log(spark, data_dir), load_next_delivery(spark, data_dir))
