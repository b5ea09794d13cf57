"""Purchase propensity: the probability that each user buys in the next week.

A logistic regression is trained on point-in-time snapshots, with features from before a cutoff date and a label
for whether the user bought in the period starting on it. All training snapshots end before the test week begins.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.learning.holdout import TEST_DAYS, first_test_date
from cartlens.learning.segments import ACTION_COUNTS, action_counts
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

TRAINING_WEEKS = 3
RECENT_DAYS = 14
FEATURES = (
    *ACTION_COUNTS,
    "active_days",
    "buying_days",
    "recent_days",
    "days_since_last",
    "days_since_first",
)


def _build_feature_snapshots(
    user_days: DataFrame, horizon: int, periods: int
) -> DataFrame:
    """Build features and labels for existing users at each cutoff, ``periods_back`` horizons before the test week."""
    cutoff_date = F.date_sub(
        first_test_date(user_days), F.col("periods_back") * horizon
    )
    age = F.col("age")
    before_cutoff = age > 0
    has_purchase = F.col("orders") > 0
    return (
        user_days.withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(periods)))
        )
        .withColumn("age", F.datediff(cutoff_date, "event_date"))
        .where((age > -horizon) | (F.col("periods_back") == 0))
        .groupBy("user_id", "periods_back")
        .agg(
            *(
                F.sum(F.when(before_cutoff, F.col(name))).alias(name)
                for name in ACTION_COUNTS
            ),
            F.count_if(before_cutoff).alias("active_days"),
            F.count_if(before_cutoff & has_purchase).alias("buying_days"),
            F.count_if(age.between(1, RECENT_DAYS)).alias("recent_days"),
            F.min(F.when(before_cutoff, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.bool_or(~before_cutoff & has_purchase).alias("bought"),
        )
        .where(F.col("active_days") > 0)
    )


def _baseline_probability() -> Column:
    """Estimate the probability of a purchase within a week from the user's smoothed rate of purchase days."""
    daily_rate = (F.col("buying_days") + 0.5) / (F.col("days_since_first") + TEST_DAYS)
    return 1 - F.exp(-TEST_DAYS * daily_rate)


def _fit_purchase_probability(train_set: DataFrame) -> Column:
    """Fit the logistic regression and return it as a column expression to avoid serializing the model to tasks."""
    features = [F.log1p(name) for name in FEATURES]
    examples = train_set.select(
        array_to_vector(F.array(*features)), F.col("bought").cast("double")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(
        examples.toDF("features", "label")
    )
    log_odds = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-log_odds - model.intercept))


def predict_purchase_propensity(
    events: DataFrame, training_weeks: int | None = TRAINING_WEEKS
) -> DataFrame:
    """Return the test-week purchase ``probability`` and actual outcome for each user seen before that week.

    Features always cover a user's full history. ``training_weeks`` limits the labelled examples, one per user
    and week, to that many weeks before the test week. ``None`` uses all weeks.

    With under two weeks of history, the label horizon is half the history and predictions are scaled to a week.
    If the training set does not contain both classes, warn and fall back to a baseline computed from each
    user's purchase rate.
    """
    user_days = materialize(
        events.groupBy("user_id", "event_date").agg(*action_counts())
    )
    (total_days,) = user_days.agg(
        F.datediff(F.max("event_date"), F.min("event_date")) + 1
    ).first()
    history_days = max((total_days or 0) - TEST_DAYS, 0)
    horizon = min(max(history_days // 2, 1), TEST_DAYS)
    labelled_days = (
        history_days
        if training_weeks is None
        else min(history_days, training_weeks * TEST_DAYS)
    )

    snapshots = materialize(
        _build_feature_snapshots(user_days, horizon, labelled_days // horizon)
    )
    train_set = snapshots.where(F.col("periods_back") > 0)
    test_set = snapshots.where(F.col("periods_back") == 0)
    if train_set.select("bought").distinct().count() == 2:
        probability = 1 - F.pow(
            1 - _fit_purchase_probability(train_set), TEST_DAYS / horizon
        )
    else:
        warnings.warn(
            "the history does not show both outcomes; using each user's own pace, not a model",
            stacklevel=2,
        )
        probability = _baseline_probability()
    return test_set.select(
        "user_id",
        F.col("orders").alias("earlier_orders"),
        "bought",
        probability.alias("probability"),
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's purchase probability for the last week of the log, alongside the actual outcome."""
    return predict_purchase_propensity(load_events(spark, data_dir))
