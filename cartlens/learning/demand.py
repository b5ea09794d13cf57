"""Category demand models: week-ahead sales forecasts and price elasticity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    is_behavior,
    is_finite,
    round_to_cents,
    row_count,
)
from cartlens.functions.times import dates_between
from cartlens.learning.holdout import TEST_DAYS, first_test_date
from cartlens.plans.trends import daily_category_totals, fill_dates
from cartlens.schema import BUY
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

# Half-life of the exponentially decaying recency weights.
HALF_LIFE_DAYS = 28
# Ridge penalty, in squared days, that shrinks the trend towards zero. Equivalent to about five weeks of data.
TREND_PRIOR = 2000.0
MIN_PRICE_POINTS = 10


def _recency_weight() -> Column:
    """Return the exponential decay weight for training days, or null for other days."""
    return F.when(F.col("is_history"), F.pow(2.0, F.col("day") / HALF_LIFE_DAYS))


def _recency_weighted_median(value: Column) -> Column:
    """Aggregate the training days into a recency-weighted median, which is robust to promotional spikes."""
    return F.percentile(
        value,
        0.5,
        F.greatest(F.ceil(1e9 * _recency_weight()), F.col("is_history").cast("int")),
    )


def _forecast_shop_sales(history: DataFrame) -> Column:
    """Return an expression for expected shop-wide GMV given ``day`` and ``weekday``."""
    daily_totals = history.groupBy("day", "weekday", "is_history").agg(
        F.sum("gmv").alias("gmv")
    )
    weekday_window = Window.partitionBy("weekday")
    # Estimate growth within each weekday so that weekly seasonality is not mistaken for a trend.
    mean_day = F.try_divide(
        F.sum(_recency_weight() * F.col("day")).over(weekday_window),
        F.sum(_recency_weight()).over(weekday_window),
    )
    offset = F.col("day") - mean_day
    weighted_offset = _recency_weight() * F.col("offset")
    slope = F.sum(weighted_offset * F.log("gmv")) / (
        F.sum(weighted_offset * F.col("offset")) + TREND_PRIOR
    )
    (growth_rate,) = (
        daily_totals.where(F.col("gmv") > 0)
        .withColumn("offset", offset)
        .agg(slope)
        .first()
    )

    trend = F.exp((growth_rate or 0.0) * F.col("day"))
    weekday_levels = dict(
        daily_totals.groupBy("weekday")
        .agg(_recency_weighted_median(F.try_divide("gmv", trend)).alias("level"))
        .dropna()
        .collect()
    )
    mean_level = sum(weekday_levels.values()) / max(len(weekday_levels), 1)
    return (
        F.lit(
            [max(weekday_levels.get(weekday, mean_level), 0.0) for weekday in range(7)]
        )[F.col("weekday")]
        * trend
    )


def forecast_sales(events: DataFrame) -> DataFrame:
    """Return actual, previous-week and forecast GMV for each category and date in the test week.

    The baseline is the category's median share of the shop-wide forecast (weekly seasonality and trend). The
    previous week's residual is added, scaled by the category's lag-7 autoregressive coefficient, which is clipped
    to [0, 1] and defaults to 1. The same model is fitted on all earlier dates, regardless of history length.
    """
    daily_totals = daily_category_totals(events)
    test_start = first_test_date(daily_totals)
    date = F.col("event_date")
    history = daily_totals.where(date < test_start)
    first_date = history.agg(F.min("event_date")).scalar()
    date_spine = history.agg(
        dates_between(
            F.date_sub(F.min(date), TEST_DAYS), F.date_add(test_start, TEST_DAYS - 1)
        )
    ).scalar()
    grid = materialize(
        fill_dates(daily_totals, date_spine)
        .join(history, "category", "left_semi")
        .withColumns({"day": F.datediff(date, test_start), "weekday": F.weekday(date)})
        .withColumn(
            "is_history",
            (date < test_start) & (date >= first_date) & is_finite(F.col("gmv")),
        )
    )

    shop_forecast = _forecast_shop_sales(grid.where("is_history"))
    category_window = Window.partitionBy("category")
    share = F.coalesce(
        _recency_weighted_median(F.try_divide("gmv", shop_forecast)).over(
            category_window
        ),
        F.lit(0.0),
    )
    residual = F.when(F.col("is_history"), F.col("gmv") - F.col("expected"))
    lagged_residual = F.col("earlier_surprise")
    weighted_lag = F.when(
        lagged_residual.isNotNull(), _recency_weight() * lagged_residual
    )
    ar_coefficient = F.try_divide(
        F.sum(weighted_lag * residual).over(category_window),
        F.sum(weighted_lag * lagged_residual).over(category_window),
    )
    correction = (
        F.least(
            F.greatest(F.coalesce(ar_coefficient, F.lit(1.0)), F.lit(0.0)), F.lit(1.0)
        )
        * lagged_residual
    )
    return (
        grid.withColumn("expected", share * shop_forecast)
        .withColumn(
            "earlier_surprise",
            F.lag(residual, TEST_DAYS).over(category_window.orderBy("day")),
        )
        .select(
            "category",
            "event_date",
            "gmv",
            F.lag("gmv", TEST_DAYS)
            .over(category_window.orderBy("day"))
            .alias("previous_gmv"),
            round_to_cents(
                F.greatest(
                    F.col("expected") + F.coalesce(correction, F.lit(0.0)), F.lit(0.0)
                )
            ).alias("forecast_gmv"),
        )
        .where(date >= test_start)
    )


def estimate_price_elasticity(
    events: DataFrame, min_points: int = MIN_PRICE_POINTS
) -> DataFrame:
    """Fit a least-squares regression of log units on log price per category. The slope is the price elasticity.

    Each point is the units sold for one item, price and date. Too few points or a single price give null coefficients.
    """
    price = F.col("price")
    points = (
        events.where(
            is_behavior(BUY) & is_finite(price) & (price > 0) & (F.col("quantity") > 0)
        )
        .groupBy("category", "item_id", "event_date", "price")
        .agg(F.sum("quantity").alias("units"))
    )

    def null_if_insufficient_data(coefficient: Column) -> Column:
        return F.when(
            (row_count() >= min_points) & (F.min(price) < F.max(price)), coefficient
        )

    return points.groupBy("category").agg(
        row_count().alias("points"),
        null_if_insufficient_data(F.regr_slope(F.log("units"), F.log(price))).alias(
            "slope"
        ),
        null_if_insufficient_data(F.regr_intercept(F.log("units"), F.log(price))).alias(
            "intercept"
        ),
    )


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily GMV per category one week ahead, alongside actuals for the last week of the log."""
    return forecast_sales(load_events(spark, data_dir))


def price_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of daily units sold per category, as a starting point for pricing."""
    return estimate_price_elasticity(load_events(spark, data_dir, BUY))
