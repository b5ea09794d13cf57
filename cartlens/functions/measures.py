"""Shared measure definitions that keep all reports consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schema import BUY, VIEW


def is_behavior(*codes: str) -> Column:
    return F.col("behavior").isin(*codes)


def pay_amount() -> Column:
    """Return the amount paid: 0 for non-purchases, and null for purchases missing a price or quantity."""
    return F.when(is_behavior(BUY), F.col("price") * F.col("quantity")).otherwise(0.0)


def row_count() -> Column:
    return F.count(F.lit(1))


def view_count() -> Column:
    return F.count_if(is_behavior(VIEW))


def order_count() -> Column:
    return F.count_if(is_behavior(BUY))


def units_sold() -> Column:
    return F.sum(F.when(is_behavior(BUY), F.col("quantity")).otherwise(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half-up to two decimal places."""
    return F.round(amount, 2)


def gmv(amount: Column | str = "pay_amount") -> Column:
    """Sum gross merchandise value (GMV). Return null if a group has only purchases with null amounts."""
    return round_to_cents(F.sum(amount))


def gmv_or_zero(amount: Column | str = "pay_amount") -> Column:
    return F.coalesce(gmv(amount), F.lit(0.0))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded half-up to four decimal places, or null if ``denominator`` is 0."""
    return F.round(F.try_divide(numerator, denominator), 4)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


# These measures are additive across any partitioning of the events, so they support multi-stage aggregation.
ADDITIVE_MEASURES = ("events", "pv", "orders", "sales_volume", "pay_amount")


def additive_totals() -> list[Column]:
    """Return the aggregate expressions for ``ADDITIVE_MEASURES``. Spark prunes any that are unused."""
    totals = (
        row_count(),
        view_count(),
        order_count(),
        units_sold(),
        F.sum("pay_amount"),
    )
    return [total.alias(name) for total, name in zip(totals, ADDITIVE_MEASURES)]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name for multi-stage aggregation."""
    return [F.sum(column).alias(column) for column in columns]


def zero_if_missing(*columns: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping to zero-fill nulls after an outer join. Unlike ``fillna``, it preserves NaN."""
    return {column: F.coalesce(column, F.lit(0)) for column in columns}
