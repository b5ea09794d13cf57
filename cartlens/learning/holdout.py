"""Time-based train/test split. The last seven days of the log are held out from all model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_DAYS = 7


def first_test_date(df: DataFrame) -> Column:
    """Return the start date of the test week as a constant. ``df`` must cover the log's full date range."""
    last_day = df.agg(F.unix_date(F.max("event_date"))).first()[0]
    return F.date_from_unix_date(F.lit(last_day).cast("int") - (TEST_DAYS - 1))


def split_train_test(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into a training set (before the test week) and a test set (the test week)."""
    is_train = F.col("event_date") < first_test_date(events)
    return events.where(is_train), events.where(~is_train)
