"""Convert raw log rows to events. Supports batch and streaming DataFrames and preserves extra columns."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import times
from cartlens.functions.measures import pay_amount
from cartlens.schema import REQUIRED_FIELDS


def is_valid_row() -> Column:
    """Check that a log row has all required fields and a valid event time. The result is never null."""
    not_null_checks = (F.col(field).isNotNull() for field in REQUIRED_FIELDS)
    return reduce(and_, not_null_checks) & times.is_valid_log_time(F.col("event_time"))


def clean(raw_logs: DataFrame) -> DataFrame:
    """Drop invalid rows and add the timestamp, date, hour and payment amount columns."""
    return with_event_columns(raw_logs.where(is_valid_row()))


def with_event_columns(valid_logs: DataFrame) -> DataFrame:
    """Add the derived columns to rows that have already been validated."""
    return valid_logs.withColumns(_event_columns(F.col("event_time")))


def annotate(raw_logs: DataFrame) -> DataFrame:
    """Add the derived columns without dropping rows. Timestamp, date and hour are null for invalid event times."""
    event_time = F.col("event_time")
    return (
        raw_logs.withColumn(
            "valid_time", F.when(times.is_valid_log_time(event_time), event_time)
        )
        .withColumns(_event_columns(F.col("valid_time")))
        .drop("valid_time")
    )


def _event_columns(valid_time: Column) -> dict[str, Column]:
    return {
        "event_ts": times.parse_log_timestamp(valid_time),
        "event_date": times.parse_log_date(valid_time),
        "event_hour": times.parse_log_hour(valid_time),
        "pay_amount": pay_amount(),
    }
