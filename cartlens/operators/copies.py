"""Skew-aware deduplication of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cartlens.operators.placement import repartition_by_size
from cartlens.operators.skew import transform_by_key_size
from cartlens.schema import LOG_FIELDS, REQUIRED_FIELDS

# Spark groups by a normalized price, so partitioning by the raw price would cause a second shuffle.
_TEXT_FIELDS = ("event_time", *REQUIRED_FIELDS)


def aggregate_by_event(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the log fields of each distinct event, with ``aggregates`` computed over its duplicate rows.

    Only heavily duplicated events use map-side aggregation. For the rest it would barely reduce the shuffle
    and would hold an entire input split in memory.
    """
    return transform_by_key_size(
        df,
        _TEXT_FIELDS,
        ordinary=lambda events: repartition_by_size(events, *_TEXT_FIELDS)
        .groupBy(*LOG_FIELDS)
        .agg(*aggregates),
        hot=lambda events: events.groupBy(*LOG_FIELDS).agg(*aggregates),
    )
