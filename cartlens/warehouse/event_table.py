"""Backfills and incremental merges for the date-partitioned table of cleaned events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.measures import gmv, row_count
from cartlens.operators.cleaning import with_event_columns
from cartlens.schema import EVENT_FIELDS, EVENT_SCHEMA, LOG_FIELDS
from cartlens.scratch import output_folder
from cartlens.sources.tables import load_events
from cartlens.storage import read_table
from cartlens.warehouse.deliveries import numbered_deliveries
from cartlens.warehouse.ledger import Ledger
from cartlens.warehouse.partitions import distinct_dates, read_dates, replace_partitions

DATES_PER_STEP = 31

MERGED_SCHEMA = StructType([*EVENT_SCHEMA]).add("delivery", "long")


def _on_dates(dates: list[str]) -> Column:
    return F.col("event_date").isin([F.lit(date).cast("date") for date in dates])


def backfill(
    events: DataFrame,
    path: str,
    *,
    dates_per_step: int = DATES_PER_STEP,
    max_steps: int | None = None,
) -> list[str]:
    """Backfill the missing or incomplete date partitions at ``path`` and return the dates loaded.

    Each step writes a batch of dates and then marks them complete, so an interruption loses at most one step.
    ``max_steps`` ends the run early, so a long backfill can be split across maintenance windows.
    """
    ledger = Ledger(events.sparkSession, path)
    completed = set(ledger.entries())
    pending = [date for date in distinct_dates(events) if date not in completed]
    date_batches = [
        pending[start : start + dates_per_step]
        for start in range(0, len(pending), dates_per_step)
    ]
    for dates in date_batches[:max_steps]:
        # The range predicate on the raw string column is pushed down, so the scan can skip other dates' files.
        in_range = F.col("event_time").between(dates[0], f"{dates[-1]} 23:59:59")
        replace_partitions(
            events.where(in_range & _on_dates(dates)).select(*EVENT_FIELDS), path
        )
        for date in dates:
            ledger.record(date)
    return [date for dates in date_batches[:max_steps] for date in dates]


def merge_delivery(events: DataFrame, path: str, delivery_id: int) -> None:
    """Deduplicate ``events`` and insert those not already in the date-partitioned table at ``path``.

    New rows go into a ``delivery`` subpartition of their date, so existing files are never rewritten
    and a retry overwrites only its own partial output. Only the dates present in the delivery are read.
    """
    spark = events.sparkSession
    ledger = Ledger(spark, path)
    if str(delivery_id) in ledger:
        return
    new_events = events.select(*LOG_FIELDS).distinct().alias("new")
    if ledger.entries():
        existing = read_dates(spark, path, MERGED_SCHEMA, distinct_dates(events))
        existing = existing.where(F.col("delivery") != delivery_id).alias("old")
        join_condition = [
            F.col(f"new.{field}").eqNullSafe(F.col(f"old.{field}"))
            for field in LOG_FIELDS
        ]
        new_events = new_events.join(existing, join_condition, "left_anti")
    replace_partitions(
        with_event_columns(new_events).withColumn("delivery", F.lit(delivery_id)),
        path,
        "delivery",
    )
    ledger.record(str(delivery_id))


def merge_stats(events: DataFrame, path: str, delivery_id: int) -> DataFrame:
    """Return per-date row counts before and after a merged delivery, with its inserted and skipped counts."""
    stored = read_table(events.sparkSession, path, MERGED_SCHEMA).where(
        F.col("delivery") <= delivery_id
    )
    counts = stored.groupBy("event_date").agg(
        F.count_if(F.col("delivery") < delivery_id).alias("rows_before"),
        F.count_if(F.col("delivery") == delivery_id).alias("inserted"),
        row_count().alias("rows_after"),
    )
    source_counts = events.groupBy("event_date").agg(row_count().alias("delivered"))
    skipped = (F.coalesce("delivered", F.lit(0)) - F.col("inserted")).alias("skipped")
    return counts.join(source_counts, "event_date", "left").select(
        "event_date", "rows_before", "inserted", skipped, "rows_after"
    )


def event_table_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the event table in two runs, the second resuming the first, and return a per-date summary."""
    path = output or output_folder(spark, "events")
    events = load_events(spark, data_dir)
    backfill(events, path, max_steps=1)
    backfill(events, path, dates_per_step=2 * DATES_PER_STEP)
    return (
        read_table(spark, path, EVENT_SCHEMA)
        .groupBy("event_date")
        .agg(
            row_count().alias("events"),
            F.countDistinct("user_id").alias("uv"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            gmv().alias("gmv"),
        )
    )


def event_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated event log, merge in the next delivery, and return per-date merge statistics."""
    path = output or output_folder(spark, "events")
    history, incoming = numbered_deliveries(spark, data_dir, path)
    merge_delivery(history.events, path, history.number)
    merge_delivery(incoming.events, path, incoming.number)
    return merge_stats(incoming.events, path, incoming.number)
