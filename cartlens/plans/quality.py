"""Data quality: column profiling, late-arriving data, deduplication and report reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlens.functions.measures import gmv_or_zero, is_behavior, pay_amount, row_count
from cartlens.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    utc_date,
)
from cartlens.operators.cleaning import clean, is_valid_row
from cartlens.operators.copies import aggregate_by_event
from cartlens.operators.distribution import distribution, percentile
from cartlens.plans.reports import build_reports, standard_reports
from cartlens.schema import LOG_FIELDS, LOG_SCHEMA, VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events, load_log

LATE_AFTER_SECONDS = 2 * SECONDS_PER_HOUR


def profile_columns(raw_log: DataFrame) -> DataFrame:
    """Profile each log column: null count, distinct count, top value frequency, space padding and max length.

    All eight columns are counted in one scan and one shuffle.
    """
    string_cols = [field.name for field in LOG_SCHEMA if field.dataType == StringType()]
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if name in string_cols else null_string).alias("text"),
            (null_double if name in string_cols else F.col(name).cast("double")).alias(
                "number"
            ),
        )
        for name in LOG_FIELDS
    ]
    value_counts = (
        raw_log.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Zero-count placeholder rows keep every column in the profile even when the log is empty.
    placeholders = raw_log.sparkSession.range(1).select(
        F.explode(F.lit(list(LOG_FIELDS))), null_string, null_double, F.lit(0)
    )

    text, count = F.col("text"), F.col("count")
    is_not_null = text.isNotNull() | F.col("number").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    padded_count = count_rows_where(text.startswith(" ") | text.endswith(" "))
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.when(F.col("column_name").isin(string_cols), padded_count).alias(
                "padded_count"
            ),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Count rows arriving early, late or on a later day per event date, with exact delay percentiles in seconds."""
    delay_seconds = floor_div(
        F.unix_micros("received_at") - F.unix_micros("event_ts"), MICROS_PER_SECOND
    )
    after_day_count = F.count_if(
        utc_date(F.col("received_at")) > F.col("event_date")
    ).alias("after_day")
    delays = distribution(
        events.withColumn("delay", delay_seconds),
        ["event_date"],
        "delay",
        after_day_count,
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    return delays.groupBy("event_date").agg(
        F.sum("frequency").alias("events"),
        count_rows_where(F.col("delay") < 0).alias("early_rows"),
        count_rows_where(F.col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
        F.sum("after_day").alias("after_day_rows"),
        percentile("delay", 50).alias("p50_delay"),
        percentile("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count and earliest arrival time."""
    return aggregate_by_event(
        events,
        row_count().alias("copies"),
        F.min("received_at").alias("first_received_at"),
    )


def reconcile(raw_log: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each report's ``pv`` and ``gmv`` totals against the raw log minus the rows dropped by cleaning.

    The rounding tolerance is one cent per report row, plus one cent for each of the two log totals.
    """
    is_view = is_behavior(VIEW)
    is_dropped = F.col("dropped")
    control_totals = materialize(
        raw_log.select(
            "behavior",
            pay_amount().alias("pay_amount"),
            (~is_valid_row()).alias("dropped"),
        ).agg(
            F.count_if(is_view).alias("raw_pv"),
            gmv_or_zero().alias("raw_gmv"),
            F.count_if(is_view & is_dropped).alias("dropped_pv"),
            gmv_or_zero(F.when(is_dropped, F.col("pay_amount"))).alias("dropped_gmv"),
        )
    )
    expected_pv = control_totals.select(F.col("raw_pv") - F.col("dropped_pv")).scalar()
    expected_gmv = control_totals.select(
        F.col("raw_gmv") - F.col("dropped_gmv")
    ).scalar()
    gmv_diff_cents = F.round(F.abs(F.col("gmv") - expected_gmv) * 100)
    is_balanced = (F.col("pv") == expected_pv) & (
        gmv_diff_cents <= F.col("report_rows") + 2
    )

    log_totals = [
        control_totals.select(
            F.lit(source), f"{source}_pv", f"{source}_gmv", F.lit(None).cast("boolean")
        )
        for source in ("raw", "dropped")
    ]
    report_totals = [
        report.agg(
            F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"),
            gmv_or_zero("gmv").alias("gmv"),
            row_count().alias("report_rows"),
        ).select(F.lit(source), "pv", "gmv", is_balanced)
        for source, report in reports.items()
    ]
    return reduce(DataFrame.union, log_totals + report_totals).toDF(
        "source", "pv", "gmv", "balanced"
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw log to detect missing values, skew, padded strings and oversized values."""
    return profile_columns(load_log(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per event date, to determine when a daily report can be considered final."""
    return arrival_delays(load_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the earliest arrival time and occurrence count of each."""
    return deduplicate_events(load_events(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that report totals agree with each other and with the raw log minus the rows dropped by cleaning."""
    raw_log = load_log(spark, data_dir)
    untruncated_reports = {
        name: report
        for name, report in standard_reports().items()
        if report.limit is None
    }
    return reconcile(raw_log, build_reports(clean(raw_log), untruncated_reports))
