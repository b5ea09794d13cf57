"""Per-user event sequence analysis: sessionization, behaviour transitions and view bursts.

The log can be heavily skewed towards a single user, so events for hot keys are pre-aggregated per
second or half hour before any window function is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    is_behavior,
    round_to_cents,
    row_count,
    sum_columns,
)
from cartlens.functions.times import SECONDS_PER_HOUR, event_second, floor_div, utc_date
from cartlens.operators.ordered import running_sum, scan_in_order
from cartlens.operators.placement import repartition_by_size
from cartlens.operators.skew import transform_by_key_size, skew_join
from cartlens.operators.timeline import partition_by_time
from cartlens.schema import BEHAVIORS, BUY, VIEW
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

SESSION_GAP_SECONDS = 1800
BURST_SECONDS = 60
BURST_VIEWS = 20
EXIT = "exit"

_SLOT_KEYS = ["user_id", "slot"]
_SESSION_KEYS = ["user_id", "session_no"]


def _assign_slots(events: DataFrame, gap: int) -> DataFrame:
    """Convert each event to a partial session and assign it a fixed time ``slot`` of ``gap`` seconds.

    A user's events in one slot always share a session, so session boundaries fall between slots.
    A user has at most 48 half-hour slots per day, regardless of event volume.
    """
    return events.withColumns(
        {
            "slot": floor_div(event_second(), gap),
            "start_ts": F.col("event_ts"),
            "end_ts": F.col("event_ts"),
            "events": F.lit(1),
            "pv": is_behavior(VIEW).cast("int"),
            "orders": is_behavior(BUY).cast("int"),
        }
    )


def _session_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial sessions."""
    time_bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    return [*time_bounds, *sum_columns("events", "pv", "orders", "pay_amount")]


def _assign_session_numbers(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Add ``session_no`` to each partial session. Each user's rows must fit in a single task."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    idle_seconds = F.unix_seconds("start_ts") - F.unix_seconds(
        F.lag("end_ts").over(user_window)
    )
    flagged = partial_sessions.withColumn(
        "starts_session", F.coalesce(idle_seconds > gap, F.lit(True))
    )
    return flagged.withColumn(
        "session_no", F.count_if("starts_session").over(user_window)
    )


def _sessionize_slots(partial_sessions: DataFrame, gap: int) -> DataFrame:
    return _assign_session_numbers(
        partial_sessions.groupBy(*_SLOT_KEYS).agg(*_session_aggregates()), gap
    )


def _assign_session_numbers_by_slot(slotted_events: DataFrame, gap: int) -> DataFrame:
    """Skew-safe ``_assign_session_numbers``: sort only the slots, then join ``session_no`` back to their items."""
    slot_items = materialize(
        slotted_events.groupBy(*_SLOT_KEYS, "item_id").agg(*_session_aggregates())
    )
    return skew_join(
        slot_items,
        _sessionize_slots(slot_items, gap).select(*_SLOT_KEYS, "session_no"),
        _SLOT_KEYS,
    )


def _summarize_sessions(sessionized: DataFrame) -> DataFrame:
    gmv = round_to_cents(F.coalesce("pay_amount", F.lit(0.0))).alias("gmv")
    return (
        sessionized.groupBy(*_SESSION_KEYS)
        .agg(*_session_aggregates(), F.countDistinct("item_id").alias("item_count"))
        .select(
            *_SESSION_KEYS,
            "start_ts",
            "end_ts",
            "events",
            "item_count",
            "pv",
            "orders",
            gmv,
        )
    )


def sessionize(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per user session. A new session starts after more than ``gap`` seconds of inactivity."""
    return transform_by_key_size(
        _assign_slots(events, gap),
        ["user_id"],
        ordinary=lambda df: _summarize_sessions(
            _assign_session_numbers(repartition_by_size(df, "user_id"), gap)
        ),
        hot=lambda df: _summarize_sessions(_assign_session_numbers_by_slot(df, gap)),
    )


def _session_totals(events: DataFrame, gap: int) -> DataFrame:
    """Return each session's start, end and additive measures without shuffling item-level data."""
    return (
        _sessionize_slots(_assign_slots(events, gap), gap)
        .groupBy(*_SESSION_KEYS)
        .agg(*_session_aggregates())
    )


def daily_session_stats(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return session count, bounce rate, purchase rate, mean views and mean duration by session start date."""
    return (
        _session_totals(events, gap)
        .groupBy(utc_date(F.col("start_ts")).alias("event_date"))
        .agg(
            row_count().alias("visits"),
            (F.count_if(F.col("events") == 1) / row_count()).alias("bounce_rate"),
            (F.count_if(F.col("orders") > 0) / row_count()).alias("purchase_rate"),
            F.avg("pv").alias("mean_views"),
            F.avg(F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias(
                "mean_seconds"
            ),
        )
    )


def concurrent_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return active sessions, peak concurrency, peak time and mean concurrency for each clock hour of the log.

    Session starts and ends are aggregated per second, so the sweep-line input is bounded by the time range.
    """
    start = F.unix_seconds("start_ts")
    end = F.unix_seconds("end_ts")
    boundaries = F.array(
        F.struct(
            start.alias("second"), F.lit(1).alias("opened"), F.lit(1).alias("change")
        ),
        F.struct(
            (end + 1).alias("second"),
            F.lit(0).alias("opened"),
            F.lit(-1).alias("change"),
        ),
    )
    delta_aggs = sum_columns("opened", "change")
    deltas = materialize(
        _session_totals(events, gap)
        .select(F.inline(boundaries))
        .groupBy("second")
        .agg(*delta_aggs)
    )
    first, last = deltas.agg(F.min("second"), F.max("second") - 1).first()
    time_range = (
        (0, 0)
        if first is None
        else (
            first // SECONDS_PER_HOUR * SECONDS_PER_HOUR,
            (last // SECONDS_PER_HOUR + 1) * SECONDS_PER_HOUR,
        )
    )
    hour_starts = events.sparkSession.range(*time_range, SECONDS_PER_HOUR).select(
        "id", F.lit(0), F.lit(0)
    )
    sweep_points = materialize(
        deltas.where(F.col("second") < time_range[1])
        .union(hour_starts)
        .groupBy("second")
        .agg(*delta_aggs)
    )

    second_of_hour = F.pmod("second", F.lit(SECONDS_PER_HOUR))
    is_hour_start = F.col("second") % SECONDS_PER_HOUR == 0
    peak = F.max(F.struct("open", (-F.col("second")).alias("earliness")))
    session_seconds = F.when(is_hour_start, F.col("open")).otherwise(
        F.col("change")
    ) * (SECONDS_PER_HOUR - second_of_hour)
    return (
        scan_in_order(sweep_points, [], ["second"], open=running_sum(F.col("change")))
        .groupBy(
            F.timestamp_seconds(F.col("second") - second_of_hour).alias("hour_start")
        )
        .agg(
            F.sum(
                F.when(is_hour_start, F.col("open")).otherwise(F.col("opened"))
            ).alias("sessions"),
            peak["open"].alias("peak_sessions"),
            F.when(peak["open"] > 0, F.timestamp_seconds(-peak["earliness"])).alias(
                "peak_ts"
            ),
            (F.sum(session_seconds) / SECONDS_PER_HOUR).alias("mean_sessions"),
        )
    )


def transitions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return the count, probability and mean seconds of each transition between behaviours or to ``exit``.

    Events in the same second are ordered as view, favourite, cart, purchase.
    """
    counts_per_second = (
        events.where(is_behavior(*BEHAVIORS))
        .groupBy("user_id", event_second().alias("second"), "behavior")
        .agg(row_count().alias("repeats"))
    )
    partitioned, partition_window = partition_by_time(
        counts_per_second, ["user_id"], reach=gap
    )
    ordered_window = partition_window.orderBy(
        "second", F.array_position(F.lit(list(BEHAVIORS)), F.col("behavior"))
    )
    is_same_session = F.col("wait") <= gap
    transition_totals = (
        partitioned.withColumns(
            {
                "next": F.lead("behavior").over(ordered_window),
                "wait": F.lead("second").over(ordered_window) - F.col("second"),
            }
        )
        .where(~F.col("is_copy"))
        .groupBy(
            F.col("behavior").alias("from_behavior"),
            F.when(is_same_session, F.col("next")).otherwise(EXIT).alias("to"),
        )
        .agg(
            row_count().alias("moves"),
            F.sum(F.when(is_same_session, F.col("wait"))).alias("seconds"),
            F.sum(F.col("repeats") - 1).alias("repeats"),
        )
    )
    # Each repeat of a behaviour within the same second counts as a self-transition with zero elapsed time.
    with_self_transitions = F.array(
        F.struct(F.col("to").alias("to_behavior"), "moves", "seconds"),
        F.struct(
            F.col("from_behavior").alias("to_behavior"),
            F.col("repeats").alias("moves"),
            F.lit(0).alias("seconds"),
        ),
    )
    count = F.col("transitions")
    return (
        transition_totals.select("from_behavior", F.inline(with_self_transitions))
        .where(F.col("moves") > 0)
        .groupBy("from_behavior", "to_behavior")
        .agg(F.sum("moves").alias("transitions"), *sum_columns("seconds"))
        .select(
            "from_behavior",
            "to_behavior",
            count,
            (count / F.sum(count).over(Window.partitionBy("from_behavior"))).alias(
                "probability"
            ),
            (F.col("seconds") / count).alias("mean_seconds"),
        )
    )


def view_bursts(
    events: DataFrame, window_seconds: int = BURST_SECONDS, min_views: int = BURST_VIEWS
) -> DataFrame:
    """Return users with at least ``min_views`` views in any sliding window, with their earliest peak window."""
    views_per_second = (
        events.where(is_behavior(VIEW))
        .groupBy("user_id", event_second().alias("second"))
        .agg(row_count().alias("pv"))
    )
    partitioned, partition_window = partition_by_time(
        views_per_second, ["user_id"], reach=window_seconds - 1
    )
    window_views = F.sum("pv").over(
        partition_window.orderBy("second").rangeBetween(0, window_seconds - 1)
    )
    peak = F.max(F.struct("window_views", (-F.col("second")).alias("earliness")))
    return (
        partitioned.withColumn("window_views", window_views)
        .where(~F.col("is_copy"))
        .groupBy("user_id")
        .agg(peak.alias("peak"), *sum_columns("pv"))
        .select(
            "user_id",
            F.col("peak.window_views").alias("peak_views"),
            F.timestamp_seconds(-F.col("peak.earliness")).alias("peak_start"),
            "pv",
        )
        .where(F.col("peak_views") >= min_views)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and return one summary row per session."""
    return sessionize(load_events(spark, data_dir))


def daily_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic quality metrics: bounce rate, purchase rate, session depth and duration."""
    return daily_session_stats(load_events(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly session concurrency, for capacity planning and support staffing."""
    return concurrent_sessions(load_events(spark, data_dir))


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between behaviours, including exits, for a user flow diagram."""
    return transitions(load_events(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots: accounts that inflate traffic metrics by viewing pages faster than a human can."""
    return view_bursts(load_events(spark, data_dir, VIEW))
