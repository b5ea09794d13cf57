"""Sessionization of the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartlens.functions.measures import gmv_or_zero, order_count, view_count
from cartlens.plans.visits import SESSION_GAP_SECONDS
from cartlens.streaming.lateness import WatermarkedJob, event_count


class LiveSessions(WatermarkedJob):
    """Emit each session once, when on-time events can no longer extend it or merge it with another."""

    waits_for_watermark = True

    def _sessions(self) -> DataFrame:
        return (
            self.timely_events()
            .groupBy(
                "user_id",
                F.session_window("event_ts", f"{SESSION_GAP_SECONDS} seconds"),
            )
            .agg(
                F.min("event_ts").alias("start_ts"),
                F.max("event_ts").alias("end_ts"),
                event_count(),
                view_count().alias("pv"),
                order_count().alias("orders"),
                gmv_or_zero().alias("gmv"),
            )
            .where(F.col("events") > 0)
            .drop("session_window")
        )

    def main_writer(self) -> DataStreamWriter:
        return self.append_to("sessions", self._sessions())

    def result(self) -> DataFrame:
        return self.stored("sessions", self._sessions().schema)
