"""Streaming jobs that ingest and deduplicate events."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlens.functions.measures import gmv, order_count, view_count
from cartlens.functions.times import MICROS_PER_SECOND
from cartlens.operators.cleaning import clean
from cartlens.operators.copies import aggregate_by_event
from cartlens.schema import EVENT_SCHEMA, LOG_FIELDS, LOG_SCHEMA
from cartlens.sources.csv_log import stream_csv_log
from cartlens.storage import exists, read_file, write_file
from cartlens.streaming.job import DATA_LOSS_MARKER_LOCK, StreamJob, foreach_batch
from cartlens.streaming.lateness import WATERMARK_SECONDS, WatermarkedJob, event_count

_MIN_EVENT_TIME_MICROS = -(2**62)


class CsvIngest(StreamJob):
    """Load each CSV file in the inbox exactly once into a cleaned event table, partitioned by date."""

    def writers(self) -> dict[str, DataStreamWriter]:
        events = clean(stream_csv_log(self.spark, self.inbox, **self.source_options()))
        return {"main": self.append_to("events", events).partitionBy("event_date")}

    def result(self) -> DataFrame:
        return self.stored(
            "events", StructType([*EVENT_SCHEMA]).add("file_name", "string")
        )

    def loaded_per_file(self) -> DataFrame:
        """Return totals per file and date, for reconciliation against the source system."""
        return (
            self.result()
            .groupBy("file_name", "event_date")
            .agg(
                event_count(),
                view_count().alias("pv"),
                order_count().alias("orders"),
                gmv().alias("gmv"),
            )
        )


class _WatermarkState(NamedTuple):
    """State carried between batches, in event-time microseconds. As in Spark, the watermark lags by one batch."""

    latest: int = _MIN_EVENT_TIME_MICROS
    watermark: int = _MIN_EVENT_TIME_MICROS
    # (batch ID, max event time) for each batch with events newer than the watermark.
    open_batches: Sequence[tuple[int, int]] = ()

    def after(self, batch_id: int, max_ts: int) -> _WatermarkState:
        watermark = max(
            self.watermark, self.latest - WATERMARK_SECONDS * MICROS_PER_SECOND
        )
        open_batches = [
            (open_id, ts)
            for open_id, ts in (*self.open_batches, (batch_id, max_ts))
            if ts > watermark
        ]
        return _WatermarkState(max(self.latest, max_ts), watermark, open_batches)


class Dedupe(WatermarkedJob):
    """Deduplicate events, emitting each one in the batch where it first appears.

    Duplicates share an event time, so each batch is compared only with stored events in its time range.
    A state store would add a write, read and eviction for every event, even though few can still be resent.
    """

    def main_writer(self) -> DataStreamWriter:
        return foreach_batch(
            self.timely_events().select("event_ts", *LOG_FIELDS), self._append
        )

    def _append(self, df: DataFrame, batch_id: int) -> None:
        state = self._progress_before(batch_id)
        ts = F.unix_micros("event_ts")
        start, end, *bounds = df.agg(
            F.min(ts), F.max(ts), F.min("event_time"), F.max("event_time")
        ).first()
        accepted = df.where(F.col("behavior").isNotNull() & (ts > state.watermark))
        candidates = accepted.select(*LOG_FIELDS, F.lit(True).alias("is_new"))
        overlapping = [
            self._folder(open_id)
            for open_id, max_ts in state.open_batches
            if bounds[0] and max_ts >= start
        ]
        if overlapping:
            existing = (
                self.spark.read.schema(LOG_SCHEMA)
                .parquet(*overlapping)
                .where(F.col("event_time").between(*bounds))
            )
            candidates = candidates.union(existing.select(*LOG_FIELDS, F.lit(False)))
        new_events = (
            aggregate_by_event(candidates, F.every("is_new").alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )
        new_events.write.mode("overwrite").parquet(self._folder(batch_id))

        next_state = state.after(
            batch_id, _MIN_EVENT_TIME_MICROS if end is None else end
        )
        # A batch replayed after its data loss was acknowledged must not fail the job again.
        with DATA_LOSS_MARKER_LOCK:
            if (
                start is not None
                and start <= state.watermark
                and not exists(self.spark, self._progress_file(batch_id))
            ):
                self._note_loss(batch_id)
            write_file(
                self.spark,
                self._progress_file(batch_id),
                json.dumps(next_state).encode(),
            )

    def _folder(self, batch_id: int) -> str:
        return f"{self.output}/events/batch={batch_id}"

    def _progress_file(self, batch_id: int) -> str:
        return f"{self.output}/_progress/{batch_id}"

    def _progress_before(self, batch_id: int) -> _WatermarkState:
        return (
            _WatermarkState(
                *json.loads(read_file(self.spark, self._progress_file(batch_id - 1)))
            )
            if batch_id
            else _WatermarkState()
        )

    def result(self) -> DataFrame:
        return self.stored("events", LOG_SCHEMA)
