"""Watermarking and late data handling for jobs that finalize results and evict old state.

The log arrives in ``received_at`` order. A row is on time if its event time is within two hours of its
arrival time. The check depends only on the row, so batch boundaries never affect which rows are included.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartlens.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from cartlens.operators.cleaning import clean, is_valid_row, with_event_columns
from cartlens.schema import DELIVERY_SCHEMA, LOG_FIELDS, LOG_SCHEMA
from cartlens.streaming.job import StreamJob

TOLERANCE_SECONDS = 2 * SECONDS_PER_HOUR

# One row may be early by the full tolerance and the next equally late; the watermark delay must cover both.
WATERMARK_SECONDS = 2 * TOLERANCE_SECONDS + 1
WATERMARK_DELAY = f"{WATERMARK_SECONDS} seconds"


def is_on_time() -> Column:
    return (
        F.abs(F.unix_micros("received_at") - F.unix_micros("event_ts"))
        <= TOLERANCE_SECONDS * MICROS_PER_SECOND
    )


def _is_heartbeat() -> Column:
    return reduce(and_, (F.col(field).isNull() for field in LOG_FIELDS))


def send_heartbeat(spark: SparkSession, inbox: str, received_at: datetime) -> None:
    """Write a heartbeat to ``inbox`` to signal that all data up to ``received_at`` has landed.

    The watermark only advances when rows arrive. When the source is idle, this row with null log fields lets
    the jobs finalize their pending sessions and carts.
    """
    null_fields = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in LOG_SCHEMA
    )
    heartbeat = spark.range(1, numPartitions=1).select(
        *null_fields, F.lit(received_at).alias("received_at")
    )
    heartbeat.write.mode("append").parquet(inbox)


class WatermarkedJob(StreamJob):
    """A job that processes on-time rows and routes other valid rows to the side table ``<output>/late``."""

    @abstractmethod
    def main_writer(self) -> DataStreamWriter:
        """Return the stream writer for the job's main table."""

    def writers(self) -> dict[str, DataStreamWriter]:
        late_events = (
            clean(self.deliveries()).where(~is_on_time()).select(*DELIVERY_SCHEMA.names)
        )
        return {"main": self.main_writer(), "late": self.append_to("late", late_events)}

    def late_rows(self) -> DataFrame:
        return self.stored("late", DELIVERY_SCHEMA)

    def timely_events(self, predicate: Column | None = None) -> DataFrame:
        """Return the on-time events that match ``predicate``, with a watermark on ``event_ts``.

        Heartbeats are included, with null log fields. Drop them using an aggregate such as ``event_count``:
        Spark would push a plain filter below the watermark operator, so they would no longer advance it.
        """
        is_heartbeat = _is_heartbeat()
        is_eligible = (
            is_valid_row()
            & is_on_time()
            & (F.lit(True) if predicate is None else predicate)
        )
        return (
            with_event_columns(self.deliveries())
            .where(is_heartbeat | is_eligible)
            .withColumn(
                "event_ts",
                F.when(is_heartbeat, F.col("received_at")).otherwise(F.col("event_ts")),
            )
            .withWatermark("event_ts", WATERMARK_DELAY)
        )


def event_count() -> Column:
    """Return an aggregate that counts rows, excluding heartbeats."""
    return F.count("behavior").alias("events")
