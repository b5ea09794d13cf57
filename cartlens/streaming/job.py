"""Base class and helpers for streaming jobs: file source, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from threading import RLock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartlens.schema import DELIVERY_SCHEMA
from cartlens.scratch import temporary_tables
from cartlens.session import default_settings
from cartlens.storage import exists, qualify_path, read_file, read_table, write_file

_SETTINGS = {
    # State can outgrow the heap; RocksDB keeps it on disk and uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume user's rows into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted disk, the default checkpoint file manager spawns several shell commands per file commit.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A batch may write the data loss marker while the thread awaiting the job checks for it.
DATA_LOSS_MARKER_LOCK = RLock()


class ArrivalOrderError(RuntimeError):
    """Raised when a file arrives with rows behind the watermark, leaving them out of finalized results."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that read files landing atomically in ``inbox`` and update tables under ``output``.

    Progress and state are also checkpointed under ``output``, and every sink is idempotent on batch replay,
    so a restarted job resumes without losing or duplicating rows.
    """

    spark: SparkSession
    inbox: str
    output: str
    files_per_batch: int | None = None

    # Whether results wait for the watermark, in which case a no-data micro-batch can still produce output.
    waits_for_watermark: ClassVar[bool] = False

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``), or drain the inbox and stop if it is omitted."""
        self._refuse_after_loss()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = _SETTINGS | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.waits_for_watermark
            )
        }
        if qualify_path(self.spark, self.output).startswith("file:"):
            settings |= _MOUNTED_DISK_SETTINGS
        with default_settings(self.spark, settings):
            return [
                writer.option(
                    "checkpointLocation", f"{self.output}/_checkpoints/{name}"
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def run(self, interval: str | None = None) -> None:
        """Start the queries and await termination. If any fails or loses rows, stop them all and raise the error."""
        queries = self.start(interval)
        all_terminated = False
        try:
            while not all_terminated:
                all_terminated = all(
                    [query.awaitTermination(timeout=1) for query in queries]
                )
                for query in queries:
                    self._check_arrival_order(query)
        finally:
            for query in queries:
                query.stop()

    @property
    def _loss_note(self) -> str:
        """Path of the data loss marker, which blocks startup so that an automatic restart cannot hide lost rows."""
        return f"{self.output}/_rows_lost"

    def _check_arrival_order(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if any(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                self._note_loss(progress.batchId)
                break
        self._refuse_after_loss()

    def _note_loss(self, batch_id: int) -> None:
        message = (
            f"batch {batch_id} had rows behind the watermark, which are missing from the results; "
            f"rebuild them from the inbox into a new output, or remove {self._loss_note} to go on without them"
        )
        with DATA_LOSS_MARKER_LOCK:
            write_file(self.spark, self._loss_note, message.encode())

    def _refuse_after_loss(self) -> None:
        with DATA_LOSS_MARKER_LOCK:
            if exists(self.spark, self._loss_note):
                raise ArrivalOrderError(read_file(self.spark, self._loss_note).decode())

    def source_options(self) -> dict[str, str]:
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )

    def deliveries(self) -> DataFrame:
        """Read the raw log as a stream of Parquet files."""
        return (
            self.spark.readStream.schema(DELIVERY_SCHEMA)
            .options(**self.source_options())
            .parquet(self.inbox)
        )

    def append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to ``<output>/<table>`` through Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", f"{self.output}/{table}")

    def stored(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.output}/{table}", schema)


def foreach_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch's new or updated rows and its batch ID.

    A stream may run indefinitely, so temporary tables are cleaned up after each batch.
    """
    return df.writeStream.outputMode("update").foreachBatch(
        temporary_tables()(process_batch)
    )


def compute_replayed(df: DataFrame) -> None:
    """Evaluate an already stored batch on replay, because Spark only commits state for batches it computes."""
    df.write.format("noop").mode("overwrite").save()


def is_first_batch_of_group() -> Column:
    """Return an aggregate that is true if the group first appears in this batch. Requires ``with_batch_time``."""
    return F.min("batch_time") == F.max("batch_time")


def with_batch_time(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_time", F.current_timestamp())
