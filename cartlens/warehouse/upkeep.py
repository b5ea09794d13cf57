"""Maintenance of a date-partitioned event table: small-file compaction and erasure of dormant users.

Both use Spark's partition overwrite, which is not atomic: a failure can leave a partition's old files deleted
before the new ones are in place. New rows are therefore staged in ``<table>/_staged`` and their dates journaled in
``<table>/_rewriting``, and every job first completes any pending rewrite. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens import storage
from cartlens.functions.measures import gmv_or_zero, row_count, zero_if_missing
from cartlens.functions.times import utc_date
from cartlens.operators.skew import skew_join
from cartlens.schema import EVENT_FIELDS, EVENT_SCHEMA, LOG_FIELDS
from cartlens.scratch import materialize, output_folder
from cartlens.session import shuffle_partitions
from cartlens.sources.tables import load_events
from cartlens.warehouse.ledger import Ledger
from cartlens.warehouse.partitions import distinct_dates, read_dates, replace_partitions

TARGET_BYTES = 128 << 20
DORMANT_AFTER_DAYS = 30

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, event_date date"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per date partition, using only the file listing."""
    if storage.glob(spark, f"{path}/event_date=*"):
        files = spark.read.format("binaryFile").schema(_FILE_SCHEMA).load(path)
    else:
        files = storage.empty_table(spark, StructType.fromDDL(_FILE_SCHEMA))
    return files.groupBy("event_date").agg(
        row_count().alias("files"), F.sum("length").alias("bytes")
    )


def _finish_rewrite(spark: SparkSession, path: str) -> None:
    """Overwrite the partitions listed in the journal with the staged rows, using the recorded file counts."""
    journal_path = f"{path}/_rewriting"
    try:
        file_counts = (
            json.loads(storage.read_file(spark, journal_path))
            if storage.exists(spark, journal_path)
            else {}
        )
    except json.JSONDecodeError:
        # A partially written journal means the rewrite either had not started or had already finished.
        file_counts = {}
    if not file_counts:
        return
    staged = storage.read_table(spark, storage.staging_folder(path), EVENT_SCHEMA)
    file_count_by_date = F.map_from_arrays(
        F.lit(list(file_counts)), F.lit(list(file_counts.values()))
    )
    file_index = F.pmod(
        F.xxhash64(*LOG_FIELDS), file_count_by_date[F.col("event_date").cast("string")]
    )
    # Assign a date's files to consecutive tasks, so that no task combines two of them into one file.
    num_tasks = max(shuffle_partitions(spark), *file_counts.values())
    task_id = F.pmod(F.hash("event_date") + file_index, F.lit(num_tasks)).cast("int")
    writer = (
        staged.repartitionById(num_tasks, task_id)
        .sortWithinPartitions("event_date", "event_ts")
        .write
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="event_date"
    )
    for date in file_counts.keys() - distinct_dates(staged):
        staged.limit(0).drop("event_date").write.parquet(
            f"{path}/event_date={date}", mode="overwrite"
        )
    storage.write_file(spark, journal_path, b"{}")


def _rewrite(
    rows: DataFrame, path: str, sizes: dict[str, int], target_bytes: int
) -> None:
    """Overwrite the partitions in ``sizes`` (bytes by date) with ``rows``, in files of about ``target_bytes``."""
    spark = rows.sparkSession
    file_counts = {date: math.ceil(size / target_bytes) for date, size in sizes.items()}
    with storage.staged(rows.select(*EVENT_FIELDS), path):
        storage.write_file(
            spark, f"{path}/_rewriting", json.dumps(file_counts).encode()
        )
        _finish_rewrite(spark, path)


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Compact each date partition that has more than ``1 + bytes / (target_bytes / 2)`` files.

    Other partitions are left untouched. Compaction shrinks the data, so a partition may need a second pass.
    """
    _finish_rewrite(spark, path)
    is_fragmented = F.col("files") > 1 + F.col("bytes") / (target_bytes / 2)
    while sizes := {
        str(row.event_date): row.bytes
        for row in data_files(spark, path).where(is_fragmented).collect()
    }:
        _rewrite(
            read_dates(spark, path, EVENT_SCHEMA, sizes), path, sizes, target_bytes
        )


def erase_dormant_users(
    spark: SparkSession, path: str, days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Delete all rows of users with no events in the table's last ``days`` days, and return per-date statistics.

    Unaffected partitions are left untouched. A partition whose rows are all deleted keeps one empty file.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    if orphaned_paths := storage.glob(spark, f"{path}/{{.spark-staging-*,_temporary}}"):
        raise RuntimeError(
            f"a killed write left copies of rows that erasure cannot reach; remove {orphaned_paths}"
        )
    _finish_rewrite(spark, path)
    user_days = materialize(
        storage.read_table(spark, path, EVENT_SCHEMA)
        .groupBy("event_date", "user_id")
        .count()
    )
    last_seen = user_days.groupBy("user_id").agg(F.max("event_date").alias("last_seen"))
    inactive_days = F.datediff(user_days.agg(F.max("event_date")).scalar(), "last_seen")
    dormant_users = materialize(last_seen.where(inactive_days >= days))
    erasure_stats = materialize(
        skew_join(user_days, dormant_users, ["user_id"], "left")
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("rows_before"),
            F.sum(
                F.when(F.col("last_seen").isNotNull(), F.col("count")).otherwise(0)
            ).alias("erased_rows"),
            F.count("last_seen").alias("erased_users"),
        )
    )
    affected_partitions = data_files(spark, path).join(
        erasure_stats.where(F.col("erased_rows") > 0), "event_date"
    )
    if sizes := {
        str(row.event_date): row.bytes for row in affected_partitions.collect()
    }:
        retained = skew_join(
            read_dates(spark, path, EVENT_SCHEMA, sizes),
            dormant_users,
            ["user_id"],
            "left_anti",
        )
        _rewrite(retained, path, sizes, TARGET_BYTES)
    return erasure_stats


def store_by_arrival(events: DataFrame, path: str) -> None:
    """Write ``events`` partitioned by date, with separate files per UTC arrival date to simulate daily loads."""
    arrival_day = F.unix_date(utc_date(F.col("received_at")))
    days = sorted(
        day for (day,) in events.select(arrival_day).distinct().collect()
    ) or [0]
    tasks_per_day = max(shuffle_partitions(events.sparkSession) // len(days), 1)
    task_id = (F.array_position(F.lit(days), arrival_day) - 1) * tasks_per_day + F.pmod(
        F.xxhash64(*LOG_FIELDS), F.lit(tasks_per_day)
    )
    writer = (
        events.repartitionById(len(days) * tasks_per_day, task_id.cast("int"))
        .select(*EVENT_FIELDS)
        .write
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="event_date"
    )


def event_table_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the events as simulated daily loads, compact the small files, and return per-date statistics."""
    path = output or output_folder(spark, "events")
    events = load_events(spark, data_dir)
    Ledger(spark, path).once("loaded", lambda: store_by_arrival(events, path))
    _finish_rewrite(spark, path)
    before = materialize(
        data_files(spark, path).select(
            "event_date", F.col("files").alias("files_before")
        )
    )
    compact(spark, path)

    deliveries = events.groupBy("event_date").agg(
        F.countDistinct(utc_date(F.col("received_at"))).alias("deliveries")
    )
    after = data_files(spark, path).toDF("event_date", "files_after", "bytes_after")
    daily_metrics = (
        storage.read_table(spark, path, EVENT_SCHEMA)
        .groupBy("event_date")
        .agg(
            row_count().alias("events"),
            F.countDistinct("user_id").alias("uv"),
            gmv_or_zero().alias("gmv"),
        )
    )
    return (
        deliveries.join(before, "event_date")
        .join(after, "event_date")
        .join(daily_metrics, "event_date")
    )


def dormant_user_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the events, erase dormant users, and return per-date statistics on erased and retained rows."""
    path = output or output_folder(spark, "events")
    events = load_events(spark, data_dir)
    Ledger(spark, path).once(
        "loaded", lambda: replace_partitions(events.select(*EVENT_FIELDS), path)
    )
    erasure_stats = erase_dormant_users(spark, path)
    retained_stats = (
        storage.read_table(spark, path, EVENT_SCHEMA)
        .groupBy("event_date")
        .agg(row_count().alias("rows_after"), gmv_or_zero().alias("gmv_after"))
    )
    return erasure_stats.join(retained_stats, "event_date", "left").withColumns(
        zero_if_missing("rows_after", "gmv_after")
    )
