"""Helpers for tables partitioned by event date."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens import storage


def replace_partitions(df: DataFrame, path: str, *subpartition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    The rebalance hint writes a small partition as one file while splitting a large one across many tasks.
    """
    writer = df.hint("rebalance", "event_date").write.partitionBy(
        "event_date", *subpartition_cols
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def stored_dates(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """List the table's partition dates, optionally only those containing the subdirectory ``holding``."""
    partition_paths = storage.glob(spark, f"{path}/event_date=*/{holding}")
    return [
        partition_path.rpartition("/event_date=")[2].split("/")[0]
        for partition_path in partition_paths
    ]


def read_dates(
    spark: SparkSession, path: str, schema: StructType, dates: Collection[str]
) -> DataFrame:
    """Read the partitions for ``dates``. Unlike a filter, this avoids listing the files of other partitions."""
    partition_paths = [
        f"{path}/event_date={date}"
        for date in stored_dates(spark, path)
        if date in dates
    ]
    if not partition_paths:
        return storage.empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def distinct_dates(df: DataFrame) -> list[str]:
    """Return the sorted distinct event dates as ``yyyy-MM-dd``. One row per day is small enough to collect."""
    dates = df.select("event_date").distinct()
    return sorted(
        date for (date,) in dates.select(dates.event_date.cast("string")).collect()
    )
