"""Loaders for the source tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.functions.measures import is_behavior
from cartlens.operators.cleaning import clean
from cartlens.schema import DELIVERY_SCHEMA, EVENT_FIELDS, LISTING_SCHEMA


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw behaviour log."""
    return load_table(spark, data_dir, "user_behavior", DELIVERY_SCHEMA)


def load_events(spark: SparkSession, data_dir: str, *behaviors: str) -> DataFrame:
    """Load the cleaned behaviour log, including ``received_at``.

    Pass ``behaviors`` to filter before cleaning, which skips costly timestamp validation for all other rows.
    """
    log = load_log(spark, data_dir)
    return clean(log.where(is_behavior(*behaviors)) if behaviors else log)


def load_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw incremental rows that arrived after the log's cutoff."""
    return load_table(spark, data_dir, "behavior_delta", DELIVERY_SCHEMA)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of delivered CSV files, one row per text line."""
    return load_table(
        spark,
        data_dir,
        "behavior_lines",
        "file_name string, line_no bigint, line_text string",
    )


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "item_listings", LISTING_SCHEMA)


def load_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "provinces", "province string, area string")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned event table shared by all reports: log fields, time parts and paid amount."""
    return load_events(spark, data_dir).select(*EVENT_FIELDS)
