"""Incrementally load one delivery into the event table, daily report, leaderboard and user summary."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.cleaning import clean
from cartlens.schema import LOG_SCHEMA
from cartlens.scratch import materialize
from cartlens.sources.csv_log import read_csv_log
from cartlens.warehouse.dated_reports import DailyReport, Leaderboard
from cartlens.warehouse.event_table import merge_delivery
from cartlens.warehouse.user_summary import UserSummary


def run(raw_log: DataFrame, warehouse: str, delivery: int) -> None:
    """Load a delivery. Each table tracks its applied deliveries, so rerunning completes an interrupted load."""
    spark = raw_log.sparkSession
    events = materialize(clean(raw_log))
    merge_delivery(events, f"{warehouse}/events", delivery)
    DailyReport(spark, f"{warehouse}/daily").apply(events, delivery)
    Leaderboard(spark, f"{warehouse}/leaderboard").apply(events, delivery)
    UserSummary(spark, f"{warehouse}/users").apply(events, delivery)


def add_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="file or folder of raw log rows, as a path or URI",
    )
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="number of the delivery, higher than the last",
    )


def execute(spark: SparkSession, options: Namespace) -> None:
    if options.format == "csv":
        raw_log = read_csv_log(spark, options.input)
    else:
        raw_log = spark.read.schema(LOG_SCHEMA).parquet(options.input)
    run(raw_log, options.warehouse, options.delivery)
