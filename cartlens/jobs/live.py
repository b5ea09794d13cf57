"""Stream new files from an inbox directory into a table, resuming from the last checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from cartlens.streaming.carts import CartPurchaseJoin, OpenCarts
from cartlens.streaming.ingest import CsvIngest, Dedupe
from cartlens.streaming.reports import CategoryWindows, LiveDailyReport, LiveLeaderboard
from cartlens.streaming.sessions import LiveSessions

STREAMS = {
    "csv-ingest": CsvIngest,
    "dedupe": Dedupe,
    "daily-report": LiveDailyReport,
    "top-items": LiveLeaderboard,
    "category-windows": CategoryWindows,
    "sessions": LiveSessions,
    "cart-to-buy": CartPurchaseJoin,
    "open-carts": OpenCarts,
}


def add_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder of CSV files for csv-ingest, else of Parquet files",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoints"
    )
    parser.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; without it, drain and stop',
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files that one batch takes"
    )


def execute(spark: SparkSession, options: Namespace) -> None:
    STREAMS[options.name](
        spark, options.inbox, options.output, options.files_per_batch
    ).run(options.interval)
