"""Read the CSV log and write seven CSV tables with Chinese names and headers for business users."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.charts import chart_feeds
from cartlens.plans.localized import build_tables, format_for_export
from cartlens.sinks.files import write_spreadsheets
from cartlens.sources.csv_log import read_csv_log


def run(
    raw_log: DataFrame, output: str, chart_output: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite ``<output>/<table>.csv`` for each table, and the chart data if ``chart_output`` is set."""
    tables = build_tables(raw_log)
    write_spreadsheets(
        {name: format_for_export(name, table) for name, table in tables.items()}, output
    )
    if chart_output:
        write_spreadsheets(chart_feeds(tables), chart_output)
    return tables


def add_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        default="data/user_behavior.csv",
        help="CSV file or folder, as a path or URI",
    )
    parser.add_argument(
        "--output", default="output/chinese_tables", help="folder for the seven tables"
    )
    parser.add_argument("--chart-output", help="folder for the data of the six charts")


def execute(spark: SparkSession, options: Namespace) -> None:
    run(read_csv_log(spark, options.input), options.output, options.chart_output)
