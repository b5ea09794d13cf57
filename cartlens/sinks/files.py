"""Parquet and CSV sinks. Reports are small, so each is written as a single ordered file per format."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlens import storage
from cartlens.scratch import scratch_path
from cartlens.session import run_concurrently
from cartlens.sources.csv_log import BYTE_ORDER_MARK

# Escape quotes by doubling them (RFC 4180), as spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_folder(output: str, name: str, file_format: str) -> str:
    return f"{output.rstrip('/')}/{name}/{file_format}"


def spreadsheet_path(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}.csv"


def publish_each(
    reports: Mapping[str, DataFrame], write_fn: Callable[[str, DataFrame], None]
) -> None:
    """Call ``write_fn`` concurrently with each name and report, coalesced to a single partition."""
    if reports:
        spark = next(iter(reports.values())).sparkSession
        run_concurrently(
            spark, lambda name: write_fn(name, reports[name].coalesce(1)), reports
        )


def write_parquet(reports: Mapping[str, DataFrame], output: str) -> None:
    """Overwrite ``<output>/<report>/parquet`` for each report."""

    def write(name: str, report: DataFrame) -> None:
        report.write.mode("overwrite").parquet(report_folder(output, name, "parquet"))

    publish_each(reports, write)


def write_csv(reports: Mapping[str, DataFrame], output: str) -> None:
    """Overwrite ``<output>/<report>/csv`` for each report."""

    def write(name: str, report: DataFrame) -> None:
        report.write.mode("overwrite").options(**_CSV_DIALECT).csv(
            report_folder(output, name, "csv")
        )

    publish_each(reports, write)


def write_spreadsheets(tables: Mapping[str, DataFrame], output: str) -> None:
    """Overwrite the standalone file ``<output>/<table>.csv`` for each table.

    Each file starts with a byte order mark (BOM), which spreadsheets need to detect UTF-8.
    """

    def write(name: str, table: DataFrame) -> None:
        spark = table.sparkSession
        first_column = table.columns[0]
        staging_dir = scratch_path(spark)
        with_bom = table.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        with_bom.write.options(**_CSV_DIALECT, compression="none").csv(staging_dir)
        (part_file,) = storage.glob(spark, f"{staging_dir}/part-*")
        storage.copy_file(spark, part_file, spreadsheet_path(output, name))

    publish_each(tables, write)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published CSV report with all columns as strings."""
    # With the default nullValue, Spark would also parse quoted empty strings as null.
    return spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue="\N{NULL}").csv(
        path
    )
