"""Validate a directory of CSV files, load valid rows into a table and quarantine rejected rows."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartlens.scratch import materialize
from cartlens.sinks.console import PREVIEW_ROWS, preview
from cartlens.sources.csv_checks import audit_files, load_with_quarantine
from cartlens.sources.csv_log import read_lines


def add_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="CSV file or folder, as a path or URI"
    )
    parser.add_argument(
        "--output",
        help="folder for the audit and the two tables; without it the whole audit prints",
    )


def execute(spark: SparkSession, options: Namespace) -> None:
    lines = read_lines(spark, options.input)
    audit = materialize(audit_files(lines))
    audit_by_severity = audit.orderBy(
        "header_ok", (F.col("short_lines") + F.col("long_lines")).desc(), "file_name"
    )
    if not options.output:
        preview({"files": audit_by_severity})
        return
    audit.write.mode("overwrite").parquet(f"{options.output}/audit")
    rejected_counts = (
        load_with_quarantine(lines, options.output)
        .groupBy("reason")
        .count()
        .orderBy("reason")
    )
    preview({"files": audit_by_severity, "rejected": rejected_counts}, PREVIEW_ROWS)
