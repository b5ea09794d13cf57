"""Run the batch job: read and clean the CSV log, then build, print and publish the six reports."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.cleaning import clean
from cartlens.plans.reports import DEFAULT_TOP_N, build_standard_reports
from cartlens.sinks import files
from cartlens.sinks.catalog import DEFAULT_DATABASE, register_views, write_catalog
from cartlens.sinks.console import preview
from cartlens.sinks.database import Database
from cartlens.sources.csv_log import read_csv_log

PASSWORD_ENV_VAR = "CARTLENS_DATABASE_PASSWORD"


def run(
    raw_log: DataFrame,
    output: str,
    *,
    top_n: int = DEFAULT_TOP_N,
    save: bool = True,
    catalog: str | None = DEFAULT_DATABASE,
    database: Database = Database(),
    preview_rows: int | None = None,
) -> dict[str, DataFrame]:
    """Build the reports in one scan of ``raw_log``, write them to the configured sinks and return them.

    Every sink overwrites existing output, so the job is safe to rerun after an interruption. Catalog tables
    are backed by the Parquet directories, so setting ``catalog`` writes those even if ``save`` is false.
    Each report is also registered as the session-scoped temporary view ``tmp_<report>``.
    """
    reports = build_standard_reports(clean(raw_log), top_n)
    preview(reports, preview_rows)
    register_views(reports)
    if catalog:
        write_catalog(raw_log.sparkSession, reports, output, catalog)
    elif save:
        files.write_parquet(reports, output)
    if save:
        files.write_csv(reports, output)
    database.write(reports)
    return reports


def add_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--input",
        default="data/user_behavior.csv",
        help="CSV file or folder, as a path or URI",
    )
    add(
        "--output",
        default="output/statistics",
        help="folder for the reports, as a path or URI",
    )
    add(
        "--top-n",
        type=int,
        default=DEFAULT_TOP_N,
        help="length of the top items report",
    )
    add("--preview-rows", type=int, help="rows to print per report; all by default")
    add("--no-save", action="store_true", help="do not publish Parquet and CSV folders")
    add(
        "--no-hive",
        action="store_true",
        help="neither use Hive nor publish catalog tables",
    )
    add(
        "--session-catalog",
        action="store_true",
        help="publish catalog tables without Hive, for this session only",
    )
    add(
        "--catalog-database",
        default=DEFAULT_DATABASE,
        help="catalog database for the tables",
    )
    add(
        "--database-url",
        "--sqlserver-url",
        default="",
        help="JDBC URL; without one nothing is exported",
    )
    add("--database-user", "--sqlserver-user", default="")
    add(
        "--database-password",
        "--sqlserver-password",
        help=f"safer in the variable {PASSWORD_ENV_VAR}",
    )
    add(
        "--database-driver",
        default="",
        help="JDBC driver class, if the URL is not enough to find it",
    )


def needs_hive(options: Namespace) -> bool:
    return not (options.no_hive or options.session_catalog)


def execute(spark: SparkSession, options: Namespace) -> None:
    password = options.database_password or os.environ.get(PASSWORD_ENV_VAR, "")
    run(
        read_csv_log(spark, options.input),
        options.output,
        top_n=options.top_n,
        save=not options.no_save,
        catalog=(
            options.catalog_database
            if options.session_catalog or not options.no_hive
            else None
        ),
        database=Database(
            options.database_url,
            options.database_user,
            password,
            options.database_driver,
        ),
        preview_rows=options.preview_rows,
    )
