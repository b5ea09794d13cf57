"""Test the jobs end to end through the CLI."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import cartlens
from cartlens.__main__ import main
from cartlens.sinks.files import read_csv
from cartlens.streaming.ingest import CsvIngest
from cartlens.warehouse.dated_reports import DailyReport
from cartlens.warehouse.user_summary import UserSummary
from tests import awkward
from tests.support import sorted_rows
from tests.worked_example import REPORTS, SPREADSHEETS


def test_statistics_no_save_prints_without_writing_files(
    spark, example_log, tmp_path, capsys
):
    options = ["--no-save", "--no-hive", "--top-n=1"]
    main(
        ["statistics", "--input", example_log, "--output", str(tmp_path), *options],
        spark,
    )
    top_items = capsys.readouterr().out.split("# top_items")[1]
    assert "i2" in top_items and "i1" not in top_items
    assert list(tmp_path.iterdir()) == []


def run_in_new_process(work_dir: Path, *args: str) -> str:
    submit_args = f"--master local[2] --conf spark.ui.enabled=false --conf spark.checkpoint.dir={work_dir}/shared"
    root = Path(cartlens.__file__).parents[1]
    env = os.environ | {
        "PYTHONPATH": str(root),
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
    }
    return subprocess.check_output(
        [sys.executable, *args], cwd=work_dir, env=env, text=True, timeout=300
    )


def test_statistics_reruns_in_new_process_with_persistent_catalog(
    example_log, tmp_path
):
    for _ in range(2):
        run_in_new_process(
            tmp_path,
            "-m",
            "cartlens",
            "statistics",
            "--input",
            example_log,
            "--output",
            "reports",
        )
    assert (tmp_path / "metastore_db").is_dir()
    assert len(list(tmp_path.glob("reports/*/*/part-*"))) == 2 * len(REPORTS)


# Script that runs the command and inspects its SparkSession before the session stops.
INSPECTED_RUN = """
from cartlens.__main__ import main
from cartlens.jobs import publishing, statistics

def execute(spark, options, job=statistics.execute):
    job(spark, options)
    kinds = [row.kind for row in publishing.queryable_reports(spark).collect() if row.row_count]
    level = spark._jvm.org.apache.logging.log4j.LogManager.getRootLogger().getLevel()
    print(spark.conf.get("spark.sql.catalogImplementation"), level, kinds.count("external"), kinds.count("temporary"))

statistics.execute = execute
main()
"""


def test_new_process_without_hive_publishes_tables_and_views_over_existing_output(
    spark, example_log, tmp_path
):
    command = [
        "statistics",
        "--input",
        example_log,
        "--output",
        str(tmp_path / "reports"),
    ]
    main([*command, "--no-hive"], spark)
    stdout = run_in_new_process(
        tmp_path, "-c", INSPECTED_RUN, *command, "--session-catalog"
    )
    assert stdout.splitlines()[-1] == "in-memory WARN 6 6"
    assert not (tmp_path / "metastore_db").exists()


def test_localized_tables_writes_csv_with_bom(spark, example_log, tmp_path):
    (tmp_path / "整体统计.csv").write_text("a longer table from an earlier run\n" * 20)
    charts = tmp_path / "charts"

    main(
        [
            "localized-tables",
            "--input",
            example_log,
            "--output",
            str(tmp_path),
            "--chart-output",
            str(charts),
        ],
        spark,
    )

    actual = {file.stem: file.read_text("utf-8") for file in tmp_path.glob("*.csv")}
    assert actual == {
        name: "\N{BYTE ORDER MARK}" + "\n".join(lines) + "\n"
        for name, lines in SPREADSHEETS.items()
    }
    assert len(list(charts.glob("*.csv"))) == 6
    assert (
        (charts / "top_items.csv")
        .read_text("utf-8")
        .endswith("5,i2（phone）,202.0,202\n")
    )


def test_check_csv_quarantines_invalid_lines(spark, example_log, tmp_path):
    main(["check-csv", "--input", example_log, "--output", str(tmp_path)], spark)
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_no", "reason"
    )
    assert sorted_rows(rejected_df) == [(11, "bad_time"), (12, "missing_user_id")]


def test_check_csv_reports_all_files_with_invalid_files_first(spark, tmp_path, capsys):
    files = {f"file-{i:03d}.csv": [awkward.HEADER] for i in range(120)}
    files["file-119.csv"].append("too,short")
    command = [
        "check-csv",
        "--input",
        str(awkward.write_csv_files(tmp_path / "export", files)),
    ]
    main(command, spark)
    assert re.findall(r"file-\d+\.csv", capsys.readouterr().out) == [
        "file-119.csv",
        *list(files)[:-1],
    ]
    main([*command, "--output", str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 120


def test_load_delivery_is_idempotent(spark, example_log, tmp_path):
    for _ in range(2):
        main(
            [
                "load-delivery",
                "--input",
                example_log,
                "--warehouse",
                str(tmp_path),
                "--delivery",
                "1",
            ],
            spark,
        )
    assert spark.read.parquet(str(tmp_path / "events")).count() == 10
    assert (
        sorted_rows(DailyReport(spark, str(tmp_path / "daily")).figures())
        == REPORTS["daily"]
    )
    assert (
        sum(
            row.events
            for row in UserSummary(spark, str(tmp_path / "users")).read().collect()
        )
        == 10
    )


def test_analyze_writes_full_result(spark, awkward_tables, tmp_path):
    main(
        [
            "analyze",
            "weekday_hour_grid",
            "--data",
            awkward_tables,
            "--output",
            str(tmp_path / "grid"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 168


def test_analyze_resumes_from_stored_tables(spark, awkward_tables, tmp_path):
    command = [
        "analyze",
        "user_summary_upsert",
        "--data",
        awkward_tables,
        "--store",
        str(tmp_path),
    ]
    main(command, spark)
    files = set(tmp_path.rglob("part-*"))
    main(command, spark)
    assert files and set(tmp_path.rglob("part-*")) == files
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["analyze", "daily_report", *command[2:]], spark)


def test_stream_processes_available_files_and_stops(spark, example_log, tmp_path):
    input_dir = str(Path(example_log).parent)
    main(
        ["stream", "csv-ingest", "--inbox", input_dir, "--output", str(tmp_path)], spark
    )
    assert spark.streams.active == []
    assert CsvIngest(spark, input_dir, str(tmp_path)).result().count() == 10
