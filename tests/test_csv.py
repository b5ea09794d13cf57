"""Test reading and validating CSV files on disk."""

from __future__ import annotations

import pytest

from cartlens.sources.csv_checks import audit_files, load_with_quarantine
from cartlens.sources.csv_log import read_csv_log, read_lines
from cartlens.sql_specs import sql_spec
from tests import awkward
from tests.support import assert_matches_sql, settings


@pytest.fixture
def csv_folder(tmp_path):
    return awkward.write_csv_files(tmp_path / "export", awkward.csv_files())


def test_malformed_lines_do_not_affect_other_rows(spark, csv_folder, awkward_tables):
    expected_sql = f"SELECT {awkward.HEADER} FROM ({sql_spec('csv_rows')})"
    assert_matches_sql(
        read_csv_log(spark, csv_folder.as_uri()), expected_sql, awkward_tables
    )


def test_line_numbers_are_consecutive_across_file_splits(
    spark, csv_folder, awkward_tables
):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_lines(spark, str(csv_folder))
    expected_sql = "SELECT file_name, line_no, ltrim(line_text, '\N{BYTE ORDER MARK}') AS line_text FROM behavior_lines"
    assert_matches_sql(lines, expected_sql, awkward_tables)


def test_each_data_line_is_accepted_or_rejected_exactly_once_after_rerun(
    spark, csv_folder, tmp_path
):
    lines = read_lines(spark, str(csv_folder))
    load_with_quarantine(lines, str(tmp_path))
    rejected_df = load_with_quarantine(lines, str(tmp_path)).select(
        "file_name", "line_no"
    )

    all_df = (
        spark.read.parquet(str(tmp_path / "accepted"))
        .select("file_name", "line_no")
        .union(rejected_df)
    )
    assert (
        all_df.count()
        == all_df.distinct().count()
        == sum(row.data_lines for row in audit_files(lines).collect())
    )
