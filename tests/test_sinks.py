"""Tests that each sink preserves edge-case values."""

from __future__ import annotations
from cartlens.sinks import files
from cartlens.sinks.console import preview
from tests.support import frame, rows_of

TEXTS = [
    "图书,音像",
    '27" screens',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "",
    None,
    "long" * 300,
    "🎁",
]


def edge_case_report(spark):
    return frame(
        spark,
        [(str(i), text) for i, text in enumerate(TEXTS)],
        "place string, category string",
    )


def test_csv_round_trip(spark, tmp_path):
    files.write_csv({"report": edge_case_report(spark)}, str(tmp_path))
    assert rows_of(files.read_csv(spark, str(tmp_path / "report" / "csv"))) == rows_of(
        edge_case_report(spark)
    )


def test_preview_does_not_truncate_long_cells_or_a_month_of_rows(spark, capsys):
    preview({"report": edge_case_report(spark), "days": spark.range(31)})
    stdout = capsys.readouterr().out
    assert "long" * 300 in stdout and "|30 " in stdout
