"""Console sink for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

PREVIEW_ROWS = 100
# Maximum row count accepted by DataFrame.show().
_ALL_ROWS = 2**31 - 1


def preview(reports: Mapping[str, DataFrame], max_rows: int | None = None) -> None:
    """Print each report under its name without truncating values, optionally limited to ``max_rows`` rows."""
    for name, report in reports.items():
        print(f"\n# {name}")
        report.show(_ALL_ROWS if max_rows is None else max_rows, truncate=False)
