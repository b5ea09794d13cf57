"""Helpers to build small inputs and to compare Spark's results with DuckDB's."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens import storage
from cartlens.operators.cleaning import clean
from cartlens.schema import DELIVERY_SCHEMA
from cartlens.sql_specs import sql_spec

START = datetime(2025, 3, 3)
HOUR = 3600
DAY = 24 * HOUR


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_recording() -> Iterator[None]:
    """Simulate a crash after the block writes its data but before it marks the write as complete."""
    with patch.object(
        storage, "write_file", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def plan_of(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def _executions(spark: SparkSession) -> Iterator[list]:
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    captured = []
    baseline_id = get_latest_execution_id()
    yield captured
    executions = (
        store.execution(exec_id)
        for exec_id in range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    captured += [execution.get() for execution in executions if execution.isDefined()]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of each action, including materialized steps."""
    plans = []
    with _executions(spark) as executions:
        yield plans
    plans += [execution.physicalPlanDescription() for execution in executions]


@contextmanager
def shuffled_rows(spark: SparkSession, in_plans_with: str = "") -> Iterator[list[int]]:
    """Yield a list populated on exit with the row count of each shuffle in the block's actions."""
    counts = []
    store = spark._jsparkSession.sharedState().statusStore()
    with _executions(spark) as executions:
        yield counts
    for execution in executions:
        if in_plans_with in execution.physicalPlanDescription():
            shuffle_metric_ids = set(
                re.findall(
                    r"shuffle records written,(\d+)", execution.metrics().mkString(";")
                )
            )
            values = re.findall(
                r"(\d+) -> ([\d,]+)",
                store.executionMetrics(execution.executionId()).mkString(";"),
            )
            counts += [
                int(value.replace(",", ""))
                for metric_id, value in values
                if metric_id in shuffle_metric_ids
            ]


def at(second: float) -> datetime:
    """Return the timestamp ``second`` seconds after the start of the test logs (Monday 00:00)."""
    return START + timedelta(seconds=second)


def files_of(table_dir: Path, day: int | None = None) -> set[Path]:
    """Return the data files of a table or one date partition. File names change on every write."""
    return set(
        (
            table_dir
            if day is None
            else table_dir / f"event_date={at(day * DAY).date()}"
        ).rglob("part-*")
    )


def action(
    second: int,
    user: str | None = "u1",
    item: str | None = "i1",
    behavior: str | None = "pv",
    *,
    category: str | None = "toys",
    province: str | None = "north",
    price: float | None = 10.0,
    quantity: int | None = 1,
    delay: float = 0,
) -> tuple:
    """Build a raw log row matching ``DELIVERY_SCHEMA``."""
    received_at = at(second + delay).replace(tzinfo=timezone.utc)
    return (
        str(at(second)),
        user,
        item,
        category,
        behavior,
        province,
        price,
        quantity,
        received_at,
    )


def _arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow(rows, schema), schema)


def events_of(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return clean(frame(spark, rows, DELIVERY_SCHEMA))


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType | str) -> None:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow(rows, schema), path)


def _plain_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to Python tuples with naive UTC timestamps."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def rows_of(df: DataFrame) -> list[tuple]:
    return _plain_rows(df.toArrow())


def _sort_key(row: tuple) -> list:
    def get_value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [get_value_key(value) for value in row]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(rows_of(df), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def select_from_events(sql: str, input_dir: str) -> list[tuple]:
    """Run a DuckDB query against ``clean_log`` and return its rows."""
    return _plain_rows(
        run_sql(f"WITH clean_log AS ({sql_spec('clean_log')}) {sql}", input_dir)
    )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def assert_matches_sql(
    df: DataFrame, sql: str, input_dir: str, *, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``input_dir``."""
    actual = df.toArrow()
    expected = run_sql(sql, input_dir)
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    actual_rows = _plain_rows(actual)
    expected_rows = _plain_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
