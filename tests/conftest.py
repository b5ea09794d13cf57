"""Shared pytest fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from cartlens.operators import skew
from tests import awkward, worked_example
from tests.support import data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Results must not depend on the time zone, so use one far from UTC with a DST change in the log's range.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={tmp_dir} -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: salted keys, no auto-broadcast, no partition coalescing."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 5)
    monkeypatch.setattr(skew, "NUMBERS_PER_CHUNK", 7)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def shop_tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def non_finite_tables(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("non-finite"), more_log=awkward.non_finite_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def example_log(tmp_path_factory) -> str:
    log_path = tmp_path_factory.mktemp("example") / "log.csv"
    log_path.write_text(worked_example.LOG, encoding="utf-8")
    return str(log_path)
