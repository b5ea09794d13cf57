"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlens import storage

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-"))
    return configured_dir or sc.getCheckpointDir()


def output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique default output path for a job. Data written there is not cleaned up."""
    return storage.qualify_path(
        spark, f"{shared_folder(spark)}/cartlens-output/{label}-{uuid4().hex}"
    )


@cache
def _run_folder(spark: SparkSession, shared: str) -> str:
    folder = storage.qualify_path(spark, f"{shared}/cartlens-run-{uuid4().hex}")
    storage.make_folder(spark, folder, temporary=True)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted when the application exits."""
    return f"{_run_folder(spark, shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the materialized tables and ``IterationCheckpoints`` this thread created in the block.

    To retain data, write it elsewhere or store it in an ``IterationCheckpoints`` created before the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage of iterative jobs and gives the
    planner accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    return IterationCheckpoints().store(rows)


class IterationCheckpoints:
    """Checkpoints for an iterative job. Only the ``latest`` checkpoints are retained, to bound storage use."""

    def __init__(self, latest: int = 1) -> None:
        self._latest = latest
        self._cleanup = _cleanup.get()
        self._removers: deque[Callable[[], bool]] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then evict the oldest checkpoint if over the limit, making it unreadable."""
        spark = rows.sparkSession
        path = scratch_path(spark)
        self._removers.append(storage.write_temp_table(rows, path))
        if self._cleanup:
            self._cleanup.callback(self._removers[-1])
        if len(self._removers) > self._latest:
            self._removers.popleft()()
        return spark.read.schema(rows.schema).parquet(path)
