"""SparkSession lifecycle and utilities. Library functions accept a session and never stop it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


@contextmanager
def job_session(
    name: str, given: SparkSession | None = None, *, hive: bool = False
) -> Iterator[SparkSession]:
    """Yield the ``given`` or active session if there is one; otherwise create one and stop it on exit.

    Master, memory and shuffle partitions are left to ``spark-submit`` and the cluster's defaults.
    """
    existing_session = given or SparkSession.getActiveSession()
    if existing_session:
        yield existing_session
        return
    builder = (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    try:
        yield spark
    finally:
        spark.stop()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_share(df: DataFrame) -> float:
    """Return the fraction (0 to 1) of the planner's size estimate for ``df`` that fits the broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return 1.0 if size_bytes <= threshold else max(threshold, 0) / max(size_bytes, 1)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    return broadcast_share(df) == 1


def run_concurrently(
    spark: SparkSession, job_fn: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``job_fn`` for all ``keys`` concurrently, since each job alone would underutilize the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job_fn), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
