"""File system operations that DataFrame readers and writers lack, for both local paths and URIs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, preserving any existing scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str, *, temporary: bool = False) -> None:
    """Create a directory. If ``temporary``, it must not already exist and is deleted on application exit."""
    fs, hadoop_path = _resolve_path(spark, path)
    if temporary and fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def size_of(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target``, overwriting any existing content."""
    source_fs, source_path = _resolve_path(spark, source)
    target_fs, target_path = _resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path, True), 1 << 16, True
    )


def write_temp_table(rows: DataFrame, path: str) -> Callable[[], bool]:
    """Write a Parquet table to ``path``, which must not exist, and return a callback that deletes it."""
    rows.write.mode("errorifexists").parquet(path)
    fs, hadoop_path = _resolve_path(rows.sparkSession, path)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, table: str) -> Iterator[None]:
    """Write ``rows`` to the table's ``staging_folder`` and delete the staged data if the block succeeds.

    On failure the staged data is retained so that the next run can recover from it.
    """
    rows.write.mode("overwrite").parquet(staging_folder(table))
    yield
    fs, hadoop_path = _resolve_path(rows.sparkSession, staging_folder(table))
    fs.delete(hadoop_path, True)


def staging_folder(table: str) -> str:
    return f"{table}/_staged/rows"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with columns in ``schema`` order, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
