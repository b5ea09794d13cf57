"""Running this package's array code in Spark's Python workers, on batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartlens import storage
from cartlens.llm.ragged import lengths_to_offsets, run_bounds
from cartlens.scratch import scratch_path

Value = TypeVar("Value")

# Bytes of text, or elements of lists, handled at a time. Working arrays take some tens of times as much.
SLICE_SIZE = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The GNU C library keeps freed memory until this function is called. Others do not have it.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Let the workers import ``cartlens``, whether or not it is installed on their machines.

    Unless the session has chosen otherwise, they also get smaller batches, as a result can be several times as
    large as its input and is held outside the heap on both sides.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_SIZE)
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # Imported from an archive, which spark-submit has already handed out.
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark)}.zip"
    storage.write_file(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def broadcast_value(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Send a model of bounded size to every executor once."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Runs of whole rows, each about ``SLICE_SIZE`` large; a longer row is never cut."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    return (
        slice(*pair)
        for pair in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // SLICE_SIZE).tolist()
        )
    )


def _release_memory() -> None:
    """Spark keeps idle workers for later tasks, so what their allocators hold on to adds up in an executor."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def map_column(
    column: Column | str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """``function`` applied to slices of one column. No other column leaves the JVM."""
    prepare_workers(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(values[rows]) for rows in iter_slices(values)]
        )
        _release_memory()
        return result

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)(column)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
