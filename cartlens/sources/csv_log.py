"""CSV readers for the behaviour log: a header, then eight fields per line, mapped by position.

A double-quoted field may contain commas and quotes escaped as ``\\"``. Missing and empty fields are null,
extra fields are ignored, and a malformed number becomes null without affecting the rest of the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlens.operators.skew import skew_join
from cartlens.schema import LOG_FIELDS
from cartlens.scratch import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in LOG_FIELDS])
_DIALECT = {"mode": "PERMISSIVE", "encoding": "UTF-8", "maxColumns": str(1 << 20)}

# Spark's built-in numeric parsing would also accept formats such as 12d, 0x1p3 or full-width digits.
_DECIMAL = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER = r"\A[+-]?\d+\z"

_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory by local path or URI. Each file's header is its first line with visible text.

    Only empty and space-only lines count as blank. Spark's CSV reader also skips lines of tabs or other control
    characters, so a separate text scan recovers them. The optimizer prunes that scan when the rows are cleaned.
    """
    raw_df = spark.read.schema(_TEXT_SCHEMA).options(header=True, **_DIALECT).csv(path)
    line = F.col("value")
    skipped_lines = spark.read.text(path).where(
        (line < "!") & ~is_blank(line) & line.rlike(r"\A[\x00-\x20]+\z")
    )
    return _typed(
        raw_df.unionByName(
            skipped_lines.withColumnRenamed("value", LOG_FIELDS[0]),
            allowMissingColumns=True,
        )
    )


def stream_csv_log(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream CSV files as they arrive in ``input_dir``, adding the source ``file_name`` to each row."""
    stream_df = (
        spark.readStream.schema(_TEXT_SCHEMA)
        .options(header=True, **_DIALECT, **options)
        .csv(input_dir)
    )
    return _typed(stream_df.withColumn("file_name", _file_name()))


def _file_name() -> Column:
    # Spark returns a URI-encoded name. Escape literal plus signs so they are not decoded as spaces.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``file_name``, ``line_no`` and ``line_text`` rows, without the byte order mark.

    Large files are read as parallel input splits. Each split's line numbers are offset by the line counts
    of the preceding splits, which avoids sorting the file.
    """
    split_keys = ["file_name", "split"]
    lines = materialize(
        spark.read.text(path)
        .select(
            _file_name(),
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
            "value",
        )
        .toDF(*split_keys, "position", "line_text")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(
            F.count("position").alias("lines"), F.max("position").alias("last_position")
        )
        .select(*split_keys, (last_line_no - F.col("last_position")).alias("offset"))
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return skew_join(lines, offsets, split_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the eight typed log fields."""
    fields = F.from_csv("line_text", _TEXT_SCHEMA.simpleString(), _DIALECT)
    return _typed(
        lines.withColumn("fields", fields).select("*", "fields.*").drop("fields")
    )


def _typed(raw_df: DataFrame) -> DataFrame:
    price = F.col("price")
    quantity = F.col("quantity")
    return raw_df.withColumns(
        {
            "price": F.when(price.rlike(_DECIMAL), price.try_cast("double")),
            "quantity": F.when(quantity.rlike(_INTEGER), quantity.try_cast("int")),
        }
    )


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def is_log_header(line: Column) -> Column:
    """Check whether a line lists the log fields in order, ignoring ASCII case, quotes and a byte order mark."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in LOG_FIELDS)
    return line.rlike(rf"(?i)\A{BYTE_ORDER_MARK}?{header_pattern}\z")
