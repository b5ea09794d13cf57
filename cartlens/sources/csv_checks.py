"""Data quality checks for incoming CSV files, run on raw lines: ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import is_valid_log_time
from cartlens.operators.skew import skew_join
from cartlens.schema import LOG_FIELDS, REQUIRED_FIELDS
from cartlens.scratch import materialize, output_folder
from cartlens.sources.csv_log import field_count, is_blank, is_log_header, parse_lines
from cartlens.sources.tables import load_lines


def _header_columns() -> list[Column]:
    """Return per-file aggregates for the header's line number and whether it matches the expected header."""
    text = F.col("line_text")
    header_no = F.min(F.when(~is_blank(text), F.col("line_no")))
    first_valid_header_no = F.min(F.when(is_log_header(text), F.col("line_no")))
    header_ok = F.coalesce(header_no == first_valid_header_no, F.lit(False))
    return [header_no.alias("header_no"), header_ok.alias("header_ok")]


def with_headers(lines: DataFrame) -> DataFrame:
    """Add each file's ``header_no`` and ``header_ok`` to its lines. The header is the first non-blank line."""
    return skew_join(
        lines,
        materialize(lines.groupBy("file_name").agg(*_header_columns())),
        ["file_name"],
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each file's header and count its data lines, blank lines and lines with too few or too many fields."""
    text = F.col("line_text")
    num_fields = F.col("fields")

    def count_data_lines(condition: Column) -> Column:
        # Exclude the header, which matches if and only if the first match is the first non-blank line.
        header_matches = F.min(F.when(condition, F.col("line_no"))) == F.min(
            F.when(num_fields.isNotNull(), F.col("line_no"))
        )
        return F.count_if(condition) - F.when(header_matches, 1).otherwise(0)

    return (
        lines.withColumn("fields", F.when(~is_blank(text), field_count(text)))
        .groupBy("file_name")
        .agg(
            *_header_columns(),
            count_data_lines(num_fields.isNotNull()).alias("data_lines"),
            F.count_if(num_fields.isNull()).alias("blank_lines"),
            count_data_lines(num_fields < len(LOG_FIELDS)).alias("short_lines"),
            count_data_lines(num_fields > len(LOG_FIELDS)).alias("long_lines"),
        )
        .drop("header_no")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed fields and add its first rejection ``reason``, or null if it is valid."""
    reason = F.when(~F.col("header_ok"), "bad_header").when(
        ~is_valid_log_time(F.col("event_time")), "bad_time"
    )
    for field in REQUIRED_FIELDS:
        reason = reason.when(F.col(field).isNull(), f"missing_{field}")
    data_lines = with_headers(lines).where(
        (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line_text"))
    )
    return parse_lines(data_lines).select(
        "file_name", "line_no", reason.alias("reason"), "line_text", *LOG_FIELDS
    )


def load_with_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``<output>/accepted`` and ``<output>/quarantine`` tables and return the quarantined rows.

    Lines are parsed once; raw text is retained only for rejected lines.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = materialize(
        validate_lines(lines).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    )
    accepted = validated.where(~is_rejected).select(*LOG_FIELDS, "file_name", "line_no")
    quarantined = validated.where(is_rejected).select(
        "file_name", "line_no", "reason", "line_text"
    )
    accepted.write.mode("overwrite").parquet(f"{output}/accepted")
    quarantined.write.mode("overwrite").parquet(f"{output}/quarantine")
    return lines.sparkSession.read.schema(quarantined.schema).parquet(
        f"{output}/quarantine"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming file's header and field counts before it is loaded."""
    return audit_files(load_lines(spark, data_dir))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and load incoming lines, returning rejected lines with their source location and reason."""
    return load_with_quarantine(
        load_lines(spark, data_dir), output or output_folder(spark, "csv-load")
    )
