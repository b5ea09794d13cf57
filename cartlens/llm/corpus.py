"""Helpers for corpus tables (Parquet files or directories at ``<data_dir>/<name>.parquet``) and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.scratch import materialize
from cartlens.sources.tables import load_table

# Maximum number of IDs to broadcast. A hash table of this size takes tens of megabytes.
BROADCAST_IDS = 1_000_000


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents: ``doc_id``, ``text`` and, where known, ``lang``."""
    return load_table(spark, data_dir, "documents")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawled pages: ``page_id``, ``url`` and ``html``."""
    return load_table(spark, data_dir, "pages")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load embeddings: ``vec_id`` and ``embedding``."""
    return load_table(spark, data_dir, "embeddings")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items to exclude from the training data: ``item_id`` and ``text``."""
    return load_table(spark, data_dir, "benchmark")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return load_table(spark, data_dir, "conversations")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def deduplicate_by_key(rows: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_cols`` values for each key.

    Only the keys are shuffled to find duplicates; full rows are shuffled only for duplicate keys.
    """
    rows = rows.where(F.col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = materialize(duplicate_keys)
    keyed_df = rows.select(key, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(*(F.col("row")[name] for name in order_cols)))
    deduplicated_df = (
        keyed_df.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        keyed_df.join(duplicate_keys, key, "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def is_broadcastable(length: int) -> bool:
    """Return whether a table of ``length`` numeric values is small enough to broadcast."""
    return length <= BROADCAST_IDS


def broadcast_if_small(table: DataFrame, length: int) -> DataFrame:
    """Add a broadcast hint to ``table`` if it is small enough, to avoid shuffling the text side of a join."""
    return F.broadcast(table) if is_broadcastable(length) else table
