"""Deduplicate lines shared by many documents, such as menus and licence notices. Runs entirely in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.llm.corpus import broadcast_if_small, deduplicate_by_key
from cartlens.operators.skew import skew_join
from cartlens.scratch import materialize

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _positions_to_drop(
    docs: DataFrame, min_length: int, least_documents: int
) -> DataFrame:
    """Return the materialized ``positions`` of the lines to drop, for each ``doc_id`` that has any."""
    lines = docs.select(
        "doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    # Use two hashes because a single 64-bit hash would have collisions on a web-scale corpus.
    hash_cols = ["hash_1", "hash_2"]
    occurrences = materialize(
        lines.where(F.length(stripped) >= min_length)
        .select("doc_id", "position", key.alias("key"))
        .groupBy(
            "doc_id",
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in hash_cols),
        )
        .agg(F.collect_list("position").alias("positions"))
    )
    doc_counts = occurrences.groupBy(*hash_cols).agg(
        row_count().alias("documents"), F.max("doc_id").alias("keeper")
    )
    frequent_lines = materialize(
        doc_counts.where(F.col("documents") >= least_documents).drop("documents")
    )
    duplicates = skew_join(occurrences, frequent_lines, hash_cols).where(
        F.col("doc_id") != F.col("keeper")
    )
    return materialize(
        duplicates.groupBy("doc_id").agg(
            F.flatten(F.collect_list("positions")).alias("positions")
        )
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    least_documents: int = MIN_DOCUMENTS,
    counts: bool = True,
) -> DataFrame:
    """Remove frequent lines from ``text``, adding ``n_lines`` and ``n_dropped`` columns if ``counts`` is set.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points that appears in at least ``least_documents`` documents is
    kept only in the one with the largest ``doc_id``, which retains every occurrence.

    Null or empty text counts as one empty line and is unchanged; long text is not truncated. Rows with a null
    id are dropped, and duplicate ids keep the greatest text. Other columns pass through, except that the count
    columns overwrite existing columns of the same name. Empty input gives an empty result.

    Only hashes and positions are shuffled for counting, and lines found in most documents are salted to avoid skew.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    drop_positions = _positions_to_drop(docs, min_length, least_documents)
    (num_dropped,) = drop_positions.agg(F.sum(F.size("positions"))).first()

    joined = (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(broadcast_if_small(drop_positions, num_dropped or 0), "doc_id", "left")
        .withColumn("lines", _lines(F.col("doc.text")))
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    deduped_text = F.array_join(
        F.transform(keep_positions, lambda position: F.col("lines")[position]), "\n"
    )
    doc = F.col("doc").withField(
        "text", F.when(F.isnull("positions"), F.col("doc.text")).otherwise(deduped_text)
    )
    if counts:
        doc = doc.withField("n_lines", F.size("lines").cast("bigint"))
        doc = doc.withField(
            "n_dropped", F.coalesce(F.array_size("positions"), F.lit(0)).cast("bigint")
        )
    return joined.select(doc.alias("doc")).select("doc.*")
