"""Corpus-wide inverted index of shingles, pruned by prefix filtering for a set similarity join.

A document that requires an overlap of T shingles must share with each match a posting list other than its T - 1
longest. These shorter lists form its prefix. All documents use the same list ordering, so a matching pair also
shares a list that is in both prefixes. Most prefixes contain only singleton lists, and those documents are pruned here.

Postings are packed into arrays for the two shuffles, one row per batch and bucket. A posting list is identified by
its bucket and a 32-bit fingerprint. Colliding shingles share a list, which can only add candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_bounds
from cartlens.llm.shingles import mix64, shingle_sets
from cartlens.llm.workers import map_column, broadcast_value, iter_slices
from cartlens.session import shuffle_partitions

POSTINGS_PER_BUCKET = 2_000_000
# Approximate document frequency at which a shingle counts as common, and the sample fraction used to estimate it.
COMMON_DOCUMENTS = 500
SAMPLED_SHARE = 0.02
# Fingerprints below this value are reserved for the most common shingles. Any other shingle accounts for less than
# a millionth of all postings and is counted like a rare one.
_MAX_COMMON_SHINGLES = 1 << 20
# Posting list lengths are capped at this value. Lists of common shingles are always assigned the cap.
_MAX_LENGTH = (1 << 16) - 1

_POSTING_DTYPES = {"doc_id": np.int64, "fingerprint": np.uint32}
_SHARED_POSTING_DTYPES = _POSTING_DTYPES | {"origin": np.int32, "length": np.uint16}


def _schema(fields: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack(
    buckets: np.ndarray, fields: dict[str, type], *columns: np.ndarray
) -> pa.RecordBatch:
    # Downcast the sort key, since NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(buckets[order])
    packed = {
        name: Ragged(column.astype(dtype, copy=False)[order], bounds)
        .to_binary()
        .cast(pa.binary())
        for (name, dtype), column in zip(fields.items(), columns)
    }
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _unpack(rows: pa.Table, fields: dict[str, type]) -> list[np.ndarray]:
    return [
        Ragged.of_bytes(rows[name].combine_chunks()).values.view(dtype)
        for name, dtype in fields.items()
    ]


def _find_common_shingles(docs: DataFrame, width: int) -> pd.Index:
    """Return common shingles by ascending frequency. They affect partitioning and list order, never results."""

    def list_shingles(texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, width).to_lists()

    sample = docs.sample(SAMPLED_SHARE, seed=0)
    shingles = sample.select(
        F.explode(map_column("text", list_shingles, "array<bigint>")).alias("shingle")
    )
    common = (
        shingles.groupBy("shingle")
        .count()
        .where(F.col("count") >= COMMON_DOCUMENTS * SAMPLED_SHARE)
    )
    most_common = (
        common.orderBy(F.desc("count"), "shingle").limit(_MAX_COMMON_SHINGLES).toArrow()
    )
    return pd.Index(most_common["shingle"].to_numpy()[::-1].copy())


def build_prefix_postings(
    docs: DataFrame,
    set_sizes: DataFrame,
    width: int,
    min_overlap: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per posting ``list`` in the prefix of each ``doc_id``, excluding known singleton lists.

    ``set_sizes`` is a materialized table with ``n_shingles`` for all ``docs``, which is copied to each output row.
    ``pull`` is the total length of a document's returned lists, and peaks at the centre of a near-duplicate cluster.
    """
    spark = docs.sparkSession
    n_postings = set_sizes.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(spark), math.ceil(n_postings / POSTINGS_PER_BUCKET)
    )
    common_shingles = broadcast_value(spark, _find_common_shingles(docs, width))

    def bucket_by_doc(doc_ids: np.ndarray) -> np.ndarray:
        return mix64(doc_ids).astype(np.uint32) % np.uint32(n_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket postings by shingle. Those of common shingles are bucketed by document to avoid skew."""
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingles = shingle_sets(chunk["text"], width)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), shingles.lengths)
            fingerprints = np.maximum(
                shingles.values.astype(np.uint32), _MAX_COMMON_SHINGLES
            )
            buckets = (shingles.values >> 32).astype(np.uint32) % np.uint32(n_buckets)
            ranks = common_shingles.value.get_indexer(shingles.values)
            common_idx = np.flatnonzero(ranks >= 0)
            fingerprints[common_idx], buckets[common_idx] = ranks[
                common_idx
            ], bucket_by_doc(doc_ids[common_idx])
            yield _pack(buckets, _POSTING_DTYPES, doc_ids, fingerprints)

    def add_list_lengths(rows: pa.Table) -> pa.Table:
        """Add the list length to each posting, drop singleton lists and rebucket by document."""
        doc_ids, fingerprints = _unpack(rows, _POSTING_DTYPES)
        list_codes, _ = pd.factorize(fingerprints)
        is_common = fingerprints < _MAX_COMMON_SHINGLES
        lengths = np.where(
            is_common,
            _MAX_LENGTH,
            np.minimum(np.bincount(list_codes), _MAX_LENGTH)[list_codes],
        )
        shared_idx = np.flatnonzero(lengths > 1)
        source_buckets = np.where(is_common[shared_idx], 0, rows["bucket"][0].as_py())
        columns = (
            doc_ids[shared_idx],
            fingerprints[shared_idx],
            source_buckets,
            lengths[shared_idx],
        )
        return pa.table(
            _pack(bucket_by_doc(doc_ids[shared_idx]), _SHARED_POSTING_DTYPES, *columns)
        )

    def emit_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each set size once, as the fingerprint of a sentinel posting whose list length of 0 sorts first."""
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            zeros = np.zeros(len(batch))
            yield _pack(
                bucket_by_doc(ids),
                _SHARED_POSTING_DTYPES,
                ids,
                batch["n_shingles"].to_numpy(),
                zeros,
                zeros,
            )

    def select_prefixes(rows: pa.Table) -> pa.Table:
        doc_ids, fingerprints, source_buckets, lengths = _unpack(
            rows, _SHARED_POSTING_DTYPES
        )
        doc_codes, unique_doc_ids = pd.factorize(doc_ids)
        n_shingles = np.zeros(len(unique_doc_ids), np.int64)
        n_shingles[doc_codes[lengths == 0]] = fingerprints[lengths == 0]
        prefix_lengths = np.bincount(doc_codes) - np.maximum(min_overlap(n_shingles), 1)

        list_ids = source_buckets.astype(np.int64) << 32 | fingerprints
        order = np.flatnonzero(prefix_lengths[doc_codes] > 0)
        order = order[np.lexsort((list_ids[order], lengths[order], doc_codes[order]))]
        counts = prefix_lengths[prefix_lengths > 0]
        indices = order[concat_ranges(run_bounds(doc_codes[order])[:-1] + 1, counts)]
        totals = np.repeat(
            Ragged(indices, lengths_to_offsets(counts)).sums(
                lengths[indices].astype(np.int64)
            ),
            counts,
        )
        columns = [
            doc_ids[indices],
            n_shingles[doc_codes[indices]],
            list_ids[indices],
            totals,
        ]
        return pa.table(columns, ["doc_id", "n_shingles", "list", "pull"])

    def apply_per_bucket(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            rows.repartitionById(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    postings = docs.select("doc_id", "text").mapInArrow(
        emit_postings, _schema(_POSTING_DTYPES)
    )
    shared_postings = apply_per_bucket(
        postings, add_list_lengths, _schema(_SHARED_POSTING_DTYPES)
    )
    size_sentinels = set_sizes.mapInArrow(
        emit_set_sizes, _schema(_SHARED_POSTING_DTYPES)
    )
    schema = "doc_id bigint, n_shingles bigint, list bigint, pull bigint"
    return apply_per_bucket(
        shared_postings.union(size_sentinels), select_prefixes, schema
    )
