"""Near-duplicate detection for embedding vectors, using one HNSW index per shard.

Exact duplicates are indexed once. Distinct vectors are hash-partitioned into shards, which also distributes large
near-duplicate clusters evenly. Each shard increases its beam width until it meets a recall target measured against
brute-force search. Every vector then queries every shard: a task loads two shards, queries each with the other's
vectors, verifies the candidates in double precision and emits only edge counts and connected components, so the
pairs within a large cluster are never shuffled.

Cost scales with the number of vectors times the number of shards, so make shards as large as task memory allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.llm.components import UnionFind, assign_component_ids
from cartlens.llm.corpus import broadcast_if_small, deduplicate_by_key
from cartlens.llm.hnsw import Hnsw
from cartlens.llm.ragged import Ragged
from cartlens.llm.shingles import mix64
from cartlens.llm.workers import prepare_workers
from cartlens.operators.skew import skew_join
from cartlens.scratch import materialize
from cartlens.session import shuffle_partitions

# Graph search runs in single precision, so its threshold is lowered by this margin to allow for rounding error.
_SIMILARITY_MARGIN = 1e-4


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Sharding, indexing and recall settings for embedding deduplication.

    A shard has about ``shard_rows`` vectors, or fewer if their total element count would exceed
    ``shard_components``. Each task holds two shards in memory, plus one bit for each pair of their rows.

    The recall audit samples ``audit_rows`` vectors per shard and rotates each until its similarity to the original
    equals the threshold, which is the worst-case query. The beam width doubles from ``first_beam`` until recall on
    these queries reaches ``least_recall``. An edge is missed only if the searches from both endpoints fail.
    """

    threshold: float = 0.9
    shard_rows: int = 32_768
    shard_components: int = 8 << 20
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audit_rows: int = 400
    least_recall: float = 0.95


def _to_scaled_float64(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as float64, each scaled by a power of two so that squaring cannot overflow."""
    vectors = (
        Ragged.of_lists(rows["embedding"].combine_chunks())
        .values.astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def tune_beam_width(graph: Hnsw, config: EmbeddingDedupConfig) -> tuple[int, float]:
    """Double the beam width until it meets the recall target or covers the shard; return the width and recall."""
    rng = np.random.default_rng(0)
    samples = graph.vectors[rng.integers(len(graph.vectors), size=config.audit_rows)]
    noise = rng.standard_normal(samples.shape)
    orthogonal = _l2_normalize(
        noise - (noise * samples).sum(axis=1, keepdims=True) * samples
    )
    queries = _l2_normalize(
        config.threshold * samples + math.sqrt(1 - config.threshold**2) * orthogonal
    )
    min_similarity = config.threshold - _SIMILARITY_MARGIN
    true_counts = (queries @ graph.vectors.T >= min_similarity).sum(axis=1)

    beam = config.first_beam
    while True:
        hits = sum(
            np.bincount(rows, minlength=len(queries))
            for rows, _ in graph.within(queries, min_similarity, beam)
        )
        recall = float(np.minimum(hits / true_counts, 1).mean())
        if recall >= config.least_recall or beam >= len(graph.vectors):
            return beam, recall
        beam *= 2


def _build_shard(rows: pa.Table, config: EmbeddingDedupConfig) -> pa.Table:
    rows = rows.take(np.argsort(mix64(rows["vec_id"].to_numpy())))
    graph = Hnsw.build(
        _l2_normalize(_to_scaled_float64(rows)), config.degree, config.build_beam
    )
    beam, recall = tune_beam_width(graph, config)
    index_columns = {
        "node": np.arange(len(rows)),
        "neighbours": pa.array(graph.neighbour_lists(), pa.list_(pa.int32())),
        "beam": np.full(len(rows), beam),
        "recall": np.full(len(rows), recall),
    }
    return pa.table(dict(zip(rows.column_names, rows.columns)) | index_columns)


class _Shard:
    """A materialized shard and its HNSW graph, loaded into task memory."""

    def __init__(self, rows: pa.Table, config: EmbeddingDedupConfig) -> None:
        rows = rows.sort_by("node")
        self.vec_ids = rows["vec_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self._threshold = config.threshold
        self._beam = rows["beam"][0].as_py()
        self._exact = _to_scaled_float64(rows)
        self._norms = np.linalg.norm(self._exact, axis=1)
        neighbours = Ragged.of_lists(rows["neighbours"].combine_chunks())
        self._graph = Hnsw.restore(
            _l2_normalize(self._exact),
            neighbours.values,
            neighbours.offsets,
            config.degree,
        )

    def links_from(self, other: _Shard) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (node in ``other``, node in this shard) pairs, verified in double precision."""
        for queries, hits in self._graph.within(
            other._graph.vectors, self._threshold - _SIMILARITY_MARGIN, self._beam
        ):
            dot_products = np.einsum(
                "pd,pd->p", other._exact[queries], self._exact[hits]
            )
            is_match = (
                dot_products / (other._norms[queries] * self._norms[hits])
                >= self._threshold
            )
            yield queries[is_match], hits[is_match]


def _links(
    left_shard: _Shard, right_shard: _Shard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of edges between two shards, or within one, deduplicated across both search directions."""

    def search_both_directions() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if left_shard is right_shard:
            for queries, hits in left_shard.links_from(left_shard):
                yield queries[queries < hits], hits[queries < hits]
                yield hits[queries > hits], queries[queries > hits]
        else:
            yield from right_shard.links_from(left_shard)
            yield from (
                (hits, queries) for queries, hits in left_shard.links_from(right_shard)
            )

    seen_bitmap = np.zeros(
        (len(left_shard.vec_ids), len(right_shard.vec_ids) // 8 + 1), np.uint8
    )
    for left, right in search_both_directions():
        byte_indices = (left, right >> 3)
        bit_masks = (1 << (right & 7)).astype(np.uint8)
        is_new = seen_bitmap[byte_indices] & bit_masks == 0
        np.bitwise_or.at(seen_bitmap, byte_indices, bit_masks)
        yield left[is_new], right[is_new]


def _search_shards(rows: pa.Table, config: EmbeddingDedupConfig) -> pa.Table:
    """Search a shard or shard pair; return each matched vector's edge count and its local component's minimum id."""
    shard_ids = rows["shard"].to_numpy()
    shards = [
        _Shard(rows.filter(shard_ids == shard_id), config)
        for shard_id in np.unique(shard_ids)
    ]
    vec_ids = np.concatenate([shard.vec_ids for shard in shards])
    copies = np.concatenate([shard.copies for shard in shards])
    counts = np.zeros(len(vec_ids), np.int64)
    components = UnionFind(len(vec_ids))
    is_incomplete_pair = len(shards) == 1 and rows["other"][0].as_py() != shard_ids[0]
    for left, right in () if is_incomplete_pair else _links(shards[0], shards[-1]):
        right = right + len(vec_ids) - len(shards[-1].vec_ids)
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        components.join(left, right)
    min_ids = vec_ids.copy()
    np.minimum.at(min_ids, components.roots, vec_ids)
    return pa.table(
        {"vec_id": vec_ids, "n_links": counts, "root": min_ids[components.roots]}
    ).filter(counts > 0)


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def _group_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Group identical vectors by two hashes to avoid shuffling embeddings. Each invalid vector is its own group."""
    hash_keys = ["hash_1", "hash_2"]
    hashes = (F.xxhash64(F.lit(key), "embedding").alias(key) for key in hash_keys)
    hashed = materialize(
        vectors.select("vec_id", _is_valid_embedding().alias("is_usable"), *hashes)
    )
    valid = hashed.where("is_usable")
    invalid = hashed.where(~F.col("is_usable"))
    groups = valid.groupBy(*hash_keys).agg(
        F.min("vec_id").alias("first"), row_count().alias("n")
    )
    members = skew_join(
        valid, materialize(groups.where(F.col("n") > 1)), hash_keys, "left"
    ).select(
        "vec_id",
        F.coalesce("first", "vec_id").alias("representative"),
        F.coalesce("n", F.lit(1)).alias("copies"),
    )
    return materialize(members.union(invalid.select("vec_id", "vec_id", F.lit(1))))


@dataclass(frozen=True)
class EmbeddingIndex:
    """A sharded HNSW index backed by two materialized DataFrames.

    ``members`` maps each ``vec_id`` to its ``representative`` (the minimum id with an identical vector) and the
    number of identical ``copies``. ``nodes`` has one row per indexed representative, with its ``shard``, its
    ``neighbours`` in that shard, and the shard's ``beam`` width and measured ``recall``.
    """

    members: DataFrame
    nodes: DataFrame
    shards: int
    settings: EmbeddingDedupConfig

    @classmethod
    def of(
        cls, vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
    ) -> EmbeddingIndex:
        """Build an index over ``vectors`` (``vec_id``, ``embedding``). Other columns are ignored.

        A vector that is null, empty or all zeros, or has a null or non-finite element, never matches.
        Vectors of different dimensions are never compared. Rows with a null id are dropped, and duplicate ids
        are resolved by keeping the greatest vector. Empty input produces an empty result.
        """
        spark = vectors.sparkSession
        vectors = deduplicate_by_key(
            vectors.select(F.col("vec_id").cast("bigint"), "embedding"),
            "vec_id",
            "embedding",
        )
        members = _group_exact_duplicates(vectors)
        duplicates = members.where(F.col("copies") > 1)
        representatives = (
            vectors.where(_is_valid_embedding())
            .join(
                broadcast_if_small(
                    duplicates, len(duplicates.columns) * duplicates.count()
                ),
                "vec_id",
                "left",
            )
            .where(F.coalesce("representative", "vec_id") == F.col("vec_id"))
            .select(
                "vec_id", F.coalesce("copies", F.lit(1)).alias("copies"), "embedding"
            )
        )

        # Use enough shards for the shard pairs to keep all cores busy.
        min_shards = math.isqrt(2 * spark.sparkContext.defaultParallelism)
        shard_estimates = (
            row_count() / config.shard_rows,
            F.sum(F.size("embedding")) / config.shard_components,
        )
        (num_shards,) = representatives.agg(
            F.ceil(F.greatest(*shard_estimates, F.lit(min_shards)))
        ).first()
        sharded = representatives.withColumns(
            {
                "dimensions": F.size("embedding"),
                "shard": F.pmod(F.xxhash64("vec_id"), num_shards).cast("int"),
            }
        )
        schema = f"{sharded.schema.toDDL()}, node bigint, neighbours array<int>, beam bigint, recall double"
        prepare_workers(spark)
        by_shard = sharded.repartitionById(num_shards, "shard").groupBy(
            "shard", "dimensions"
        )
        nodes = materialize(
            by_shard.applyInArrow(lambda rows: _build_shard(rows, config), schema)
        )
        return cls(members, nodes, num_shards, config)

    def duplicates(self) -> DataFrame:
        """Cluster vectors with cosine similarity at or above the threshold and return one row per ``vec_id``.

        ``n_links`` counts the other vectors that match directly. ``component_id`` is the minimum id in the
        vector's connected component, and ``kept`` is true when that is the vector's own id.
        """
        config = self.settings
        num_pairs = self.shards * (self.shards + 1) // 2
        high_shard = F.greatest("shard", "other").cast("bigint")
        low_shard = F.least("shard", "other")
        num_tasks = min(num_pairs, 16 * shuffle_partitions(self.nodes.sparkSession))
        by_shard_pair = (
            self.nodes.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
            )
            .withColumn(
                "pair", F.shiftright(high_shard * (high_shard + 1), 1) + low_shard
            )
            .withColumn("task", F.pmod("pair", F.lit(num_tasks)).cast("int"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", "pair", "dimensions")
        )
        schema = "vec_id bigint, n_links bigint, root bigint"
        matches = materialize(
            by_shard_pair.applyInArrow(
                lambda rows: _search_shards(rows, config), schema
            )
        )

        edge_counts = matches.groupBy(F.col("vec_id").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        components = assign_component_ids(
            matches.select("vec_id", "root").toDF("source", "target")
        )
        matched_nodes = materialize(
            edge_counts.join(components, "node").withColumnRenamed(
                "node", "representative"
            )
        )
        component_id = F.coalesce("component_id", "representative")
        return skew_join(
            self.members, matched_nodes, ["representative"], "left"
        ).select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
