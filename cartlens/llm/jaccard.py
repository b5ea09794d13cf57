"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. ``postings`` uses prefix filtering to find the short posting lists that hold each representative's candidates.
3. Documents that share such a list are assigned to its most central document, their anchor. The documents of
   each anchor are partitioned into tiles of bounded size.
4. Each tile is indexed and probed with DivideSkip, first by its own (resident) documents and then by documents
   from other tiles, which are only sent to tiles they share a posting list with.

Clustering skips comparisons between documents that are already connected to the same anchor. A cluster of
near-duplicates therefore costs one search per tile regardless of its size, and its pairs are never enumerated.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.llm.components import UnionFind, assign_component_ids
from cartlens.llm.corpus import broadcast_if_small, is_broadcastable, deduplicate_by_key
from cartlens.llm.divide_skip import InvertedLists
from cartlens.llm.postings import build_prefix_postings
from cartlens.llm.ragged import Ragged
from cartlens.llm.shingles import mix64, shingle_sets
from cartlens.llm.workers import map_column, to_struct_array
from cartlens.operators.skew import skew_join, tiled_join
from cartlens.scratch import materialize
from cartlens.session import shuffle_partitions

SHINGLE_WIDTH = 5
THRESHOLD = 0.8
# Approximate size limits for a tile. They also apply to each batch of probe documents.
DOCUMENTS_PER_TILE = 250
SHINGLES_PER_TILE = 500_000


class _Tile:
    """An in-memory inverted index over the documents of one tile, used within a single task."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.doc_ids = rows["doc_id"].to_numpy()
        self.sets = Ragged.of_lists(rows["shingles"].combine_chunks())
        self._sizes, self._threshold, self._lists = (
            self.sets.lengths,
            threshold,
            InvertedLists(self.sets),
        )

    def similar_to(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the rows that meet the threshold."""
        rows, overlaps = self._lists.search(
            query, _min_overlap(self._threshold, len(query))
        )
        union_sizes = len(query) + self._sizes[rows] - overlaps
        is_similar = overlaps >= _min_overlap(self._threshold, union_sizes)
        return rows[is_similar], overlaps[is_similar] / union_sizes[is_similar]


def _min_overlap(threshold: Fraction, size):
    return -(-size * threshold.numerator // threshold.denominator)


def _cluster_tile(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each document's cluster ``root`` in the tile and its ``label``: the anchor if connected, else the root."""
    rows = rows.sort_by("doc_id")
    tile = _Tile(rows, threshold)
    clusters = UnionFind(len(rows))
    anchor = int(np.searchsorted(tile.doc_ids, rows["anchor"][0].as_py()))
    clusters.join(anchor, tile.similar_to(tile.sets[anchor])[0])
    for row, query in enumerate(tile.sets):
        if clusters.roots[row] != clusters.roots[anchor]:
            clusters.join(row, tile.similar_to(query)[0])
    labels = np.where(clusters.roots == clusters.roots[anchor], anchor, clusters.roots)
    cluster_cols = {"root": tile.doc_ids[clusters.roots], "label": tile.doc_ids[labels]}
    return pa.table(
        {"doc_id": rows["doc_id"], "is_resident": rows["is_resident"], **cluster_cols}
    )


def _probe_tile(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each probe document to one similar resident document per label, excluding its own label."""
    is_resident = rows["is_resident"].to_numpy()
    resident_rows = rows.filter(is_resident).sort_by("doc_id")
    probe_rows = rows.filter(~is_resident)
    tile = _Tile(resident_rows, threshold)
    labels = resident_rows["label"].to_numpy()
    queries = Ragged.of_lists(probe_rows["shingles"].combine_chunks())
    edges = []
    for doc_id, label, query in zip(
        probe_rows["doc_id"].to_numpy(), probe_rows["label"].to_numpy(), queries
    ):
        matches, similarities = tile.similar_to(query)
        match_labels, first_idx = np.unique(labels[matches], return_index=True)
        first_idx = first_idx[match_labels != label]
        edges.append(
            (
                np.full(len(first_idx), doc_id),
                tile.doc_ids[matches[first_idx]],
                similarities[first_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        ["source", "target", "similarity"],
    )


def _deal(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Hash the materialized ``rows`` of each key into tile-sized buckets, with the bucket id in column ``name``."""
    num_buckets = F.ceil(
        F.greatest(
            row_count() / DOCUMENTS_PER_TILE, F.sum("n_shingles") / SHINGLES_PER_TILE
        )
    )
    oversized_keys = materialize(
        rows.groupBy(*keys).agg(num_buckets.alias("parts")).where(F.col("parts") > 1)
    )
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(name)), F.coalesce("parts", F.lit(1)))
    return (
        skew_join(rows, oversized_keys, keys, "left")
        .withColumn(name, bucket)
        .drop("parts")
    )


def _group_exact_duplicates(docs: DataFrame, width: int) -> DataFrame:
    def compute_digests(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        mixed = mix64(sets.values).view(np.int64)
        return to_struct_array(
            n_shingles=sets.lengths, sum=sets.sums(sets.values), mixed=sets.sums(mixed)
        )

    digest = map_column(
        "text",
        compute_digests,
        "struct<n_shingles: bigint, sum: bigint, mixed: bigint>",
    )
    digests = materialize(
        docs.select("doc_id", digest.alias("digest")).select("doc_id", "digest.*")
    )
    keys = ["n_shingles", "sum", "mixed"]
    digest_groups = digests.groupBy(*keys).agg(
        F.min("doc_id").alias("first"), row_count().alias("n")
    )
    representatives = materialize(
        digest_groups.where((F.col("n") > 1) & (F.col("n_shingles") > 0)).drop("n")
    )
    members = skew_join(digests, representatives, keys, "left")
    return materialize(
        members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("representative"),
        )
    )


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized tables used to compute ``groups`` and ``links``.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest id with the
    same shingle set. ``postings`` holds the short posting lists shared by representatives. ``homes`` holds their
    ``shingles`` and their tile assignment, keyed by ``anchor`` and ``lane``.
    """

    members: DataFrame
    postings: DataFrame
    homes: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
    ) -> JaccardJoin:
        """Index ``docs`` (``doc_id``, ``text``) to find pairs with a similarity at or above ``threshold``.

        Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A shingle set holds the 64-bit hashes
        of the distinct ``width``-word n-grams of the full text; a shorter text is a single shingle. Null or blank
        text has an empty set and matches nothing. Rows with a null id are dropped, and duplicate ids keep the
        greatest text. Other columns are ignored, and empty input gives empty results.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        docs = deduplicate_by_key(
            docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
        )
        members = _group_exact_duplicates(docs, width)
        is_representative = F.col("doc_id") == F.col("representative")
        duplicate_ids = members.where(~is_representative).select("doc_id")
        unique_docs = docs.join(
            broadcast_if_small(duplicate_ids, duplicate_ids.count()),
            "doc_id",
            "left_anti",
        )
        sizes = members.where(is_representative).select("doc_id", "n_shingles")

        prefixes = materialize(
            build_prefix_postings(
                unique_docs, sizes, width, partial(_min_overlap, exact_threshold)
            )
        )
        lists = prefixes.groupBy("list").agg(
            F.max(F.struct("pull", "doc_id")).alias("leader"), row_count().alias("n")
        )
        postings = materialize(
            skew_join(
                prefixes, materialize(lists.where(F.col("n") > 1).drop("n")), ["list"]
            )
        )
        anchored = materialize(
            postings.groupBy("doc_id", "n_shingles").agg(
                F.max("leader")["doc_id"].alias("anchor")
            )
        )

        def extract_shingles(texts: pa.Array) -> pa.Array:
            return shingle_sets(texts, width).to_lists()

        tiles = broadcast_if_small(
            _deal(anchored, ["anchor"], "lane"), 4 * anchored.count()
        )
        tiled = docs.join(tiles, "doc_id").withColumn(
            "shingles", map_column("text", extract_shingles, "array<bigint>")
        )
        return cls(
            members,
            postings.select("doc_id", "list"),
            materialize(tiled.drop("text")),
            exact_threshold,
        )

    def groups(self) -> DataFrame:
        """Return ``members`` with a ``component_id``: the smallest id in the document's connected component."""
        clusters = self._connect_tiles()
        labels = clusters.where("is_resident").select("doc_id", "label")
        postings = self._holders(labels)
        # In any unconnected pair on a posting list, at least one document is outside the list's largest cluster,
        # so only those documents need to probe.
        largest = (
            postings.groupBy("list", "label")
            .count()
            .groupBy("list")
            .agg(
                F.max(F.struct("count", "label"))["label"].alias("largest"),
                row_count().alias("labels"),
            )
        )
        candidates = materialize(
            skew_join(
                postings, materialize(largest.where(F.col("labels") > 1)), ["list"]
            )
        )
        matches = self._visit(
            candidates.where(F.col("label") != F.col("largest")),
            candidates,
            labels,
            at_home=False,
        )

        edges = (
            clusters.select("doc_id", "root")
            .toDF("source", "target")
            .union(matches.drop("similarity"))
        )
        components = materialize(
            assign_component_ids(edges).toDF("representative", "component_id")
        )
        grouped = skew_join(self.members, components, ["representative"], "left")
        return grouped.select(
            *self.members.columns,
            F.coalesce("component_id", "representative").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return all pairs of similar representatives as ``source``, a larger ``target`` and their ``similarity``.

        Together with ``members`` this is the full join result. Its size is quadratic in the size of a
        near-duplicate cluster.
        """
        labels = self.homes.select("doc_id", F.col("doc_id").alias("label"))
        postings = self._holders(labels)
        edges = self._visit(postings, postings, labels, at_home=True)
        return edges.where(F.col("source") < F.col("target"))

    def _holders(self, labels: DataFrame) -> DataFrame:
        return materialize(
            self.postings.join(
                self.homes.drop("shingles").join(labels, "doc_id"), "doc_id"
            )
        )

    def _with_shingles(self, assignments: DataFrame) -> DataFrame:
        """Join in each ``doc_id``'s shingles. Small ``assignments`` are broadcast to avoid shuffling unused sets."""
        assignments = materialize(assignments)
        shingles = self.homes.select("doc_id", "shingles")
        if is_broadcastable(len(assignments.columns) * assignments.count()):
            return F.broadcast(assignments).join(shingles, "doc_id")
        return skew_join(assignments, shingles, ["doc_id"])

    def _search(
        self, rows: DataFrame, keys: list[str], search_fn, schema: str
    ) -> DataFrame:
        threshold = self.threshold
        # A fixed partition count stops Spark from coalescing tiles, which are small in bytes but slow to search.
        tiles = rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(
            *keys
        )
        return tiles.applyInArrow(lambda tile: search_fn(tile, threshold), schema)

    def _connect_tiles(self) -> DataFrame:
        tile_docs = self.homes.select(
            "anchor", "lane", "doc_id", "shingles", F.lit(True).alias("is_resident")
        )
        has_anchor = F.bool_or(F.col("doc_id") == F.col("anchor")).alias("is_resident")
        tiles_without_anchor = (
            self.homes.groupBy("anchor", "lane")
            .agg(has_anchor)
            .where(~F.col("is_resident"))
        )
        anchors = self._with_shingles(
            tiles_without_anchor.withColumn("doc_id", F.col("anchor"))
        )
        schema = "doc_id bigint, is_resident boolean, root bigint, label bigint"
        return materialize(
            self._search(
                tile_docs.unionByName(anchors),
                ["anchor", "lane"],
                _cluster_tile,
                schema,
            )
        )

    def _visit(
        self, queries: DataFrame, postings: DataFrame, labels: DataFrame, at_home: bool
    ) -> DataFrame:
        """Probe each tile with the ``queries`` that share a posting list with one of its documents in ``postings``."""
        tile_keys = ["anchor", "lane"]
        queries = queries.select(
            "list", "doc_id", "n_shingles", "label", F.struct(*tile_keys).alias("home")
        )
        probes = tiled_join(
            queries, postings.select("list", *tile_keys).distinct(), ["list"]
        )
        if not at_home:
            probes = probes.where(F.col("home") != F.struct(*tile_keys))
        probes = materialize(
            _deal(
                materialize(probes.drop("list", "home").distinct()), tile_keys, "party"
            )
        )

        docs = (
            self.homes.select("doc_id", *tile_keys)
            .join(labels, "doc_id")
            .withColumn("is_resident", F.lit(True))
        )
        build = tiled_join(
            docs, probes.select(*tile_keys, "party").distinct(), tile_keys
        )
        rows = self._with_shingles(
            build.unionByName(
                probes.drop("n_shingles").withColumn("is_resident", F.lit(False))
            )
        )
        return self._search(
            rows,
            [*tile_keys, "party"],
            _probe_tile,
            "source bigint, target bigint, similarity double",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin.groups`` cluster, preserving all columns."""
    groups = JaccardJoin.of(docs, width, threshold).groups()
    dup_ids = materialize(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return docs.join(
        broadcast_if_small(dup_ids, dup_ids.count()),
        docs["doc_id"] == dup_ids["doc_id"],
        "left_anti",
    )
