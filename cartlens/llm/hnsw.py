"""A hierarchical navigable small-world (HNSW) graph over unit vectors, with batched construction and search.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical Navigable
Small World Graphs", 2018. The vectors must be in random order: each layer holds the first ``1 / degree`` of
the layer below, and the first vector is the entry point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartlens.llm.ragged import concat_ranges, run_bounds

QUERIES_PER_BLOCK = 512
_NODES_PER_INSERT = 256
_PAIRS_PER_STEP = 8192
_NONE = -1

# A beam entry is a packed int64 holding, from high bits to low, the distance, the node id and an "expanded" flag.
_EMPTY = np.iinfo(np.int64).max


def _entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(np.float32(1) - similarities, np.float32(0))
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, _NONE, (entries & 0xFFFFFFFF) >> 1)


def _unpack_similarities(entries: np.ndarray) -> np.ndarray:
    """Decode similarities from beam entries. Empty entries decode to NaN, so they fail every threshold check."""
    return 1 - (entries >> 32).astype(np.int32).view(np.float32)


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return each layer's shape. The bottom layer has twice the degree, plus a column for the connectivity ring."""
    shapes = [(num_nodes, 2 * degree + 1)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index. ``layers`` holds the adjacency arrays, bottom layer first, with one row per node."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Hnsw:
        """Build the graph by inserting ``vectors`` in batches.

        Pruning can disconnect a node, so each is also added to a ring of all nodes, after its nearest existing node.
        """
        graph = cls(
            vectors,
            [
                np.full(shape, _NONE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        ring, start = [0], 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + _NODES_PER_INSERT,
                *(len(layer) for layer in graph.layers if len(layer) > start),
            )
            for node, nearest in enumerate(
                graph._insert(np.arange(start, end), degree, beam).tolist(), start
            ):
                ring.append(ring[nearest])
                ring[nearest] = node
            start = end
        bottom_layer = graph.layers[0]
        ring = np.array(ring)
        bottom_layer[:, -1] = np.where(
            (bottom_layer == ring[:, None]).any(axis=1), _NONE, ring
        )
        return graph

    def neighbour_lists(self) -> list[np.ndarray]:
        """Return each node's adjacency rows, concatenated across its layers."""
        return [
            np.concatenate([layer[node] for layer in self.layers if node < len(layer)])
            for node in range(len(self.vectors))
        ]

    @classmethod
    def restore(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        offsets: np.ndarray,
        degree: int,
    ) -> Hnsw:
        """Rebuild a graph from its flattened ``neighbour_lists`` and their start ``offsets``."""
        layers, layer_offset = [], 0
        for num_nodes, width in _layer_shapes(len(vectors), degree):
            layers.append(
                neighbours[offsets[:num_nodes, None] + layer_offset + np.arange(width)]
            )
            layer_offset += width
        return cls(vectors, layers)

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding unique (query row, node) pairs that meet ``min_similarity`` in bounded batches.

        After the beam search, matches are expanded transitively through their matching neighbours, so a whole
        near-duplicate cluster is found even if it is far larger than the beam width.
        """
        for start in range(0, len(queries), QUERIES_PER_BLOCK):
            batch = queries[start : start + QUERIES_PER_BLOCK]
            entry_points = np.zeros(len(batch), np.int64)
            for layer in self.layers[:0:-1]:
                entry_points = _unpack_nodes(
                    self._search_layer(layer, batch, entry_points, 1)[:, 0]
                )
            beams = self._search_layer(self.layers[0], batch, entry_points, beam)
            rows, columns = np.nonzero(_unpack_similarities(beams) >= min_similarity)
            frontier = [(rows, _unpack_nodes(beams[rows, columns]))]
            visited = np.zeros((len(batch), len(self.vectors) + 1), bool)
            visited[frontier[0]] = visited[:, _NONE] = True
            while frontier:
                rows, nodes = frontier.pop()
                if len(rows) > _PAIRS_PER_STEP:
                    frontier += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                elif len(rows):
                    yield start + rows, nodes
                    frontier.append(
                        self._spread(batch, rows, nodes, visited, min_similarity)
                    )

    def _spread(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
        min_similarity: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches among the unvisited neighbours of ``nodes``, updating ``visited`` in place."""
        neighbours = self.layers[0][nodes]
        pair_keys = (rows[:, None] * len(self.vectors) + neighbours)[
            ~visited[rows[:, None], neighbours]
        ]
        pair_keys.sort()
        rows, nodes = np.divmod(
            pair_keys[run_bounds(pair_keys)[:-1]], len(self.vectors)
        )
        visited[rows, nodes] = True
        is_match = (
            np.einsum("pd,pd->p", queries[rows], self.vectors[nodes]) >= min_similarity
        )
        return rows[is_match], nodes[is_match]

    def _rank(
        self, queries: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
    ) -> np.ndarray:
        """Score each query against its row of ``nodes`` and return packed beam entries."""
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(is_valid, _entries(similarities, nodes), _EMPTY)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Search a layer for each query's ``beam`` nearest nodes, expanding the closest unexpanded node per step."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, entry_points] = visited[:, _NONE] = True
        results = np.full((len(queries), beam), _EMPTY)
        results[:, :1] = self._rank(queries, entry_points[:, None], True)
        beams = results.copy()
        while len(rows):
            best = np.arange(len(rows)), (beams & 1).argmin(axis=1)
            neighbours = layer[_unpack_nodes(beams[best])]
            beams[best] |= 1
            candidates = self._rank(
                queries, neighbours, ~visited[rows[:, None], neighbours]
            )
            visited[rows[:, None], neighbours] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam]
            is_active = np.bitwise_and.reduce(beams, axis=1) & 1 == 0
            if not is_active.all():
                results[rows] = beams
                rows = rows[is_active]
                beams = beams[is_active]
                queries = queries[is_active]
        return results

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> np.ndarray:
        """Connect new ``nodes`` to the graph and to each other, and return the nearest existing node for each."""
        queries = self.vectors[nodes]
        entry_points = np.zeros(len(nodes), np.int64)
        batch_candidates = np.where(
            nodes[:, None] == nodes, _EMPTY, _entries(queries @ queries.T, nodes)
        )
        for level, layer in reversed(list(enumerate(self.layers))):
            is_in_layer = nodes[0] < len(layer)
            beams = self._search_layer(
                layer, queries, entry_points, beam if is_in_layer else 1
            )
            entry_points = _unpack_nodes(beams[:, 0])
            if is_in_layer:
                neighbours = self._diverse(
                    np.sort(np.hstack([beams, batch_candidates]), axis=1)[:, :beam],
                    degree,
                )
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer if level else layer[:, :-1], nodes, neighbours)
        return entry_points

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from ``neighbours`` to ``nodes``, pruning any adjacency list that overflows."""
        max_degree = layer.shape[1]
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        edges = np.flatnonzero(
            (targets != _NONE) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        edges = edges[np.argsort(targets[edges], kind="stable")]
        bounds = run_bounds(targets[edges])
        counts = np.minimum(np.diff(bounds), max_degree)
        unique_targets = targets[edges[bounds[:-1]]]
        incoming = np.full(
            (len(unique_targets), counts.max(initial=0)), _NONE, np.int32
        )
        incoming[np.arange(incoming.shape[1]) < counts[:, None]] = sources[
            edges[concat_ranges(bounds[:-1], counts)]
        ]

        candidates = -np.sort(-np.hstack([layer[unique_targets], incoming]), axis=1)
        layer[unique_targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(
            (candidates[:, max_degree:] != _NONE).any(axis=1)
        )
        for start in range(0, len(overflow_rows), _NODES_PER_INSERT):
            rows = overflow_rows[start : start + _NODES_PER_INSERT]
            entries = self._rank(
                self.vectors[unique_targets[rows]],
                candidates[rows],
                candidates[rows] != _NONE,
            )
            layer[unique_targets[rows]] = self._diverse(
                np.sort(entries, axis=1), max_degree
            )

    def _diverse(self, candidates: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Apply the HNSW neighbour selection heuristic to rows of ``candidates`` sorted by ascending distance.

        Select up to ``max_neighbours`` per row, preferring nodes closer to the query than to any already selected.
        """
        nodes = _unpack_nodes(candidates)
        similarities = _unpack_similarities(candidates)
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_pruned = nodes == _NONE
        for column in range(nodes.shape[1] - 1):
            is_pruned[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~is_pruned[:, column, None]
            )
        return np.take_along_axis(
            nodes,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )
