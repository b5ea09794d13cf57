"""Connected components of duplicates, computed with union-find within each task and merged across tasks by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.graph import connected_components, canonicalize_labels


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` always maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray | int, right: np.ndarray) -> None:
        left, right = np.broadcast_arrays(left, right)
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node`` in ``edges`` (``source``, ``target``), ignoring self-loops."""
    labels = connected_components(edges.where(F.col("source") != F.col("target")))
    return canonicalize_labels(labels).select(
        "node", F.col("group").alias("component_id")
    )
