"""Iterative graph algorithms on DataFrames.

State is checkpointed every iteration or every few to truncate lineage and recover cheaply from executor loss.
Each checkpoint replaces an earlier one. Joins on node ids are salted, since a hub can account for most edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count, sum_columns
from cartlens.operators.neighborhoods import neighbor_summaries
from cartlens.operators.ordered import row_number, scan_in_order
from cartlens.operators.skew import Salt, repeated_join, skew_join
from cartlens.scratch import IterationCheckpoints, materialize

# Reserved id of the virtual node that holds the base PageRank score common to all nodes.
_BASE = 0
_STEPS_PER_TABLE = 5
_ORDERED_STEPS = 3


@dataclass(frozen=True)
class Graph:
    """A graph with materialized ``nodes`` (``node``, ``id``) and ``edges`` (``source``, ``target``, ``weight``).

    Edges reference sequential ids, assigned from 1 in node order. These are much cheaper to shuffle and compare
    than strings.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def numbered(cls, named_edges: DataFrame) -> Graph:
        """Build a graph from materialized named edges. Every node must appear as a ``source``; ``target`` may be null."""
        node_names = named_edges.select(F.col("source").alias("node")).distinct()
        nodes = materialize(scan_in_order(node_names, [], ["node"], id=row_number()))
        edges = named_edges.where(F.col("target").isNotNull())
        with_source_id = Salt.for_lookups(edges, ["source"]).join(
            edges, nodes.toDF("source", "source_id")
        )
        with_ids = Salt.for_lookups(edges, ["target"]).join(
            with_source_id, nodes.toDF("target", "target_id")
        )
        return cls(
            nodes,
            materialize(
                with_ids.select("source_id", "target_id", "weight").toDF(*edges.columns)
            ),
        )

    def loops(self, weight: float) -> DataFrame:
        """Return a self-loop for every node."""
        return self.nodes.select("id", "id", F.lit(weight)).toDF(*self.edges.columns)

    def undirected(self, loop_weight: float) -> tuple[DataFrame, DataFrame]:
        """Return the materialized symmetric edges, including self-loops, and the ``degree`` of each ``source``."""
        symmetric_edges = symmetrize(self.edges).union(self.loops(loop_weight))
        edges = materialize(
            symmetric_edges.groupBy("source", "target").agg(*sum_columns("weight"))
        )
        return edges, node_degrees(edges)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``id`` with the ``node`` name in a DataFrame that has one row per id."""
        return self.nodes.join(df, "id").drop("id")


def symmetrize(
    pairs: DataFrame, left_col: str = "source", right_col: str = "target"
) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``left_col`` and ``right_col`` swapped."""
    reversed_pair = F.struct(
        F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
    )
    other_columns = [
        column for column in pairs.columns if column not in (left_col, right_col)
    ]
    return pairs.select(
        F.inline(F.array(F.struct(left_col, right_col), reversed_pair)), *other_columns
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Compute and materialize the weighted ``degree`` of each ``source``."""
    return materialize(
        edges.groupBy("source").agg(F.sum("weight").cast("double").alias("degree"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels. ``edges`` must be materialized and symmetric."""
    source_salt = Salt.for_lookups(edges, ["source"])
    with_source_label = source_salt.join(edges, labels.toDF("source", "new_source"))
    with_labels = source_salt.on("target").join(
        with_source_label, labels.toDF("target", "new_target")
    )
    return with_labels.withColumns(
        {"source": F.col("new_source"), "target": F.col("new_target")}
    ).select(*edges.columns)


def _build_transition_matrix(
    graph: Graph, damping: float, node_count: int
) -> DataFrame:
    """Materialize the PageRank transition matrix as the ``share`` of each ``source`` score sent to each ``target``."""
    out_degrees = materialize(
        graph.edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    edge_transitions = skew_join(graph.edges, out_degrees, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_share = (
        F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping) / node_count
    )
    teleports = graph.nodes.join(
        out_degrees.toDF("id", "outgoing"), "id", "left"
    ).select("id", F.lit(_BASE), teleport_share)
    node_transitions = edge_transitions.union(teleports)
    # Every node's score includes the base score, so the base node's transitions are the sum over all nodes.
    base_transitions = (
        node_transitions.groupBy("target")
        .agg(*sum_columns("share"))
        .select(F.lit(_BASE), "target", "share")
    )
    return materialize(node_transitions.union(base_transitions))


def pagerank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` with ``iterations`` synchronous updates from uniform scores.

    Dangling nodes distribute their score evenly across all nodes. Each score is split into the node's incoming
    contributions and a base score common to all nodes. Modeling the base as a virtual node makes each iteration
    a single join and sum, with no separate global aggregation.
    """
    node_count = max(graph.nodes.count(), 1)
    scores = graph.nodes.sparkSession.range(_BASE, _BASE + 1, numPartitions=1).select(
        "id", F.lit(1 / node_count)
    )
    checkpoints = IterationCheckpoints()
    with repeated_join(
        _build_transition_matrix(graph, damping, node_count), ["source"]
    ) as join_transitions:
        for iteration in range(1, iterations + 1):
            contributions = join_transitions(scores.toDF("source", "part"))
            scores = contributions.groupBy("target").agg(
                F.sum(F.col("part") * F.col("share")).alias("part")
            )
            if iteration % _STEPS_PER_TABLE == 0 or iteration == iterations:
                scores = checkpoints.store(scores)

    scores = scores.toDF("id", "part")
    base_score = scores.where(F.col("id") == _BASE).select("part").scalar()
    return graph.nodes.join(scores, "id", "left").select(
        "node", (F.coalesce("part", F.lit(0.0)) + base_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` that has an edge a ``label``: the representative node of its connected component.

    Each iteration contracts every node into its neighbor with the smallest hash. The graph shrinks by a constant
    factor on average, so even a long chain takes a logarithmic number of iterations (Bögeholz et al.,
    "In-database Connected Component Analysis", 2020). The first iterations compare node ids instead of hashes,
    which converges immediately when edges already point to the smallest node of a component.
    """
    edge_checkpoints = IterationCheckpoints()
    label_history = []
    edges = edge_checkpoints.store(symmetrize(edges.select("source", "target")))
    for iteration in count():
        representative = F.min(F.least("source", "target"))
        if iteration >= _ORDERED_STEPS:
            representative = F.min(
                F.least(
                    _random_priority("source", iteration),
                    _random_priority("target", iteration),
                )
            )["node"]
        labels = materialize(
            edges.groupBy(F.col("source").alias("node")).agg(
                representative.alias("label")
            )
        )
        label_history.append(labels)
        edges = edge_checkpoints.store(
            _relabel_edges(edges, labels)
            .where(F.col("source") != F.col("target"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    while label_history:
        resolved_labels = skew_join(
            label_history.pop(), labels.toDF("label", "final"), ["label"], "left"
        )
        labels = resolved_labels.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a sort key that puts nodes in a different pseudorandom order for each ``seed``."""
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("lot"), F.col(node_col).alias("node")
    )


def louvain_communities(graph: Graph, least_gain: float) -> DataFrame:
    """Assign each ``node`` a community ``label`` using the Louvain method (Blondel et al., 2008).

    Nodes move to the community with the highest modularity gain, then each community is aggregated into one node
    and the process repeats. Both phases stop when modularity improves by less than ``least_gain``.
    """
    if least_gain <= 0:
        raise ValueError("least_gain must be above 0")
    # Self-loops expose each node's own label to the neighbor join, and later hold a community's internal weight.
    edges, degrees = graph.undirected(loop_weight=0)
    (total_weight,) = degrees.agg(F.sum("degree")).first()
    labels = graph.nodes.select("id", F.col("id").alias("label"))
    edge_checkpoints = IterationCheckpoints()
    label_checkpoints = IterationCheckpoints()
    while True:
        communities, gain = _move_nodes(edges, degrees, total_weight or 1, least_gain)
        labels = skew_join(labels, communities.toDF("label", "merged"), ["label"])
        labels = label_checkpoints.store(
            labels.select("id", "merged").toDF("id", "label")
        )
        if gain < least_gain:
            return graph.named(labels)
        edges = edge_checkpoints.store(
            _relabel_edges(edges, communities)
            .groupBy("source", "target")
            .agg(*sum_columns("weight"))
        )
        degrees = node_degrees(edges)


def _move_nodes(
    edges: DataFrame, degrees: DataFrame, total_weight: float, least_gain: float
) -> tuple[DataFrame, float]:
    """Run Louvain local moving to convergence and return the ``label`` of each ``id`` and the modularity gain.

    Nodes update synchronously. To stop neighbors from swapping labels, iterations alternate between allowing only
    moves down and only moves up a random label order, so convergence is checked every second iteration.
    """
    nodes = degrees.select("source", "source", "degree").toDF("id", "label", "degree")
    history: list[tuple[float, DataFrame]] = []
    # The best labeling is one of the last two evaluated, and the older one was computed three iterations before the end.
    checkpoints = IterationCheckpoints(latest=4)
    with neighbor_summaries(
        edges, degrees, partial(_best_labels, total_weight=total_weight)
    ) as find_best_labels:
        for iteration in count():
            volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
            targets = skew_join(nodes, volumes, ["label"]).select(
                F.col("id").alias("target"), "label", "volume"
            )
            candidate_moves = checkpoints.store(find_best_labels(targets))
            if iteration % 2 == 0:
                history.append(
                    (candidate_moves.agg(F.sum("modularity")).first()[0] or 0.0, nodes)
                )
                if iteration and history[-1][0] - history[-2][0] < least_gain:
                    break
            is_downward = _random_priority("best", iteration // 2) < _random_priority(
                "own", iteration // 2
            )
            label = (
                F.when(is_downward == (iteration % 2 == 0), F.col("best"))
                .otherwise(F.col("own"))
                .alias("label")
            )
            nodes = candidate_moves.select("id", label, "degree")
    modularity, nodes = max(history, key=itemgetter(0))
    return nodes.drop("degree"), modularity - history[0][0]


def _best_labels(
    neighbors: DataFrame, within: Sequence[str], total_weight: float
) -> DataFrame:
    """Return each node's current label (``own``), ``modularity`` contribution and ``best`` neighboring label."""
    is_self_loop = F.col("source") == F.col("target")
    is_own_label = F.col("loop").isNotNull()
    degree = F.col("degree")
    excess_weight = F.col("weight") - degree * F.col("volume") / total_weight
    # Exclude the node's self-loop and own volume, which contribute equally in any community.
    gain = excess_weight - F.coalesce(
        F.col("loop") - degree * degree / total_weight, F.lit(0)
    )
    return (
        neighbors.groupBy(
            *within, F.col("source").alias("id"), "degree", "label", "volume"
        )
        .agg(
            *sum_columns("weight"),
            F.max(F.when(is_self_loop, F.col("weight"))).alias("loop"),
        )
        .groupBy(*within, "id", "degree")
        .agg(
            F.max(F.struct(gain, is_own_label, "label"))["label"].alias("best"),
            F.max(F.when(is_own_label, F.col("label"))).alias("own"),
            F.max(F.when(is_own_label, excess_weight / total_weight)).alias(
                "modularity"
            ),
        )
    )


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` with its smallest ``node`` (``group``) and its node count (``size``)."""
    materialized_labels = materialize(labels)
    groups = materialized_labels.groupBy("label").agg(
        F.min("node").alias("group"), row_count().alias("size")
    )
    return skew_join(materialized_labels, groups, ["label"]).drop("label")
