"""K-means user segmentation (e.g. browsers, heavy buyers) based on per-user action counts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_behavior, row_count
from cartlens.schema import BUY, CART, FAVOURITE, VIEW
from cartlens.scratch import materialize
from cartlens.session import run_concurrently
from cartlens.sources.tables import load_events

NUM_SEGMENTS = 5
ACTION_COUNTS = {"pv": VIEW, "favs": FAVOURITE, "carts": CART, "orders": BUY}

_RESTARTS = 4
_MAX_ATTEMPTS = 20


def action_counts() -> list[Column]:
    return [
        F.count_if(is_behavior(code)).alias(name)
        for name, code in ACTION_COUNTS.items()
    ]


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in ACTION_COUNTS]


class _KMeansResult(NamedTuple):
    """Result of one k-means run. Results compare by empty segment count, then cost; lower is better."""

    empty_segments: int
    cost: float
    centres: list[list[float]]


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the best centroids from a batch of k-means runs, retrying with new seeds if a segment is empty."""
    training_df = points.select(
        array_to_vector(F.array(*_log_features())).alias("features"), "users"
    )

    def fit(seed: int) -> _KMeansResult:
        model = KMeans(
            k=num_segments, weightCol="users", maxIter=50, tol=0.01, seed=seed
        ).fit(training_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return _KMeansResult(
            num_segments - num_nonempty,
            model.summary.trainingCost,
            [centroid.tolist() for centroid in model.clusterCenters()],
        )

    for first_seed in range(0, _MAX_ATTEMPTS, _RESTARTS):
        best = min(
            run_concurrently(
                points.sparkSession, fit, range(first_seed, first_seed + _RESTARTS)
            ).values()
        )
        if not best.empty_segments:
            break
    return best.centres


def segment_users(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's action counts and ``segment``, numbered from least to most active.

    Counts are log-scaled. Many users have identical counts, so k-means runs on the distinct feature
    vectors, weighted by user count.
    """
    users = materialize(events.groupBy("user_id").agg(*action_counts()))
    points = materialize(users.groupBy(*ACTION_COUNTS).agg(row_count().alias("users")))
    sample = points.select(*_log_features()).take(num_segments + 1)
    centroids = (
        _fit_centroids(points, num_segments)
        if len(sample) > num_segments
        else [list(point) for point in sample]
    )

    distances = [
        sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(_log_features(), centroid)
        )
        for centroid in sorted(centroids, key=sum)
    ]
    nearest = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
        if centroids
        else F.lit(0)
    )
    return users.withColumn("segment", nearest.cast("int"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their views, favourites, cart additions and purchases."""
    return segment_users(load_events(spark, data_dir))
