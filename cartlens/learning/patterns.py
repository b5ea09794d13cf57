"""Frequent itemset and sequential pattern mining over purchased categories.

Each buyer's purchases are first deduplicated by category, or by date and category, so the record size per
buyer is bounded by the number of categories and dates.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import is_behavior, row_count
from cartlens.operators.skew import skew_join
from cartlens.schema import BUY
from cartlens.scratch import IterationCheckpoints, materialize
from cartlens.session import shuffle_partitions
from cartlens.sources.tables import load_events

SET_SUPPORT = Fraction(1, 200)
SEQUENCE_SUPPORT = Fraction(1, 100)
MIN_BUYERS = 3


def _min_support_count(min_support: Fraction, num_buyers: int) -> int:
    return max(math.ceil(min_support * num_buyers), MIN_BUYERS)


def _to_min_support(min_count: int, num_buyers: int) -> float:
    """Return the ``minSupport`` fraction that FPGrowth rounds up to exactly ``min_count`` buyers."""
    return min((min_count - 0.5) / max(num_buyers, 1), 1.0)


def mine_category_sets(
    events: DataFrame, min_support: Fraction = SET_SUPPORT
) -> DataFrame:
    """Find all category sets where at least ``min_support`` of buyers purchased from every category in the set."""
    baskets = materialize(
        events.where(is_behavior(BUY))
        .groupBy("user_id")
        .agg(F.collect_set("category").alias("items"))
        .select("items")
    )
    num_buyers = baskets.count()
    min_count = _min_support_count(min_support, num_buyers)
    fp_growth = FPGrowth(
        minSupport=_to_min_support(min_count, num_buyers),
        numPartitions=shuffle_partitions(events.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(F.col("freq") >= min_count)
        .select(
            F.sort_array("items").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("buyers"),
            (F.col("freq") / num_buyers).alias("support"),
        )
    )


def _extend_sequences(projections: DataFrame) -> DataFrame:
    """Extend each ``categories`` prefix with the earliest occurrence of each category in its ``later`` suffix."""
    suffix = F.col("later")
    return (
        projections.withColumn("next", F.explode(F.array_distinct("later.category")))
        .withColumn(
            "reached",
            suffix[F.array_position("later.category", F.col("next")) - 1]["event_date"],
        )
        .select(
            F.array_append("categories", F.col("next")).alias("categories"),
            F.filter(
                suffix, lambda purchase: purchase["event_date"] > F.col("reached")
            ).alias("later"),
        )
    )


def mine_category_sequences(
    events: DataFrame, min_support: Fraction = SEQUENCE_SUPPORT
) -> DataFrame:
    """Find sequences of two or more categories purchased on increasing dates by at least ``min_support`` of buyers.

    Each iteration extends the frequent prefixes by one category. Each row holds a prefix and the buyer's remaining
    purchases, so only the counts are shuffled as long as the number of frequent sequences is small.
    """
    checkpoints = IterationCheckpoints()
    projections = checkpoints.store(
        events.where(is_behavior(BUY))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("event_date", "category"))).alias(
                "later"
            )
        )
        .select(F.array().cast("array<string>").alias("categories"), "later")
    )
    num_buyers = projections.count()
    frequent_by_length = []
    while True:
        candidates = _extend_sequences(projections)
        counts = candidates.groupBy("categories").agg(row_count().alias("buyers"))
        frequent_by_length.append(
            materialize(
                counts.where(
                    F.col("buyers") >= _min_support_count(min_support, num_buyers)
                )
            )
        )
        if frequent_by_length[-1].isEmpty():
            break
        projections = checkpoints.store(
            skew_join(
                candidates.where(F.size("later") > 0),
                frequent_by_length[-1],
                ["categories"],
                "left_semi",
            )
        )
    sequences = reduce(DataFrame.union, frequent_by_length).where(
        F.size("categories") > 1
    )
    return sequences.withColumn("support", F.col("buyers") / num_buyers)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories frequently purchased by the same buyer."""
    return mine_category_sets(load_events(spark, data_dir, BUY))


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category purchase sequences for planning follow-up offers."""
    return mine_category_sequences(load_events(spark, data_dir, BUY))
