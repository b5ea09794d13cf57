"""Exact co-occurrence of items in groups, such as baskets, without enumerating every pair in every group.

The operators take ``memberships``, a materialized table of distinct (``group``, ``item``) rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.operators.graph import symmetrize
from cartlens.operators.ranking import top_per_group
from cartlens.operators.skew import Salt, skew_join, tiled_join
from cartlens.scratch import materialize

# Groups with more items than this count as large. Their item pairs are not enumerated unless the result requires it.
LARGE_GROUP = 64


def repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Return each unordered pair (``item``, ``other``) that shares at least two groups, with the ``shared`` count.

    Uses prefix filtering: the smaller of two shared groups cannot be either item's largest, so each item's largest
    group is excluded from candidate generation. A group that is the largest for all its items therefore generates
    no pairs. This misses at most one shared group per pair, which a final lookup recovers.
    """
    group_sizes = (
        memberships.groupBy("group")
        .agg(row_count().alias("size"))
        .where(F.col("size") > 1)
    )
    with_sizes = materialize(skew_join(memberships, group_sizes, ["group"]))
    largest_groups = with_sizes.groupBy("item").agg(
        F.max(F.struct("size", "group")).alias("largest")
    )
    prefixes = materialize(
        skew_join(with_sizes, largest_groups, ["item"])
        .where(F.col("group") != F.col("largest.group"))
        .select("group", "item", "largest")
    )

    # Order each pair by largest group, so only the first item's largest group can have been missed.
    largest = F.col("largest")
    other_largest = F.col("other_largest")
    is_ordered = (largest < other_largest) | (
        (largest == other_largest) & (F.col("item") < F.col("other"))
    )
    candidates = (
        tiled_join(
            prefixes, prefixes.toDF("group", "other", "other_largest"), ["group"]
        )
        .where(is_ordered)
        .groupBy("item", "other", F.col("largest.group").alias("group"))
        .agg(row_count().alias("shared"))
    )
    membership_lookup = with_sizes.select(
        "group", F.col("item").alias("other"), F.lit(1).alias("missed")
    )
    return (
        candidates.join(membership_lookup, ["group", "other"], "left")
        .select(
            "item",
            "other",
            (F.col("shared") + F.coalesce("missed", F.lit(0))).alias("shared"),
        )
        .where(F.col("shared") > 1)
    )


def repeated_pairs_with_counts(memberships: DataFrame) -> DataFrame:
    """Return ``repeated_pairs`` in both directions, with the group counts ``item_groups`` and ``other_groups``."""
    pairs = materialize(symmetrize(repeated_pairs(memberships), "item", "other"))
    item_counts = memberships.groupBy("item").count()
    item_salt = Salt.for_lookups(pairs, ["item"])
    with_item_counts = item_salt.join(pairs, item_counts.toDF("item", "item_groups"))
    return item_salt.on("other").join(
        with_item_counts, item_counts.toDF("other", "other_groups")
    )


@dataclass(frozen=True)
class _EquivalenceClasses:
    """Classes of items that belong to exactly the same large groups and are interchangeable within them.

    ``items`` maps each ``item`` in a large group to its class id (``kind``, the smallest item in the class) and
    its ``large_groups`` count. ``large`` holds the large-group memberships of the class representatives, and
    ``small`` holds the small-group memberships. All three are backed by materialized tables.
    """

    items: DataFrame
    large: DataFrame
    small: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> _EquivalenceClasses:
        group_sizes = (
            memberships.groupBy("group")
            .agg(row_count().alias("size"))
            .where(F.col("size") > 1)
        )
        with_sizes = materialize(skew_join(memberships, group_sizes, ["group"]))
        is_large = F.col("size") > LARGE_GROUP
        # Sum hashes to fingerprint each item's set of groups without collecting it.
        keys = ["sum_1", "sum_2"]
        hash_sums = (
            F.sum(F.xxhash64(F.lit(key), "group").cast("decimal(20)")).alias(key)
            for key in keys
        )
        fingerprints = materialize(
            with_sizes.where(is_large)
            .groupBy("item")
            .agg(row_count().alias("large_groups"), *hash_sums)
        )
        items = materialize(
            skew_join(
                fingerprints,
                fingerprints.groupBy(*keys).agg(F.min("item").alias("kind")),
                keys,
            ).drop(*keys)
        )
        large = skew_join(
            with_sizes.where(is_large),
            items.where(F.col("item") == F.col("kind")),
            ["item"],
            "left_semi",
        )
        return cls(
            items,
            materialize(large.select("group", "item")),
            with_sizes.where(~is_large).select("group", "item"),
        )

    def pairs_of_small_groups(self) -> DataFrame:
        """Return the ``repeated_pairs`` whose items share at least one small group."""
        cooccurrences = tiled_join(
            self.small, self.small.toDF("group", "other"), ["group"]
        ).where(F.col("item") < F.col("other"))
        pairs = small_counts = materialize(
            cooccurrences.groupBy("item", "other").agg(row_count().alias("in_small"))
        )
        for item_col, class_col in (("item", "kind"), ("other", "other_kind")):
            item_classes = self.items.select(
                "item", F.struct("large_groups", "kind")
            ).toDF(item_col, class_col)
            pairs = Salt.for_lookups(small_counts, [item_col]).join(
                pairs, item_classes, "left"
            )
        # Expand the class with fewer groups, then check each group against the other class.
        class_pair = F.when(
            F.col("kind").isNotNull() & F.col("other_kind").isNotNull(),
            F.array("kind", "other_kind"),
        )
        pairs = materialize(
            pairs.select(
                "item",
                "other",
                "in_small",
                F.sort_array(class_pair)["kind"].alias("kinds"),
            )
        )

        class_pairs = (
            pairs.select("kinds")
            .dropna()
            .distinct()
            .withColumn("item", F.col("kinds")[0])
        )
        candidate_groups = tiled_join(class_pairs, self.large, ["item"]).withColumn(
            "item", F.col("kinds")[1]
        )
        shared_groups = skew_join(
            materialize(candidate_groups), self.large, ["group", "item"], "left_semi"
        )
        large_counts = materialize(
            shared_groups.groupBy("kinds").agg(row_count().alias("in_large"))
        )
        shared = (F.col("in_small") + F.coalesce("in_large", F.lit(0))).alias("shared")
        return (
            skew_join(pairs, large_counts, ["kinds"], "left")
            .select("item", "other", shared)
            .where(F.col("shared") > 1)
        )


def spanning_pairs(memberships: DataFrame) -> DataFrame:
    """Return a subset of ``repeated_pairs`` with the same connectivity, avoiding all-pairs joins within a class."""
    classes = _EquivalenceClasses.of(memberships)
    class_edges = classes.items.where(
        (F.col("large_groups") > 1) & (F.col("item") != F.col("kind"))
    ).select("item", "kind")
    return (
        classes.pairs_of_small_groups()
        .union(repeated_pairs(classes.large))
        .drop("shared")
        .union(class_edges)
    )


def nearest_neighbors(memberships: DataFrame, limit: int) -> DataFrame:
    """Return each item's exact top ``limit`` neighbors by cosine similarity of groups, breaking ties by ``other``.

    For a fixed number of shared groups, a less frequent neighbor always scores higher. Candidates that share only
    one group can therefore be pruned to that group's ``limit`` + 1 least frequent items, and those that share only
    large groups to the same number per equivalence class. All pairs are enumerated only within small groups.
    """
    item_counts = materialize(
        memberships.groupBy("item").agg(row_count().alias("item_groups"))
    )
    # A single division of integers gives equal cosines identical sort keys; a square root would add rounding error.
    similarity_order = [
        (F.col("shared") * F.col("shared") / F.col("other_groups")).desc(),
        "other",
    ]

    def select_least_frequent(df: DataFrame, key: str) -> DataFrame:
        least_frequent = top_per_group(
            df, [key], ["item_groups", "item"], limit + 1, "place"
        )
        return least_frequent.select(
            key,
            F.col("item").alias("other"),
            F.col("item_groups").alias("other_groups"),
        )

    with_counts = materialize(skew_join(memberships, item_counts, ["item"]))
    single_group_pairs = skew_join(
        memberships, select_least_frequent(with_counts, "group"), ["group"]
    ).withColumn("shared", F.lit(1))

    classes = _EquivalenceClasses.of(memberships)
    pairs = materialize(symmetrize(classes.pairs_of_small_groups(), "item", "other"))
    small_group_pairs = skew_join(
        pairs, item_counts.toDF("other", "other_groups"), ["other"]
    )

    self_pairs = classes.items.where(
        (F.col("large_groups") > 1) & (F.col("item") == F.col("kind"))
    )
    class_pairs = symmetrize(repeated_pairs(classes.large), "item", "other").toDF(
        "seeker", "kind", "shared"
    )
    class_pairs = materialize(
        class_pairs.union(self_pairs.select("item", "kind", "large_groups"))
    )
    class_candidates = skew_join(
        class_pairs,
        select_least_frequent(classes.items.join(item_counts, "item"), "kind"),
        ["kind"],
    ).drop("kind")
    class_neighbors = top_per_group(
        class_candidates, ["seeker"], similarity_order, limit + 1, "place"
    ).withColumnRenamed("seeker", "kind")
    large_group_pairs = skew_join(classes.items, materialize(class_neighbors), ["kind"])

    keys = ["item", "other", "other_groups"]
    candidate_dfs = (
        df.select(*keys, "shared")
        for df in (single_group_pairs, small_group_pairs, large_group_pairs)
    )
    candidates = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy(*keys)
        .agg(F.max("shared").alias("shared"))
    )
    neighbors = top_per_group(
        candidates.where(F.col("item") != F.col("other")),
        ["item"],
        similarity_order,
        limit,
        "rank",
    )
    cosine = F.col("shared") / F.sqrt(
        F.col("item_groups").cast("double") * F.col("other_groups")
    )
    return neighbors.join(item_counts, "item").select(
        "item", "rank", "other", "shared", cosine.alias("cosine")
    )
