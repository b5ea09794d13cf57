"""Jaccard set similarity self-join that avoids comparing every pair of sets with a common item.

Candidates are generated by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) and pruned with bitmap signatures (Sandes et al., "Bitmap Filter", 2020). Neither
filter produces false negatives, and the remaining candidates are verified with an exact overlap count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.operators.ordered import row_number, scan_in_order
from cartlens.operators.skew import Salt, skew_join, tiled_join
from cartlens.scratch import materialize

_SIGNATURE_WORDS = [f"word{i}" for i in range(6)]


def _ratio_at_least(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _signature() -> list[Column]:
    """Return the aggregate expressions for a set's XOR bitmap signature.

    Each item flips one bit, so the Hamming distance is a lower bound on the number of differing items.
    """
    bit_index = F.pmod(F.xxhash64("item"), F.lit(64 * len(_SIGNATURE_WORDS))).cast(
        "int"
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return [
        F.bit_xor(F.when(F.floor(bit_index / 64) == i, bit_mask).otherwise(0)).alias(
            word
        )
        for i, word in enumerate(_SIGNATURE_WORDS)
    ]


def _prefixes(
    members: DataFrame, owner_salt: Salt, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return each set's prefix: its least frequent items, at least one of which any similar set must contain.

    ``rest`` is the suffix length, including the current item. Frequent items sort last and are mostly pruned.
    """
    set_stats = members.groupBy("owner").agg(row_count().alias("size"), *_signature())
    item_counts = members.groupBy("item").agg(row_count().alias("holders"))
    # Items unique to one set cannot match. They would sort first, so dropping them does not affect ``rest``.
    shared_members = skew_join(
        members, item_counts.where(F.col("holders") > 1), ["item"]
    )
    ranked = scan_in_order(
        shared_members.withColumn("rarity", -F.col("holders")),
        ["owner"],
        ["rarity", "item"],
        rest=row_number(),
    )
    return (
        owner_salt.join(ranked, set_stats.where(F.col("size") >= min_size))
        .where(_ratio_at_least(F.col("rest"), F.col("size"), threshold))
        .select("item", "owner", "size", "rest", *_SIGNATURE_WORDS)
    )


def similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return pairs ``owner`` < ``other`` with a Jaccard index of at least ``threshold``, and their ``shared`` count.

    ``members`` must be a materialized table of distinct (``owner``, ``item``) rows. Sets smaller than
    ``min_size`` are excluded.
    """
    owner_salt = Salt.for_lookups(members, ["owner"])
    prefixes = materialize(_prefixes(members, owner_salt, threshold, min_size))

    # The Jaccard index meets the threshold if and only if overlap / (size + other_size) is at least this ratio.
    min_overlap_ratio = threshold / (1 + threshold)
    size = F.col("size")
    other_size = F.col("other_size")
    total_size = size + other_size
    larger = prefixes.toDF(
        "item", "other", *(f"other_{name}" for name in prefixes.columns[2:])
    )
    smaller = prefixes.where(
        _ratio_at_least(F.col("rest"), 2 * size, min_overlap_ratio)
    )
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"other_{word}")))
        for word in _SIGNATURE_WORDS
    )
    candidates = (
        tiled_join(larger, smaller, ["item"])
        .where(
            (size < other_size)
            | ((size == other_size) & (F.col("owner") < F.col("other")))
        )
        .where(
            _ratio_at_least(
                F.least("rest", "other_rest"), total_size, min_overlap_ratio
            )
        )
        .where(
            _ratio_at_least(
                total_size - hamming_distance, 2 * total_size, min_overlap_ratio
            )
        )
        .select("owner", "other", total_size.alias("sizes"))
        .distinct()
    )

    overlap = F.col("shared")
    return (
        owner_salt.join(members, materialize(candidates))
        .join(
            members.withColumnRenamed("owner", "other"), ["other", "item"], "left_semi"
        )
        .groupBy("owner", "other", "sizes")
        .agg(row_count().alias("shared"))
        .where(_ratio_at_least(overlap, F.col("sizes"), min_overlap_ratio))
        .select(
            F.least("owner", "other").alias("owner"),
            F.greatest("owner", "other").alias("other"),
            overlap,
            (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
        )
    )
