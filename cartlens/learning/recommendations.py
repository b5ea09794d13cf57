"""Top-N recommendations of unseen items, ranked by each user's predicted affinity.

The model is a count-based mixture. An item's score combines the user's preference for its category with the
item's popularity within that category. Preferences are smoothed towards the global distribution to avoid
overfitting short histories.

Items within a category rank the same for all users. A user's best candidates are therefore the top unseen
items in the categories they have interacted with and in the global ranking, which gives an exact top ten
without a user-item cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count, sum_columns
from cartlens.functions.times import floor_div
from cartlens.learning.holdout import split_train_test
from cartlens.operators.ordered import group_sum, row_number, scan_in_order
from cartlens.operators.ranking import top_per_group
from cartlens.operators.skew import skew_join
from cartlens.scratch import materialize
from cartlens.sources.tables import load_events

NUM_RECOMMENDATIONS = 10
# Weight of the global prior, as a pseudo-count of items in the user's history.
SHOP_PRIOR = 20
# Paginate rankings to bound the collect_list size for users who have seen much of the catalogue.
PLACES_PER_PAGE = 10_000

# Key of the global ranking. Category ranking keys are prefixed to avoid colliding with it.
_SHOP = "shop"


def _rank_items_by_popularity(known: DataFrame) -> DataFrame:
    """Rank items by ``users``, giving each a zero-based ``place`` in its category ``list`` and the global one.

    ``pull`` is the item's share of the list's total ``users``. Each item gets the category most users saw it in.
    """
    items = (
        known.groupBy("item_id", "category")
        .agg(row_count().alias("users"))
        .groupBy("item_id")
        .agg(
            F.max(F.struct("users", "category"))["category"].alias("category"),
            *sum_columns("users"),
        )
    )
    entries = items.select(
        F.explode(
            F.array(F.lit(_SHOP), F.concat(F.lit("category "), "category"))
        ).alias("list"),
        (-F.col("users")).alias("fewer_users"),
        "item_id",
        "users",
    )
    ranked = scan_in_order(
        entries,
        ["list"],
        ["fewer_users", "item_id"],
        number=row_number(),
        total=group_sum(F.col("users")),
    )
    position = F.col("number") - 1
    popularity = F.col("users") / F.col("total")
    return materialize(
        ranked.select(
            "list",
            position.alias("place"),
            "item_id",
            "users",
            popularity.alias("pull"),
        )
    )


def _first_unseen_positions(seen_positions: DataFrame, limit: int) -> DataFrame:
    """Return at least the first ``limit`` unseen positions per user and list, with the seen count as ``taken``."""
    group_keys = ["user_id", "list"]
    pages = materialize(
        seen_positions.groupBy(
            *group_keys, floor_div(F.col("place"), PLACES_PER_PAGE).alias("page")
        ).agg(F.collect_list("place").alias("places"), row_count().alias("taken"))
    )
    # Scanning up to this page finds enough unseen positions even if all seen items rank first.
    last_page = floor_div(F.col("taken") + limit - 1, PLACES_PER_PAGE)
    seen_in_page = F.coalesce("places", F.array())
    page_start = F.col("page") * PLACES_PER_PAGE
    candidate_positions = F.sequence(
        page_start,
        page_start + F.least(F.size(seen_in_page) + limit, F.lit(PLACES_PER_PAGE)) - 1,
    )
    return (
        pages.groupBy(*group_keys)
        .agg(*sum_columns("taken"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), last_page)))
        .join(pages.drop("taken"), [*group_keys, "page"], "left")
        .select(
            *group_keys,
            "taken",
            F.explode(
                F.slice(F.array_except(candidate_positions, seen_in_page), 1, limit)
            ).alias("place"),
        )
    )


def recommend(history: DataFrame, limit: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top ``limit`` unseen items per user, drawing both users and items from ``history``."""
    interactions = materialize(
        history.groupBy("user_id", "item_id").agg(F.min("category").alias("category"))
    )
    rankings = _rank_items_by_popularity(interactions)
    seen_positions = skew_join(
        interactions.drop("category"),
        rankings.select("item_id", "list", "place"),
        ["item_id"],
    )
    unseen_positions = materialize(_first_unseen_positions(seen_positions, limit))

    category_score = F.when(
        F.col("list") != _SHOP, F.col("taken") * F.col("pull")
    ).otherwise(0.0)
    prior_score = F.col("users") * (SHOP_PRIOR / max(interactions.count(), 1))
    candidates = skew_join(unseen_positions, rankings, ["list", "place"]).select(
        "user_id", "item_id", (category_score + prior_score).alias("score")
    )
    # An item can come from both its category ranking and the global one; the category row has the full score.
    sort_order = [F.desc("score"), "item_id"]
    top_candidates = top_per_group(
        candidates, ["user_id"], sort_order, 2 * limit, "offer_rank"
    )
    deduplicated = top_candidates.groupBy("user_id", "item_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["user_id"], sort_order, limit, "item_rank")
    return ranked.select("user_id", "item_rank", "item_id", "score")


def hit_rate_at_k(
    recommendations: DataFrame, history: DataFrame, test_events: DataFrame
) -> DataFrame:
    """Compute, for each k, the share of test users who interact with a top-k recommendation in ``test_events``.

    Test users are users in ``history`` who later interact with an item from ``history`` that they had not seen.
    """
    join_keys = ["user_id", "item_id"]
    seen_pairs = materialize(history.select(*join_keys).distinct())
    new_pairs = materialize(
        test_events.select(*join_keys)
        .distinct()
        .join(seen_pairs, join_keys, "left_anti")
    )
    eligible_pairs = skew_join(
        new_pairs, seen_pairs.select("item_id").distinct(), ["item_id"], "left_semi"
    )
    num_test_users = (
        eligible_pairs.select("user_id")
        .distinct()
        .intersect(seen_pairs.select("user_id").distinct())
        .count()
    )

    first_hits = (
        recommendations.join(new_pairs, join_keys)
        .groupBy("user_id")
        .agg(F.min("item_rank").alias("item_rank"))
    )
    # There is only one row per rank, so an unpartitioned window is safe for the cumulative sum.
    hits = F.coalesce(F.sum("count").over(Window.orderBy("item_rank")), F.lit(0))
    return (
        recommendations.select("item_rank")
        .distinct()
        .join(first_hits.groupBy("item_rank").count(), "item_rank", "left")
        .select(
            "item_rank",
            F.lit(num_test_users).cast("long"),
            hits,
            F.try_divide(hits, F.lit(num_test_users)),
        )
        .toDF("list_length", "test_users", "hits", "hit_rate")
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, holding out the last week of the log for evaluation."""
    history, _ = split_train_test(load_events(spark, data_dir))
    return recommend(history)


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommendation hit rates on the last week of the log, to tune list length and monitor model decay."""
    history, test_events = split_train_test(load_events(spark, data_dir))
    return hit_rate_at_k(materialize(recommend(history)), history, test_events)
