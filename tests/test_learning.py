"""Tests for the ML models: holdout accuracy, data leakage, and recovery of known structure in synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Container

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartlens.learning import demand, embeddings, propensity, recommendations, segments
from cartlens.learning.holdout import split_train_test
from cartlens.plans.browsing import browsed_together
from cartlens.sources.tables import load_events
from tests import awkward
from tests.support import (
    DAY,
    action,
    data_dir,
    events_of,
    rows_of,
    select_from_events,
    sorted_rows,
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def clustered_view_rows(
    clusters: str = "abc", items_per_cluster: int = 8
) -> list[tuple]:
    """Generate views where each user mostly browses one item cluster, plus one view of an isolated item."""
    rng = random.Random(0)
    rows = [action(0, "loner", "z0")]
    for user in range(60):
        for step in range(20):
            cluster = (
                rng.choice(clusters)
                if rng.random() < 0.03
                else clusters[user % len(clusters)]
            )
            item = f"{cluster}{rng.randrange(items_per_cluster)}"
            rows.append(
                action(
                    step,
                    f"u{user}",
                    item,
                    category="misfiled" if item == "a3" else cluster,
                )
            )
    return rows


def items_per_user(tables_dir: str, in_test_week: bool) -> dict[str, set[str]]:
    query = f"""
        SELECT user_id, list(item_id) FROM clean_log
        WHERE (event_date > (SELECT max(event_date) FROM clean_log) - 7) = {in_test_week} GROUP BY user_id"""
    return {user: set(items) for user, items in select_from_events(query, tables_dir)}


def test_recommendations_are_unseen_personalized_and_competitive_with_popularity_baseline(
    spark, shop_tables
):
    seen = items_per_user(shop_tables, False)
    holdout = items_per_user(shop_tables, True)
    popularity = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    relevant = {
        user: new
        for user in seen
        if (new := (holdout.get(user, set()) - seen[user]) & popularity.keys())
    }
    recs = defaultdict(list)
    for user, _, item, _ in sorted_rows(
        recommendations.item_recommendations(spark, shop_tables)
    ):
        recs[user].append(item)

    def count_hits(recommender, k: int) -> int:
        return sum(
            not new.isdisjoint(recommender(user)[:k]) for user, new in relevant.items()
        )

    def baseline_recs(user: str) -> list[str]:
        return [item for item in popular_items if item not in seen[user]][:10]

    for user, items in seen.items():
        assert (
            len(recs[user])
            == len((set(recs[user]) & popularity.keys()) - items)
            == len(baseline_recs(user))
        )
    assert sum(recs[user] != baseline_recs(user) for user in seen) > len(seen) / 2
    assert count_hits(recs.get, 10) >= 0.9 * count_hits(baseline_recs, 10)
    assert sorted_rows(
        recommendations.recommendation_hit_rates(spark, shop_tables).drop("hit_rate")
    ) == [(k, len(relevant), count_hits(recs.get, k)) for k in range(1, 11)]


def test_recommendations_match_brute_force_scoring(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 4)
    rng = random.Random(1)
    items = [f"{category}{i}" for category in "abc" for i in range(9)]
    seen = {
        f"u{size}-{i}": set(rng.sample(items, size))
        for size in (1, 2, 9, 20, 25, 27)
        for i in range(3)
    }
    item_counts = Counter(item for seen_items in seen.values() for item in seen_items)
    category_counts = Counter(item[0] for item in item_counts.elements())

    def score(user: str, item: str) -> float:
        category_affinity = (
            sum(seen_item[0] == item[0] for seen_item in seen[user])
            / category_counts[item[0]]
        )
        return item_counts[item] * (
            category_affinity + recommendations.SHOP_PRIOR / item_counts.total()
        )

    history = events_of(
        spark,
        [
            action(0, user, item, category=item[0])
            for user in seen
            for item in seen[user]
        ],
    )
    actual = sorted_rows(recommendations.recommend(history, limit=5))
    for user in seen:
        expected = sorted(
            (score(user, item) for item in items if item not in seen[user]),
            reverse=True,
        )[:5]
        assert [row[3] for row in actual if row[0] == user] == pytest.approx(expected)
        assert [
            score(user, row[2]) for row in actual if row[0] == user
        ] == pytest.approx(expected)


def test_propensity_is_calibrated_and_beats_order_count_baseline(spark):
    users = propensity.purchase_propensity(spark, data_dir("sf0.1")).toPandas()
    assert users.probability.between(0, 1).all()
    assert abs(users.probability.mean() - users.bought.mean()) < 0.05
    assert area_under_curve(users.probability, users.bought) > area_under_curve(
        users.earlier_orders, users.bought
    )


@pytest.mark.parametrize("dates, training_weeks", [(13, 3), (40, None)])
def test_propensity_trains_on_short_and_full_history(
    spark, recwarn, dates, training_weeks
):
    """Only users with a favourite event go on to buy, a signal that a fixed heuristic would miss."""
    rng = random.Random(0)
    rows = [
        action(0, f"u{user}", behavior="fav" if user % 2 else "pv")
        for user in range(300)
    ]
    purchase_days = (day for day in range(1, dates) for _ in range(30))
    rows += [
        action(day * DAY, f"u{rng.randrange(1, 300, 2)}", behavior="buy")
        for day in purchase_days
    ]
    users = propensity.predict_purchase_propensity(
        events_of(spark, rows), training_weeks
    ).toPandas()
    assert not [warning for warning in recwarn if "own pace" in str(warning.message)]
    assert area_under_curve(users.probability, users.bought) > 0.85


def test_propensity_warns_without_training_data(spark):
    events = events_of(
        spark,
        [action(0, "buyer", behavior="buy"), action(0, "browser"), action(7 * DAY)],
    )
    with pytest.warns(UserWarning, match="own pace"):
        probabilities = dict(
            rows_of(
                propensity.predict_purchase_propensity(events).select(
                    "user_id", "probability"
                )
            )
        )
    assert 0 < probabilities["browser"] < probabilities["buyer"] < 1


def test_propensity_runs_in_session_with_observed_metrics(spark):
    # Once a session has used an Observation, Spark can no longer serialize its fitted models for tasks.
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    events = events_of(session, awkward.log_rows(600, seed=6, days=list(range(46))))
    assert all(
        0 < probability < 1
        for *_, probability in rows_of(propensity.predict_purchase_propensity(events))
    )


def test_forecast_beats_seasonal_naive_baseline(spark):
    daily = demand.category_gmv_forecast(spark, data_dir("sf0.1")).toPandas()
    assert (daily.groupby("category").size() == 7).all() and (
        daily.forecast_gmv >= 0
    ).all()
    assert (daily.gmv - daily.forecast_gmv).abs().sum() < (
        daily.gmv - daily.previous_gmv
    ).abs().sum()


def weekly_sales(num_days: int, noise: float, growth: float = 0.0) -> list[tuple]:
    """Generate daily sales with weekly seasonality: three categories peak at weekends and one on Mondays."""
    rng = random.Random(num_days)
    peak_days = {"a": (5, 6), "b": (5, 6), "c": (5, 6), "d": (0,)}

    def price(day: int, category: str) -> float:
        return (1000 if day % 7 in peak_days[category] else 100) * math.exp(
            growth * day + rng.gauss(0, noise)
        )

    sales = ((day, category) for day in range(num_days) for category in peak_days)
    return [
        action(day * DAY, behavior="buy", category=category, price=price(day, category))
        for day, category in sales
    ]


@pytest.mark.parametrize("dates", [15, 27, 63, 200])
@pytest.mark.parametrize("noise, growth", [(0, 0), (0.2, 0), (0.05, 0.04)])
def test_forecast_error_is_bounded_across_history_lengths(spark, dates, noise, growth):
    daily = demand.forecast_sales(
        events_of(spark, weekly_sales(dates, noise, growth))
    ).toPandas()
    assert (daily.gmv - daily.forecast_gmv).abs().sum() <= 1.25 * (
        daily.gmv - daily.previous_gmv
    ).abs().sum()


def test_forecast_training_includes_oldest_dates(spark):
    log = weekly_sales(100, noise=0.2)
    with_full_history, without_first_week = (
        demand.forecast_sales(events_of(spark, rows)) for rows in (log, log[28:])
    )
    assert sorted_rows(with_full_history) != sorted_rows(without_first_week)


@pytest.mark.parametrize(
    "predict",
    [
        lambda events: propensity.predict_purchase_propensity(events).select(
            "user_id", "probability"
        ),
        lambda events: demand.forecast_sales(events).select(
            "category", "event_date", "forecast_gmv"
        ),
        lambda events: recommendations.recommend(split_train_test(events)[0]),
    ],
    ids=["propensity", "forecast", "recommendations"],
)
def test_holdout_week_does_not_leak_into_predictions(spark, predict):
    log = awkward.log_rows(600, seed=6, days=list(range(46)))
    holdout_outliers = [
        action(day * DAY, f"u{day % 20}", "i3", "buy", price=1e6)
        for day in range(39, 46)
    ] * 9
    baseline, with_outliers = (
        sorted_rows(predict(events_of(spark, rows)))
        for rows in (log, log + holdout_outliers)
    )
    assert baseline and [row[:-1] for row in baseline] == [
        row[:-1] for row in with_outliers
    ]
    assert [row[-1] for row in baseline] == pytest.approx(
        [row[-1] for row in with_outliers], rel=1e-3
    )


def spread(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the centroid of each non-empty cluster."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, request, tables):
    users = segments.user_segments(spark, request.getfixturevalue(tables)).toPandas()
    points = np.log1p(users[list(segments.ACTION_COUNTS)].to_numpy())
    labels = users.segment.to_numpy()

    def kmeans_inertia(seed: int) -> float:
        assignments = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            assignments = spread(points, assignments).argmin(axis=1)
        return spread(points, assignments).min(axis=1).sum()

    distances = spread(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 1.2 * min(
        map(kmeans_inertia, range(20))
    )


def test_few_distinct_profiles_get_separate_segments_ordered_by_activity(spark):
    rows = [action(0, "busy")] * 5 + [
        action(0, "calm"),
        action(0, "calm too"),
        action(0, "idle", behavior="share"),
    ]
    actual = dict(
        rows_of(
            segments.segment_users(events_of(spark, rows)).select("user_id", "segment")
        )
    )
    assert actual == {"idle": 0, "calm": 1, "calm too": 1, "busy": 2}


def test_communities_recover_clusters_and_detect_miscategorized_item(
    spark, as_if_large
):
    items = rows_of(browsed_together(events_of(spark, clustered_view_rows())))
    assert len(items) == 25
    assert {(item[0], community, size) for item, community, size, *_ in items} == {
        ("a", "a0", 8),
        ("b", "b0", 8),
        ("c", "c0", 8),
        ("z", "z0", 1),
    }
    assert [
        item
        for item, *_, category, dominant_category in items
        if category != dominant_category
    ] == ["a3"]


def transitions_in_test_week(tables_dir: str, items: Container[str]) -> list[tuple]:
    """Return pairs of different ``items`` viewed consecutively within a session in the holdout week."""
    query = """
        SELECT item_id, lead(item_id) OVER visit AS next_item FROM clean_log
        WHERE behavior = 'pv' AND event_date > (SELECT max(event_date) FROM clean_log) - 7
        WINDOW visit AS (PARTITION BY user_id ORDER BY event_ts, item_id)
        QUALIFY next_item <> item_id AND epoch(lead(event_ts) OVER visit) - epoch(event_ts) <= 1800
        ORDER BY ALL"""
    return [
        pair
        for pair in select_from_events(query, tables_dir)
        if all(item in items for item in pair)
    ]


def test_communities_have_higher_holdout_modularity_than_categories(spark, shop_tables):
    train_df, _ = split_train_test(load_events(spark, shop_tables))
    items = browsed_together(train_df).toPandas().set_index("item_id")
    transitions = transitions_in_test_week(shop_tables, items.index)

    def modularity(labels: pd.Series) -> float:
        volumes = Counter(labels[item] for pair in transitions for item in pair)
        internal_fraction = np.mean(
            [labels[item] == labels[next_item] for item, next_item in transitions]
        )
        return internal_fraction - sum(
            (volume / volumes.total()) ** 2 for volume in volumes.values()
        )

    assert modularity(items.community_id) > modularity(items.category)


def test_embeddings_rank_holdout_next_item_above_popularity_matched_negative(
    spark, shop_tables
):
    train_df, _ = split_train_test(load_events(spark, shop_tables))
    vectors = dict(rows_of(embeddings.embed_items(train_df)))
    transitions = transitions_in_test_week(shop_tables, vectors)
    anchors, positives = (
        np.array([vectors[item] for item in items]) for items in zip(*transitions)
    )
    negatives = np.random.default_rng(0).permutation(positives)
    assert (
        (anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1)
    ).mean() > 0.75


def test_nearest_embedding_is_in_same_cluster(spark):
    items, vectors = zip(
        *sorted_rows(
            embeddings.embed_items(
                events_of(spark, clustered_view_rows()), dimensions=4
            )
        )
    )
    similarities = np.array(vectors) @ np.array(vectors).T
    assert len(items) == 25 and np.allclose(np.diag(similarities), 1, atol=1e-5)
    nearest = (similarities - 2 * np.eye(len(items))).argmax(axis=1)
    assert [
        item
        for item, neighbor_idx in zip(items, nearest)
        if items[neighbor_idx][0] != item[0]
    ] == ["z0"]


@pytest.mark.parametrize("learn", [browsed_together, embeddings.embed_items])
def test_edge_case_log_yields_one_row_per_viewed_item(spark, learn):
    events = events_of(spark, awkward.log_rows(400, seed=7))
    viewed_items = events.where("behavior = 'pv'").select("item_id").distinct()
    assert sorted_rows(learn(events).dropna().select("item_id")) == sorted_rows(
        viewed_items
    )
