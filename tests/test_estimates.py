"""Test that sketches and samples match exact results within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from cartlens.plans import estimates
from cartlens.sources.tables import load_events
from tests.support import data_dir, rows_of, select_from_events, sorted_rows


@pytest.fixture(params=["large", "awkward"])
def tables(request, awkward_tables) -> str:
    return data_dir("sf0.1") if request.param == "large" else awkward_tables


def by_key(rows: list[tuple]) -> dict[tuple, int]:
    return {row[:-1]: row[-1] for row in rows}


def assert_close(estimated: dict[tuple, int], exact: dict[tuple, int]) -> None:
    assert estimated.keys() == exact.keys()
    assert [
        key
        for key, count in exact.items()
        if abs(estimated[key] - count) > max(2, 0.05 * count)
    ] == []


def test_approx_distinct_users_within_tolerance(spark, tables):
    group_keys = dict(
        overall="'all'",
        daily="event_date",
        category="category",
        province="province",
        item="item_id",
    )
    sql = " UNION ALL ".join(
        f"SELECT '{name}', {key}::VARCHAR, count(DISTINCT user_id) FROM clean_log GROUP BY 2"
        for name, key in group_keys.items()
    )
    assert_close(
        by_key(rows_of(estimates.approx_uv_reports(spark, tables))),
        by_key(select_from_events(sql, tables)),
    )


def test_sketch_rollup_users_per_period_within_tolerance(spark, tables):
    sql = """
        SELECT grain, date_trunc(grain, event_date)::DATE AS start, category, count(DISTINCT user_id)
        FROM clean_log, unnest(['week', 'month']) grains(grain)
        GROUP BY grain, start, ROLLUP (category)"""
    assert_close(
        by_key(rows_of(estimates.uv_sketch_rollup(spark, tables))),
        by_key(select_from_events(sql, tables)),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    sql = """
        SELECT category, list(pay_amount ORDER BY pay_amount)
        FROM clean_log WHERE behavior = 'buy' AND isfinite(pay_amount) GROUP BY category"""
    values_by_category = dict(select_from_events(sql, tables))
    quantiles = rows_of(estimates.approx_order_value_quantiles(spark, tables))

    assert len(quantiles) == len(values_by_category) * len(estimates.QUANTILE_PERCENTS)
    for category, percent, order_count, value in quantiles:
        values = values_by_category[category]
        tol = 0.005 * order_count + 1
        assert order_count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tol
            <= order_count * percent / 100
            <= bisect_right(values, value) + tol
        )


def test_approx_heavy_hitters_within_tolerance(spark, tables):
    sql = """
        SELECT 'item', item_id, count(*) FROM clean_log WHERE behavior = 'pv' GROUP BY 2
        UNION ALL SELECT 'user', user_id, count(*) FROM clean_log WHERE behavior = 'pv' GROUP BY 2"""
    views = by_key(select_from_events(sql, tables))
    total = sum(views.values()) // 2
    heavy_hitters = {
        row[:2]: row[2:]
        for row in rows_of(estimates.approx_heavy_hitters(spark, tables))
    }

    assert {
        key for key, count in views.items() if count >= 0.002 * total
    } <= heavy_hitters.keys()
    for key, (estimate, total_pv) in heavy_hitters.items():
        assert (
            total_pv == total
            and views[key] >= 0.001 * total
            and abs(estimate - views[key]) <= 0.001 * total
        )


def test_sample_contains_full_history_for_ten_percent_of_users(spark, tables):
    event_counts = dict(
        select_from_events("SELECT user_id, count(*) FROM clean_log GROUP BY 1", tables)
    )
    sample = dict(
        rows_of(estimates.user_sample(spark, tables).select("user_id", "events"))
    )
    assert sample.items() <= event_counts.items()
    assert abs(len(sample) - len(event_counts) / 10) <= 1 + 1.2 * math.sqrt(
        len(event_counts)
    )


def test_user_sampling_is_deterministic_per_seed(spark, shop_tables):
    def get_sampled_users(events, seed: int) -> list[tuple]:
        return sorted_rows(
            estimates.sample_users(events, seed=seed).select("user_id").distinct()
        )

    events = load_events(spark, shop_tables)
    assert (
        get_sampled_users(events, 0)
        == get_sampled_users(events.union(events).repartition(5), 0)
        != get_sampled_users(events, 1)
    )
