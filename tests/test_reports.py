"""Tests for the standard reports and chart data: values, sort order and query plans."""

from __future__ import annotations

import math

import pytest

from cartlens.operators.cleaning import clean
from cartlens.plans import charts, localized, reports
from cartlens.plans.audience import first_purchases
from cartlens.plans.growth import sales_bridge, user_lifecycle
from cartlens.plans.quality import reconcile
from cartlens.schema import DELIVERY_SCHEMA
from cartlens.sources.csv_log import read_csv_log
from tests import worked_example
from tests.support import (
    DAY,
    action,
    at,
    events_of,
    frame,
    plan_of,
    rows_of,
    sorted_rows,
)


@pytest.mark.parametrize("name", worked_example.REPORTS)
def test_worked_example(spark, example_log, name):
    report = reports.standard_reports()[name].build(
        clean(read_csv_log(spark, example_log))
    )
    assert rows_of(report) == worked_example.REPORTS[name]


def test_top_items_breaks_ties_by_key_and_sorts_nulls_last(spark):
    prices = {
        "c": 5.0,
        "unknown": None,
        "b": 5.0,
        "broken": math.nan,
        "a": 5.0,
        "refund": -1.0,
    }
    events = events_of(
        spark,
        [
            action(0, item=item, behavior="buy", price=price)
            for item, price in prices.items()
        ],
    )

    def get_top_items(limit: int) -> list[str]:
        return [
            row[0]
            for row in rows_of(
                reports.standard_reports(limit)["top_items"].build(events)
            )
        ]

    assert get_top_items(10) == ["broken", "a", "b", "c", "refund", "unknown"]
    assert get_top_items(3) == ["broken", "a", "b"]


def test_conversion_rate_without_views_is_null_but_zero_in_localized_report(spark):
    log = frame(spark, [action(0, behavior="buy")], DELIVERY_SCHEMA)
    assert reports.OVERALL.build(clean(log)).first().buy_conversion_rate is None
    assert (
        localized.OVERALL.build(localized.labelled_rows(log))
        .first()
        .buy_conversion_rate
        == 0
    )


def test_bar_labels_round_half_to_even_without_scientific_notation(spark):
    amounts = frame(
        spark,
        [("a", 0.5), ("b", 1.5), ("c", 2.5), ("d", 12345678901.25)],
        "category string, gmv double",
    )
    assert [row[-1] for row in rows_of(charts.category_bars(amounts))] == [
        "0",
        "2",
        "2",
        "12345678901",
    ]


def test_reconciliation_detects_missing_report_rows(spark):
    log = frame(
        spark,
        [action(0), action(DAY), action(DAY, behavior="buy"), action(0, user=None)],
        DELIVERY_SCHEMA,
    )
    daily = reports.DAILY.build(clean(log))
    actual = reconcile(log, {"whole": daily, "cut": daily.limit(1)}).select(
        "source", "balanced"
    )
    assert dict(rows_of(actual)) == {
        "raw": None,
        "dropped": None,
        "whole": True,
        "cut": False,
    }


def test_sales_bridge_attributes_change_to_each_factor(spark):
    first_week = [action(0, "u1", behavior="buy"), action(0, "u2")]
    second_week = [
        action(7 * DAY, f"u{i}", behavior="buy", price=12.0) for i in range(3)
    ]
    bridge = sales_bridge(
        events_of(spark, [*first_week, *second_week, action(7 * DAY, "u4")])
    )
    assert rows_of(bridge) == [
        ("toys", at(7 * DAY).date(), 10.0, 10.0, 10.0, 6.0, 36.0, 1, False)
    ]


def test_users_churn_in_inactive_week_and_reactivate_on_return(spark):
    events = events_of(
        spark, [action(0), action(0, "u2"), action(7 * DAY), action(21 * DAY, "u2")]
    )
    weeks = sorted_rows(user_lifecycle(events))
    assert [week[6:] for week in weeks] == [
        (7, False),
        (7, True),
        (7, True),
        (1, False),
    ]
    assert [week[1:6] for week in weeks] == [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]


def test_first_purchase_curve_right_censors_recent_users(spark):
    rows = [
        action(0),
        action(2 * DAY, behavior="buy"),
        action(0, "browser"),
        action(5 * DAY, "newcomer"),
    ]
    assert sorted_rows(first_purchases(events_of(spark, rows))) == [
        (0, 3, 0, 0.0),
        (2, 2, 1, 0.5),
        (5, 1, 0, 0.5),
    ]


def test_top_items_reads_only_purchases_and_avoids_a_full_sort(spark, shop_tables):
    plan = plan_of(reports.top_items_report(spark, shop_tables))
    assert "EqualTo(behavior,buy)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "received_at" not in plan
