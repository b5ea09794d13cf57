"""Test individual analyses on small logs that each target one edge case."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from cartlens.learning.patterns import mine_category_sequences
from cartlens.plans import drift, growth, merchandise
from cartlens.schema import DELIVERY_SCHEMA
from tests.support import DAY, action, events_of, frame, rows_of, sorted_rows


@pytest.mark.parametrize("compare", [growth.sales_bridge, growth.user_lifecycle])
def test_partial_weeks_are_flagged_incomplete(spark, compare):
    events = events_of(
        spark,
        [action(day * DAY, f"u{day % 7}", behavior="buy") for day in range(2, 22)],
    )
    weeks = sorted_rows(
        compare(events).select("week_start", "days_covered", "is_complete")
    )
    assert [week[1:] for week in weeks[-3:]] == [(7, False), (7, True), (1, False)]


def test_abc_classes_handles_large_sales_and_raises_on_overflow(spark):
    def classify_items(price: float) -> list[tuple]:
        events = events_of(
            spark,
            [
                action(0, item="huge", behavior="buy", price=price),
                action(0, behavior="buy"),
            ],
        )
        return sorted_rows(
            merchandise.abc_classes(events).select(
                "item_rank", "cumulative_share", "abc_class"
            )
        )

    assert classify_items(1e30) == [(1, 1.0, "A"), (2, 1.0, "C")]
    with pytest.raises(SparkRuntimeException, match="too large"):
        classify_items(1e40)


def test_sequence_mining_avoids_combinatorial_explosion_on_same_day_categories(spark):
    bulk_purchases = [
        action(day * DAY, f"u{buyer}", behavior="buy", category=f"c{category}")
        for buyer in range(3)
        for day in range(2)
        for category in range(18)
    ]
    daily_purchases = [action(day * DAY, "daily", behavior="buy") for day in range(63)]
    assert sorted_rows(
        mine_category_sequences(events_of(spark, bulk_purchases + daily_purchases))
    ) == sorted(
        ([f"c{first}", f"c{second}"], 3, 0.75)
        for first in range(18)
        for second in range(18)
    )


def test_detects_drift_from_prices_in_cents_and_renamed_behavior_code(spark):
    history = [action(n * 600, behavior="buy", price=float(n + 1)) for n in range(90)]
    delta = [
        action(n * 600, behavior="order", price=100.0 * (n + 1)) for n in range(90)
    ]
    drift_df = drift.measure_drift(
        *(frame(spark, rows, DELIVERY_SCHEMA) for rows in (history, delta))
    )
    assert set(
        rows_of(
            drift_df.where("drifted").select("column_name", "unseen_values", "distance")
        )
    ) == {
        ("behavior", 1, 1.0),
        ("price", 90, 1.0),
    }
