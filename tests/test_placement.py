"""Tests that memory-intensive stages use more partitions as the input grows."""

from __future__ import annotations

import re

import pytest

from cartlens.operators.cleaning import clean
from cartlens.plans.quality import deduplicate_events
from cartlens.plans.rollups import cube
from cartlens.plans.visits import sessionize
from cartlens.schema import DELIVERY_SCHEMA
from cartlens.scratch import materialize
from tests.support import action, frame, plan_of, shuffled_rows, sorted_rows


@pytest.fixture
def logs(spark, monkeypatch):
    """Return materialized event logs for 2,000 and 8,000 users, with one view per user."""
    monkeypatch.setattr("cartlens.operators.placement.STORED_BYTES_PER_TASK", 500)
    datasets = (
        [action(i, f"u{i}") for i in range(num_users)] for num_users in (2000, 8000)
    )
    return [
        clean(materialize(frame(spark, rows, DELIVERY_SCHEMA).coalesce(1)))
        for rows in datasets
    ]


def hash_partition_count(key: str, df) -> int:
    return max(
        map(int, re.findall(rf"hashpartitioning\({key}#.*, (\d+)\)", plan_of(df)))
    )


def test_cube_partition_count_scales_with_input_size(logs):
    small, large = (hash_partition_count("user_id", cube(events)) for events in logs)
    assert large > 3 * small


def test_sessionize_partition_count_scales_with_input_size(logs):
    small, large = (
        hash_partition_count("user_id", sessionize(events)) for events in logs
    )
    assert large > 3 * small


def test_deduplication_partition_count_scales_with_input_size(logs):
    small, large = (
        hash_partition_count("event_time", deduplicate_events(events))
        for events in logs
    )
    assert large > 3 * small


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark, as_if_large):
    rows = [action(0, price=None)] * 1000 + [
        action(1, price=0.0),
        action(1, price=-0.0),
        action(1),
    ]
    events = clean(materialize(frame(spark, rows, DELIVERY_SCHEMA).coalesce(1)))
    with shuffled_rows(spark) as counts:
        assert sorted_rows(deduplicate_events(events).select("copies")) == [
            (1,),
            (2,),
            (1000,),
        ]
    assert max(counts) == 3
