"""Tests that joining a lookup table just above the broadcast threshold does not shuffle every fact row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartlens.operators import skew
from cartlens.scratch import materialize
from cartlens.warehouse.dimensional_model import DimensionalModel
from tests.support import action, events_of, frame, settings, shuffled_rows, sorted_rows


@pytest.mark.parametrize("share", [0, 0.02, 0.5])
def test_lookup_matches_plain_join(spark, as_if_large, monkeypatch, share):
    monkeypatch.setattr(skew, "broadcast_share", lambda _: share)
    keys = [None, "unknown", *(f"k{i}" for i in range(60) for _ in range(i))]
    fact_df = materialize(
        frame(spark, list(zip(keys, range(len(keys)))), "key string, place long")
    )
    lookup_df = materialize(
        frame(spark, [(f"k{i}", i) for i in range(60)], "key string, value long")
    )
    actual = skew.Salt.for_lookups(fact_df, ["key"]).look_up(
        fact_df, lookup_df, fact_df.groupBy("key").count()
    )
    assert sorted_rows(actual) == sorted_rows(fact_df.join(lookup_df, "key"))


def test_facts_with_frequent_dimension_keys_are_not_shuffled(spark, tmp_path):
    users = [f"rare {i}" for i in range(3000)] + [
        f"common {i}" for i in range(20)
    ] * 1000
    model = DimensionalModel(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), shuffled_rows(
        spark, "user_key"
    ) as counts:
        model.load(
            events_of(
                spark, [action(second, user) for second, user in enumerate(users)]
            ),
            1,
        )
    assert 0 < max(counts) <= len(set(users))
    joined_df = model.facts().join(
        model.dimension("user"), F.col("user_key") == F.col("surrogate_key")
    )
    assert [
        user for _, user in sorted_rows(joined_df.select("event_ts", "member"))
    ] == users
