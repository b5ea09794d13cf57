"""Tests for crash recovery, idempotency and late-arriving data in warehouse tables."""

from __future__ import annotations

from datetime import timezone

import pyarrow.parquet as pq
import pytest

from cartlens.schema import DELIVERY_SCHEMA, LISTING_SCHEMA
from cartlens.warehouse.dated_reports import (
    DailyReport,
    Leaderboard,
    daily_report_refresh,
)
from cartlens.warehouse.dimensional_model import DimensionalModel
from cartlens.warehouse.event_table import backfill, event_table_merge, merge_delivery
from cartlens.warehouse.item_dimension import ItemDimension
from cartlens.warehouse.keyed_table import KeyedTable
from cartlens.warehouse.user_summary import UserSummary, user_summary_upsert
from tests.support import (
    DAY,
    action,
    at,
    events_of,
    files_of,
    frame,
    rows_of,
    sorted_rows,
    stopped_before_recording,
    write_table,
)


def test_backfill_skips_completed_partitions_and_overwrites_partial_ones(
    spark, tmp_path
):
    events_df = events_of(spark, [action(day * DAY) for day in (0, 0, 1, 2)])
    backfill(events_df, str(tmp_path), dates_per_step=1, max_steps=1)
    first_partition_files = files_of(tmp_path, 0)
    with stopped_before_recording():
        backfill(events_df, str(tmp_path), dates_per_step=1)

    assert backfill(events_df, str(tmp_path)) == ["2025-03-04", "2025-03-05"]
    assert files_of(tmp_path, 0) == first_partition_files
    assert spark.read.parquet(str(tmp_path)).count() == 4

    files_before_rerun = files_of(tmp_path)
    assert backfill(events_df, str(tmp_path)) == []
    assert files_of(tmp_path) == files_before_rerun


def test_merge_inserts_only_new_events_after_crash(spark, tmp_path):
    history = [action(0, price=None), action(DAY)]
    merge_delivery(events_of(spark, history), str(tmp_path), 0)
    first_partition_files = files_of(tmp_path, 0)
    incoming_df = events_of(
        spark, [action(0, price=None, delay=9 * DAY), action(DAY + 1), action(DAY + 1)]
    )

    with stopped_before_recording():
        merge_delivery(incoming_df, str(tmp_path), 1)
    merge_delivery(incoming_df, str(tmp_path), 1)
    merge_delivery(incoming_df, str(tmp_path), 2)

    assert sorted_rows(spark.read.parquet(str(tmp_path)).select("event_ts")) == [
        (at(0),),
        (at(DAY),),
        (at(DAY + 1),),
    ]
    assert files_of(tmp_path, 0) == first_partition_files


def test_refresh_rewrites_only_affected_partitions_and_counts_returning_user_once(
    spark, tmp_path
):
    report = DailyReport(spark, str(tmp_path))
    report.apply(events_of(spark, [action(0), action(DAY)]), 0)
    first_partition_files = files_of(tmp_path / "report", 0)
    incoming_df = events_of(spark, [action(DAY, behavior="buy"), action(2 * DAY)])

    with stopped_before_recording():
        report.apply(incoming_df, 1)
    report.apply(incoming_df, 1)
    report.apply(incoming_df, 1)

    assert [row[1:] for row in sorted_rows(report.changes(1))] == [
        (1, 1, 1, 0, 0.0, "kept"),
        (2, 1, 1, 1, 10.0, "updated"),
        (1, 1, 1, 0, 0.0, "inserted"),
    ]
    assert files_of(tmp_path / "report", 0) == first_partition_files


def test_refund_promotes_item_from_outside_leaderboard(spark, tmp_path):
    leaderboard = Leaderboard(spark, str(tmp_path), top_n=1)
    leaderboard.apply(
        events_of(
            spark,
            [
                action(0, item="a", behavior="buy", quantity=3),
                action(0, behavior="buy"),
            ],
        ),
        0,
    )
    leaderboard.apply(
        events_of(spark, [action(9, item="a", behavior="buy", quantity=-3)]), 1
    )
    assert rows_of(leaderboard.read().select("item_id", "gmv")) == [("i1", 10.0)]


def test_user_summary_hides_uncommitted_upsert_and_keeps_latest_province(
    spark, tmp_path
):
    summary = UserSummary(spark, str(tmp_path))
    summary.apply(events_of(spark, [action(DAY, province="south")]), 0)
    late_events_df = events_of(spark, [action(0, behavior="buy"), action(5, "u2")])

    with stopped_before_recording():
        summary.apply(late_events_df, 2)
    assert summary.read().count() == 1
    summary.apply(late_events_df, 2)
    summary.apply(late_events_df, 2)

    assert sorted_rows(summary.read()) == [
        ("u1", at(0), at(DAY), 2, 1, 10.0, "south"),
        ("u2", at(5), at(5), 1, 0, 0.0, "north"),
    ]
    with pytest.raises(ValueError, match="too late"):
        summary.apply(late_events_df, 1)


def test_backdated_change_does_not_restore_delisted_item(spark, tmp_path):
    dimension = ItemDimension(spark, str(tmp_path))
    snapshots = []
    for change_id, (day, is_listed) in enumerate(
        [(0, True), (5, False), (3, True), (6, True)]
    ):
        change = (
            change_id,
            "i1",
            at(day * DAY).replace(tzinfo=timezone.utc),
            is_listed,
            "toys",
            1.0,
            None,
        )
        dimension.apply(frame(spark, [change], LISTING_SCHEMA), change_id)
        snapshots.append(rows_of(dimension.read().select("change_id")))
    assert snapshots == [[(0,)], [], [], [(3,)]]


@pytest.mark.parametrize(
    "job, column",
    [
        (user_summary_upsert, "events"),
        (daily_report_refresh, "events"),
        (event_table_merge, "rows_after"),
    ],
)
def test_job_applies_new_batch_skips_replay_and_rejects_mismatched_history(
    spark, tmp_path, job, column
):
    def load_and_count_events(
        history_seconds: list[int], delta_seconds: list[int]
    ) -> list[tuple]:
        for table, seconds in (
            ("user_behavior", history_seconds),
            ("behavior_delta", delta_seconds),
        ):
            write_table(
                tmp_path / f"{table}.parquet", map(action, seconds), DELIVERY_SCHEMA
            )
        return rows_of(
            job(spark, str(tmp_path), str(tmp_path / "store")).select(column)
        )

    assert [load_and_count_events([0], delta) for delta in ([1], [2, 3], [3, 2])] == [
        [(2,)],
        [(4,)],
        [(4,)],
    ]
    with pytest.raises(ValueError, match="another history"):
        load_and_count_events([0, 9], [2, 3])


def test_change_feed_applies_new_changes_below_max_applied_id(spark, tmp_path):
    dimension = ItemDimension(spark, str(tmp_path))
    change_ts = at(0).replace(tzinfo=timezone.utc)
    for change_ids in (range(3, 9), range(9), range(9)):
        changes = [
            (change_id, f"i{change_id}", change_ts, True, "toys", 1.0, None)
            for change_id in change_ids
        ]
        dimension.apply_feed(frame(spark, changes, LISTING_SCHEMA))
        assert dimension.read().count() == len(change_ids)


def test_small_upserts_preserve_base_files_and_limit_file_count(spark, tmp_path):
    base_df = spark.range(200_000, numPartitions=1)
    table = KeyedTable(spark, str(tmp_path), base_df.schema, lambda df: df.distinct())
    table.upsert(base_df, 0)
    base_files, rows_written = files_of(tmp_path), {}
    for batch_id in range(1, 41):
        table.upsert(
            spark.range(-500 * batch_id, -500 * (batch_id - 1), numPartitions=1),
            batch_id,
        )
        rows_written |= {
            file: pq.ParquetFile(file).metadata.num_rows
            for file in files_of(tmp_path) - base_files
        }
    assert (
        base_files < files_of(tmp_path) and sum(rows_written.values()) <= 4 * 40 * 500
    )
    assert len(list(tmp_path.glob("[!.]*"))) <= 15
    assert table.read().count() == 220_000


def test_truncated_version_file_is_ignored(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct()
    )
    table.upsert(spark.range(2), 0)
    (tmp_path / "_version-0").write_text('{"number": 2, "ba')
    assert table.read().count() == 2
    assert table.upsert(spark.range(3), 1) and table.read().count() == 3


def test_surrogate_keys_are_stable_and_retried_load_adds_no_duplicates(spark, tmp_path):
    model = DimensionalModel(spark, str(tmp_path))
    model.load(events_of(spark, [action(0, "m"), action(0, "z")]), 1)
    incoming_df = events_of(spark, [action(1, "a"), action(1, "z")])

    with stopped_before_recording():
        model.load(incoming_df, 3)
    assert model.facts().count() == model.dimension("user").count() == 2
    model.load(incoming_df, 3)
    model.load(incoming_df, 3)

    assert sorted_rows(model.dimension("user")) == [
        ("a", 3, 3),
        ("m", 1, 1),
        ("z", 2, 1),
    ]
    assert sorted_rows(model.facts().select("user_key", "item_key")) == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="too late"):
        model.load(incoming_df, 2)
