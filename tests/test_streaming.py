"""Tests for the streaming jobs, restarting each job after every batch of input files."""

from __future__ import annotations

from datetime import timezone
from functools import partial
from pathlib import Path

import pytest

from cartlens.schema import DELIVERY_SCHEMA
from cartlens.streaming.carts import CartPurchaseJoin, OpenCarts
from cartlens.streaming.ingest import CsvIngest, Dedupe
from cartlens.streaming.job import ArrivalOrderError, StreamJob
from cartlens.streaming.lateness import send_heartbeat
from cartlens.streaming.reports import CategoryWindows, LiveDailyReport, LiveLeaderboard
from cartlens.streaming.sessions import LiveSessions
from tests import awkward
from tests.support import (
    DAY,
    HOUR,
    action,
    at,
    executed_plans,
    rows_of,
    sorted_rows,
    write_table,
)


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing a batch and committing it, so that the batch is replayed on restart."""
    for commits_dir in Path(job.output).glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def feed(
    spark, base_dir: Path, job_cls: type[StreamJob], *batches: list[tuple]
) -> StreamJob:
    job = job_cls(spark, str(base_dir / "inbox"), str(base_dir / "output"))
    for i, rows in enumerate(batches):
        write_table(base_dir / "inbox" / f"wave-{i}.parquet", rows, DELIVERY_SCHEMA)
        job.run()
        if i == 0:
            delete_last_commit(job)
    return job


def finish(job: StreamJob) -> StreamJob:
    send_heartbeat(job.spark, job.inbox, at(30 * DAY).replace(tzinfo=timezone.utc))
    job.run()
    return job


def test_each_csv_file_is_loaded_once(spark, tmp_path):
    job = CsvIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    for name, rows in {
        "a + 100%.csv": [action(0), action(0), action(0, user=None)],
        "b.csv": [action(DAY)],
    }.items():
        awkward.write_csv_files(
            tmp_path / "inbox", {name: [awkward.HEADER, *map(awkward.csv_line, rows)]}
        )
        job.run()
        delete_last_commit(job)
    assert sorted_rows(job.loaded_per_file().select("file_name", "events")) == [
        ("a + 100%.csv", 2),
        ("b.csv", 1),
    ]


def test_deduplicates_across_restarts_and_quarantines_late_rows(spark, tmp_path):
    first = [
        action(0, price=None),
        action(0, price=None),
        action(4 * HOUR, "early", delay=-2 * HOUR),
    ]
    second = [action(0, price=None, delay=2 * HOUR)]
    third = [
        action(0, "slow", delay=2 * HOUR),
        action(0, "too slow", delay=2 * HOUR + 0.5),
    ]
    job = feed(spark, tmp_path, Dedupe, first, second, third)
    assert sorted_rows(job.result().select("user_id")) == [
        ("early",),
        ("slow",),
        ("u1",),
    ]
    assert rows_of(job.late_rows().select("user_id")) == [("too slow",)]


def test_deduplication_scans_only_recent_batches_without_state_store(spark, tmp_path):
    duplicate = action(2 * DAY, delay=HOUR)
    job = feed(
        spark,
        tmp_path,
        Dedupe,
        [action(0)],
        [action(2 * DAY)],
        [action(2 * DAY, user=None)],
    )
    write_table(
        tmp_path / "inbox" / "next.parquet",
        [duplicate, action(2 * DAY, "u2", delay=HOUR)],
        DELIVERY_SCHEMA,
    )
    with executed_plans(spark) as plans:
        job.run()
    scanned_paths = " ".join(
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Location:")
    )
    assert not (tmp_path / "output" / "_checkpoints" / "main" / "state").exists()
    assert "events/batch=1" in scanned_paths and "events/batch=0" not in scanned_paths
    assert sorted_rows(finish(job).result().select("user_id")) == [
        ("u1",),
        ("u1",),
        ("u2",),
    ]


def test_deduplication_resumes_after_data_loss_marker_is_removed(spark, tmp_path):
    with pytest.raises(ArrivalOrderError):
        feed(
            spark,
            tmp_path,
            Dedupe,
            [action(DAY)],
            [action(2 * DAY)],
            [action(0, "lost"), action(2 * DAY, "kept")],
        )
    (tmp_path / "output" / "_rows_lost").unlink()
    job = finish(Dedupe(spark, str(tmp_path / "inbox"), str(tmp_path / "output")))
    assert sorted_rows(job.result().select("user_id")) == [("kept",), ("u1",), ("u1",)]


def test_late_rows_update_daily_report_for_their_event_date(spark, tmp_path):
    late_rows = [
        action(5, behavior="buy", delay=9 * DAY),
        action(6, "u2", delay=9 * DAY),
    ]
    job = feed(
        spark, tmp_path, LiveDailyReport, [action(0), action(8 * DAY)], late_rows
    )
    assert sorted_rows(job.result()) == [
        (at(0).date(), 3, 2, 2, 1, 10.0),
        (at(8 * DAY).date(), 1, 1, 1, 0, 0.0),
    ]


def test_leaderboard_aggregates_purchases_across_batches(spark, tmp_path):
    first = [
        action(0, item="a", behavior="buy", price=15.0),
        action(1, item="b", behavior="buy"),
    ]
    job = feed(
        spark,
        tmp_path,
        LiveLeaderboard,
        first,
        [action(2)],
        [action(3, item="b", behavior="buy")],
    )
    assert sorted_rows(job.result().select("item_rank", "item_id", "gmv")) == [
        (1, "b", 20.0),
        (2, "a", 15.0),
    ]


def test_refund_promotes_unchanged_item_to_leaderboard(spark, tmp_path):
    sales = [
        action(0, item=f"i{price}", behavior="buy", price=float(price))
        for price in (1, 2, 3)
    ]
    refund = [
        action(1, item="i3", behavior="buy", price=-3.0),
        action(DAY, behavior="buy"),
    ]
    job = feed(spark, tmp_path, partial(LiveLeaderboard, top_n=2), sales, refund)
    assert [row[1:3] for row in sorted_rows(job.result())] == [
        (1, "i2"),
        (2, "i1"),
        (1, "i1"),
    ]


@pytest.mark.parametrize(
    "kind, stored", [(LiveDailyReport, "report"), (LiveLeaderboard, "totals")]
)
def test_batch_does_not_rescan_existing_daily_totals(spark, tmp_path, kind, stored):
    job = feed(
        spark,
        tmp_path,
        kind,
        [action(n, f"u{n}", f"i{n}", "buy", price=float(n)) for n in range(500)],
    )
    write_table(
        tmp_path / "inbox" / "next.parquet",
        [action(600, "u1", "i1", "buy", price=900.0)],
        DELIVERY_SCHEMA,
    )
    with executed_plans(spark) as plans:
        job.run()
    scanned_paths = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Location:")
    ]
    assert scanned_paths and not any(
        f"output/{stored}" in line for line in scanned_paths
    )
    assert sorted_rows(job.result())[0][1:] in [
        (501, 0, 500, 501, 125650.0),
        (1, "i1", "toys", 2, 901.0),
    ]


@pytest.mark.parametrize("kind", [Dedupe, LiveSessions])
def test_file_arriving_behind_watermark_fails_job(spark, tmp_path, kind):
    with pytest.raises(ArrivalOrderError):
        feed(
            spark,
            tmp_path,
            kind,
            [action(2 * DAY)],
            [action(3 * DAY)],
            [action(0, "held back")],
        )
    assert spark.streams.active == []
    with pytest.raises(ArrivalOrderError, match="behind the watermark"):
        kind(spark, str(tmp_path / "inbox"), str(tmp_path / "output")).run()


def test_event_is_counted_in_four_end_exclusive_sliding_windows(spark, tmp_path):
    job = feed(
        spark,
        tmp_path,
        CategoryWindows,
        [action(900)],
        [action(899, behavior="buy", delay=HOUR)],
    )
    assert sorted_rows(job.result().select("window_start", "pv", "orders")) == [
        (at(-2700), 0, 1),
        (at(-1800), 1, 1),
        (at(-900), 1, 1),
        (at(0), 1, 1),
        (at(900), 1, 0),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    first = [action(0), action(HOUR), action(HOUR + 1801)]
    job = feed(
        spark,
        tmp_path,
        LiveSessions,
        first,
        [action(1800, behavior="buy", delay=2 * HOUR)],
    )
    assert job.result().isEmpty()
    assert sorted_rows(finish(job).result()) == [
        ("u1", at(0), at(HOUR), 3, 2, 1, 10.0),
        ("u1", at(HOUR + 1801), at(HOUR + 1801), 1, 1, 0, 0.0),
    ]


def test_cart_events_join_all_purchases_within_next_hour(spark, tmp_path):
    purchases = [
        action(second, behavior="buy") for second in (9, 10, HOUR + 10, HOUR + 11)
    ]
    carts = [
        action(10, item=item, behavior="cart", delay=2 * HOUR)
        for item in ("i1", "i1", "i2")
    ]
    job = finish(feed(spark, tmp_path, CartPurchaseJoin, purchases, carts))
    assert sorted_rows(job.result().drop("user_id", "cart_ts")) == [
        *[("i1", at(10), 10.0)] * 2,
        *[("i1", at(HOUR + 10), 10.0)] * 2,
        ("i2", None, None),
    ]


def test_open_carts_use_event_time_not_arrival_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartlens.warehouse.keyed_table.MERGE_RATIO", 0)
    first = [
        action(50, item=item, behavior="cart") for item in ("bought", "kept", "back")
    ]
    second = [
        action(time, item=item, behavior="buy")
        for time, item in ((50, "bought"), (49, "kept"), (60, "back"))
    ]
    third = [
        action(time, item=item, behavior="cart", quantity=3)
        for time, item in ((40, "bought"), (70, "back"))
    ]
    job = feed(spark, tmp_path, OpenCarts, first, second, third)
    assert sorted_rows(job.result()) == [
        ("u1", "back", at(70), 3),
        ("u1", "kept", at(50), 1),
    ]
