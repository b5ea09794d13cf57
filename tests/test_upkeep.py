"""Tests for event table compaction and user erasure, including recovery from a crash during partition overwrite."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartlens.schema import EVENT_FIELDS, EVENT_SCHEMA
from cartlens.storage import read_table
from cartlens.warehouse import upkeep
from tests.support import (
    DAY,
    action,
    events_of,
    files_of,
    select_from_events,
    sorted_rows,
)


def crash_during_partition_overwrite(table_path: Path, job) -> None:
    """Crash ``job`` after the first date partition's files are deleted but before their replacements are in place."""
    original_finish_rewrite = upkeep._finish_rewrite

    def failing_finish_rewrite(spark, path: str) -> None:
        if not (table_path / "_rewriting").exists():
            return original_finish_rewrite(spark, path)
        for file in files_of(table_path, 0):
            file.unlink()
        raise InterruptedError

    with patch.object(upkeep, "_finish_rewrite", failing_finish_rewrite), pytest.raises(
        InterruptedError
    ):
        job()


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables"])
def test_compaction_preserves_partition_contents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    partition_stats_df = upkeep.event_table_compaction(spark, data_dir)
    query = """
        SELECT event_date, count(DISTINCT received_at::DATE), count(*), count(DISTINCT user_id),
               coalesce(round(sum(pay_amount), 2), 0)
        FROM clean_log GROUP BY ALL ORDER BY ALL"""
    rows = sorted_rows(partition_stats_df)
    assert [(*row[:2], *row[5:]) for row in rows] == select_from_events(query, data_dir)
    assert all(
        before >= deliveries and after == 1 and size > 0
        for _, deliveries, before, after, size, *_ in rows
    )


def test_compaction_resumes_after_crash_meets_target_size_and_is_idempotent(
    spark, tmp_path
):
    path, target_bytes = str(tmp_path), 30_000
    delayed_rows = [
        action(second, f"u{second * 7919 % 9973}", delay=second % 40 * DAY)
        for second in range(6000)
    ]
    events_df = events_of(spark, [*delayed_rows, *delayed_rows[:5], action(DAY)])
    upkeep.store_by_arrival(events_df, path)
    already_compact_files = files_of(tmp_path, 1)

    crash_during_partition_overwrite(
        tmp_path, lambda: upkeep.compact(spark, path, target_bytes)
    )
    upkeep.compact(spark, path, target_bytes)

    sizes = [file.stat().st_size for file in files_of(tmp_path, 0)]
    assert (
        1 < len(sizes) <= 1 + sum(sizes) / (target_bytes / 2)
        and max(sizes) <= 2 * target_bytes
    )
    assert sorted_rows(read_table(spark, path, EVENT_SCHEMA)) == sorted_rows(
        events_df.select(*EVENT_FIELDS)
    )
    files_before_rerun = files_of(tmp_path)
    upkeep.compact(spark, path, target_bytes)
    assert (
        files_of(tmp_path) == files_before_rerun
        and files_of(tmp_path, 1) == already_compact_files
    )


@pytest.mark.parametrize("stopped", [upkeep.erase_dormant_users, upkeep.compact])
def test_erasure_after_crash_purges_dormant_users_and_preserves_active_users(
    spark, tmp_path, stopped
):
    path = str(tmp_path)
    active = [
        action(0, "regular"),
        action(11 * DAY, "regular"),
        action(40 * DAY, "newcomer"),
    ]
    upkeep.store_by_arrival(
        events_of(
            spark, [*active, action(0, "gone", delay=DAY), action(10 * DAY, "gone")]
        ),
        path,
    )
    unaffected_files = files_of(tmp_path, 11)

    crash_during_partition_overwrite(tmp_path, lambda: stopped(spark, path))
    upkeep.erase_dormant_users(spark, path)

    files = files_of(tmp_path)
    users = {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert users == {"regular", "newcomer"}
    assert (
        read_table(spark, path, EVENT_SCHEMA).count() == len(active)
        and files_of(tmp_path, 11) == unaffected_files
    )
    assert {
        row.erased_rows for row in upkeep.erase_dormant_users(spark, path).collect()
    } == {0}
    assert files_of(tmp_path) == files


def test_erasure_raises_on_orphaned_staging_directory(spark, tmp_path):
    (tmp_path / ".spark-staging-1").mkdir()
    with pytest.raises(RuntimeError, match="spark-staging-1"):
        upkeep.erase_dormant_users(spark, str(tmp_path))
