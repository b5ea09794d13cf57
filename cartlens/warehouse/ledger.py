"""Commit log of completed steps, so that a restarted job neither repeats nor skips work."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlens import storage


@dataclass(frozen=True)
class Ledger:
    """Tracks completed steps with empty marker files in ``<table>/_complete``, which table readers ignore.

    An entry is recorded only after its data is written. Data without an entry is uncommitted and is
    overwritten when its step is retried. Concurrent writers to a table are not supported.
    """

    spark: SparkSession
    table: str

    def entries(self) -> list[str]:
        return [
            path.rsplit("/", 1)[1]
            for path in storage.glob(self.spark, self._marker("[!.]*"))
        ]

    def __contains__(self, entry: str) -> bool:
        return storage.exists(self.spark, self._marker(entry))

    def record(self, entry: str) -> None:
        storage.write_file(self.spark, self._marker(entry))

    def once(self, entry: str, step: Callable[[], None]) -> None:
        """Run ``step`` and mark it complete, unless ``entry`` is already recorded."""
        if entry not in self:
            step()
            self.record(entry)

    def _marker(self, entry: str) -> str:
        return f"{self.table}/_complete/{entry}"
