"""Merge-on-read upserts on plain Parquet, with write cost proportional to the size of the changes."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import count
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens import storage

# Compact a run with all newer runs once their combined size reaches this multiple of its size.
MERGE_RATIO = 3


@dataclass(frozen=True)
class _Version:
    """Table snapshot after ``batch``. ``runs`` maps run directories to their sizes in bytes, oldest first."""

    number: int = 0
    batch: int | None = None
    runs: dict[str, int] = field(default_factory=dict)
    # Inclusive [first, last] ranges of skipped batch IDs.
    skipped: list[list[int]] = field(default_factory=list)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as LSM-style runs of changes that are merged on read.

    ``fold`` reduces any mix of existing and changed rows to one row per key. A row matching ``removed`` is a
    tombstone that hides its key. Each batch is written as a new run. Runs of similar size are compacted, so
    the run count and write amplification grow only logarithmically with table size.

    Commits alternate between two manifest files, so an interrupted write is never visible. A new run uses the
    first directory that neither manifest references, which bounds storage and keeps a reader's snapshot valid
    for one more batch. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    removed: Column | None = None

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Upsert ``changes`` (one row per key) and return whether the batch was new. Batch IDs increase from 0."""
        versions = self._versions()
        current = versions[-1]
        if batch_id < 0 or any(
            first <= batch_id <= last for first, last in current.skipped
        ):
            raise ValueError(
                f"batch {batch_id} comes too late: {self.path} is at batch {current.batch}"
            )
        next_batch_id = 0 if current.batch is None else current.batch + 1
        if batch_id < next_batch_id:
            return False

        referenced_runs = {name for version in versions for name in version.runs}
        free_names = (
            name
            for number in count()
            if (name := f"run-{number}") not in referenced_runs
        )
        runs = current.runs | self._write(changes, next(free_names))
        if to_merge := self._due_for_merging(runs):
            # Tombstones must be retained while an older run may still contain their key.
            merged = (
                self._without_removed(self._load(to_merge))
                if len(to_merge) == len(runs)
                else self._load(to_merge)
            )
            runs = {
                name: size for name, size in runs.items() if name not in to_merge
            } | self._write(merged, next(free_names))

        skipped = current.skipped + [[next_batch_id, batch_id - 1]] * (
            batch_id > next_batch_id
        )
        version = _Version(current.number + 1, batch_id, runs, skipped)
        storage.write_file(
            self.spark,
            self._version_file(version.number % 2),
            json.dumps(asdict(version)).encode(),
        )
        return True

    def read(self) -> DataFrame:
        return self._without_removed(self._load(list(self._versions()[-1].runs)))

    @staticmethod
    def _due_for_merging(runs: dict[str, int]) -> list[str]:
        names, sizes = list(runs), list(runs.values())
        eligible_indices = (
            i
            for i, size in enumerate(sizes[:-1])
            if MERGE_RATIO * size <= sum(sizes[i + 1 :])
        )
        return names[next(eligible_indices, len(names)) :]

    def _version_file(self, slot: int | str) -> str:
        return f"{self.path}/_version-{slot}"

    def _versions(self) -> list[_Version]:
        """Return versions oldest first, starting with the empty table. Partially written manifests are ignored."""
        versions = [_Version()]
        for manifest_path in storage.glob(self.spark, self._version_file("?")):
            with suppress(json.JSONDecodeError):
                versions.append(
                    _Version(**json.loads(storage.read_file(self.spark, manifest_path)))
                )
        return sorted(versions, key=attrgetter("number"))

    def _write(self, df: DataFrame, run_name: str) -> dict[str, int]:
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/{run_name}"
        )
        return {run_name: storage.size_of(self.spark, f"{self.path}/{run_name}")}

    def _load(self, runs: list[str]) -> DataFrame:
        if not runs:
            return storage.empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in runs)
        )
        return df if len(runs) == 1 else self.fold(df)

    def _without_removed(self, df: DataFrame) -> DataFrame:
        return df if self.removed is None else df.where(~self.removed)
