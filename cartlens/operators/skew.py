"""Skew-aware joins and explodes that distribute a hot key across many tasks.

Spark's adaptive (AQE) skew handling skips a join whose other side was just aggregated on the join keys, and
cannot detect skew in a join's output. These operators handle both cases by salting.

A row's salt bucket (``_lane``) is a hash rather than a random number, so a retried task sends its rows to the
same partitions. For the same reason, salted rows must not contain unmaterialized floating-point sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.scratch import materialize
from cartlens.session import broadcast_share, shuffle_partitions, will_be_broadcast

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_LANE = 20_000
ROWS_PER_TILE = 500
NUMBERS_PER_CHUNK = 10_000
SAMPLED_SHARE = 0.01

# Up to MAX_INLINE_KEYS hot keys are inlined in the plan as literals. Larger sets are joined from a table, which is
# broadcast up to BROADCAST_KEYS rows; beyond that, AQE handles the skew in that join.
MAX_INLINE_KEYS = 1000
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class _HotKeys:
    """Salt bucket counts by hot key hash, held in ``listed`` if few enough to inline and otherwise in ``table``."""

    listed: dict[int, int]
    table: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        bucket_size: int,
        max_buckets: int,
        share: float,
    ) -> _HotKeys:
        """Detect keys that need more than one salt bucket by sampling a fraction ``share`` of the rows."""
        counts = (
            rows.select(F.xxhash64(*keys).alias("_key_hash"))
            .sample(share, seed=0)
            .groupBy("_key_hash")
            .count()
        )
        num_buckets = F.least(
            F.ceil(F.col("count") / (share * bucket_size)), F.lit(max_buckets)
        ).cast("int")
        hot_keys = counts.select("_key_hash", num_buckets.alias("_lanes")).where(
            F.col("_lanes") > 1
        )
        collected_keys = hot_keys.orderBy("_key_hash").take(MAX_INLINE_KEYS + 1)
        if len(collected_keys) <= MAX_INLINE_KEYS:
            return cls(dict(collected_keys))
        table = materialize(hot_keys)
        return cls({}, F.broadcast(table) if table.count() <= BROADCAST_KEYS else table)

    def __bool__(self) -> bool:
        return bool(self.listed) or self.table is not None

    def mark(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``_lanes`` column with the salt bucket count of each row's key, which is 1 unless the key is hot."""
        key_hash = F.xxhash64(*keys)
        if self.table is not None:
            annotated = rows.withColumn("_key_hash", key_hash).join(
                self.table, "_key_hash", "left"
            )
            return annotated.drop("_key_hash").fillna(1, ["_lanes"])
        bucket_counts = F.expr(
            "map({})".format(
                ", ".join(f"{key}L, {count}" for key, count in self.listed.items())
            )
        )
        return rows.withColumn(
            "_lanes",
            F.when(key_hash.isin(*self.listed), bucket_counts[key_hash]).otherwise(1),
        )


@dataclass(frozen=True)
class Salt:
    """Salting strategy for a table's hot keys. Bucket counts affect performance only, never results."""

    keys: tuple[str, ...]
    hot_keys: Callable[[], _HotKeys]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        bucket_size: int,
        max_buckets: int,
        share: float,
    ) -> Salt:
        """Create a salt with lazy hot key detection, so ``rows`` is scanned only if a join needs the hot keys."""
        return cls(
            tuple(keys),
            cache(partial(_HotKeys.of, rows, keys, bucket_size, max_buckets, share)),
        )

    @classmethod
    def for_lookups(cls, rows: DataFrame, keys: Sequence[str]) -> Salt:
        return cls.of(
            rows,
            keys,
            ROWS_PER_LANE,
            4 * shuffle_partitions(rows.sparkSession),
            SAMPLED_SHARE,
        )

    def on(self, *keys: str) -> Salt:
        """Reuse the same hot key values for different columns, such as the other side of symmetric pairs."""
        return Salt(keys, self.hot_keys)

    def part(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-skewed rows and hot key rows, in that order."""
        annotated = self.hot_keys().mark(rows, self.keys)
        is_hot = F.col("_lanes") > 1
        return annotated.where(~is_hot).drop("_lanes"), annotated.where(is_hot).drop(
            "_lanes"
        )

    def spread(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one salt bucket of its key. The source partition ID is hashed to spread duplicates."""
        if not self.hot_keys():
            return rows.withColumn(salt_col, F.lit(0))
        bucket = F.pmod(
            F.xxhash64(*rows.columns, F.spark_partition_id()), "_lanes"
        ).cast("int")
        return (
            self.hot_keys()
            .mark(rows, self.keys)
            .withColumn(salt_col, bucket)
            .drop("_lanes")
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        if not self.hot_keys():
            return rows.withColumn(salt_col, F.explode(F.lit([0])))
        all_buckets = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        return (
            self.hot_keys()
            .mark(rows, self.keys)
            .withColumn(salt_col, all_buckets)
            .drop("_lanes")
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, the side profiled for skew, to ``table``. Supports inner, left, left_semi and left_anti."""
        if will_be_broadcast(table) or not self.hot_keys():
            return rows.join(table, list(self.keys), how)
        salted = self.spread(rows, "_lane")
        replicated = self.replicate(table, "_lane")
        return salted.join(replicated, [*self.keys, "_lane"], how).drop("_lane")

    def look_up(
        self, rows: DataFrame, table: DataFrame, key_counts: DataFrame
    ) -> DataFrame:
        """Inner join to a materialized, null-free ``table``, shuffling only the rows with infrequent keys.

        ``key_counts`` has the row ``count`` per key. The most frequent keys are broadcast, up to the session's limit.
        """
        keys = list(self.keys)
        fraction = broadcast_share(table)
        if fraction in (0, 1):
            return self.join(rows, table)
        cutoff = _count_cutoff(key_counts, int(fraction * table.count()))
        frequent = F.broadcast(
            materialize(
                table.join(key_counts.where(F.col("count") > cutoff), keys, "left_semi")
            )
        )
        value_cols = [column for column in table.columns if column not in keys]
        unmatched = (
            rows.join(frequent, keys, "left")
            .where(F.col(value_cols[0]).isNull())
            .drop(*value_cols)
        )
        shuffle_joined = (
            self.join(unmatched, table)
            if cutoff > ROWS_PER_LANE
            else unmatched.join(table, keys)
        )
        return rows.join(frequent, keys).unionByName(shuffle_joined)


def _count_cutoff(key_counts: DataFrame, capacity: int) -> int:
    """Return the highest ``count`` outside the top ``capacity`` keys, or 0 if all keys fit.

    The histogram is safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    for count, num_keys in sorted(
        key_counts.groupBy(F.col("count").alias("uses")).count().collect(), reverse=True
    ):
        capacity -= num_keys
        if capacity < 0:
            return count
    return 0


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` with few rows per key.

    Unless ``table`` is small enough to broadcast, hot key detection takes an extra pass over ``rows``, so it
    should be a scan or a materialized table.
    """
    return Salt.for_lookups(rows, keys).join(rows, table, how)


def transform_by_key_size(
    rows: DataFrame, keys: Sequence[str], *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply equivalent transforms to non-skewed and hot keys, so that only hot keys incur the extra shuffles.

    ``ordinary`` may process all rows of a key in one task; ``hot`` must not. Hot key detection takes an extra
    pass over ``rows``, so it should be a scan or a materialized table.
    """
    salt = Salt.for_lookups(rows, keys)
    if not salt.hot_keys():
        return ordinary(rows)
    ordinary_rows, hot_rows = salt.part(rows)
    return ordinary(ordinary_rows).unionByName(hot(hot_rows))


@contextmanager
def repeated_join(rows: DataFrame, keys: Sequence[str]) -> Iterator[Transform]:
    """Yield a reusable ``skew_join`` function for the materialized ``rows``, which are shuffled only once.

    The shuffled rows are cached, and lost cache partitions are recomputed from the materialized table.
    """
    salt = Salt.for_lookups(rows, keys)
    join_keys = [*keys, "_lane"]
    partitioned = salt.spread(rows, "_lane").repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    partitioned = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        # Populate the cache first, as the planner only sees its partitioning once it is materialized.
        partitioned.count()
        yield lambda table: partitioned.join(
            salt.replicate(table, "_lane"), join_keys
        ).drop("_lane")
    finally:
        partitioned.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split each hot key into independently joined tiles.

    Hot key detection takes an extra pass over ``right``.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    salt = Salt.of(
        right, keys, ROWS_PER_TILE, math.isqrt(16 * num_partitions), share=1.0
    )
    if salt.hot_keys():
        left = salt.replicate(salt.spread(left, "_tile_row"), "_tile_column")
        right = salt.replicate(salt.spread(right, "_tile_column"), "_tile_row")
        keys = [*keys, "_tile_row", "_tile_column"]
    # An explicit partition count stops AQE from coalescing tiles, which have small inputs but large outputs.
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), list(keys)
    )
    return joined.drop("_tile_row", "_tile_column")


def explode_range(rows: DataFrame, limit: Column, name: str) -> DataFrame:
    """Explode each row over the range 1 to ``limit``, chunking the range to distribute the work across tasks."""
    chunk_start = F.col("_first")
    chunks = rows.withColumn("_limit", limit.cast("long")).where(F.col("_limit") > 0)
    chunks = chunks.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_limit", F.lit(NUMBERS_PER_CHUNK)))
    )
    chunk_range = F.sequence(
        chunk_start, F.least(chunk_start + NUMBERS_PER_CHUNK - 1, "_limit")
    )
    return (
        chunks.repartition(shuffle_partitions(rows.sparkSession), *chunks.columns)
        .withColumn(name, F.explode(chunk_range))
        .drop("_limit", "_first")
    )
