"""Window functions over groups of any size.

A standard window sorts each group in a single task, which works well for small groups. Large groups are
range-partitioned by (keys, order) into slices of similar size. The window runs within each slice, and results
for groups that span slices are combined using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.operators.skew import transform_by_key_size
from cartlens.scratch import materialize
from cartlens.session import shuffle_partitions

_START = Window.unboundedPreceding
_CURRENT = Window.currentRow
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated across slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Build a scan for the group's cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _CURRENT)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combine=lambda local_result, carry: local_result + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> Scan:
    return running_sum(F.lit(1))


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the entire group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(_START, _END)
        ),
        combine=lambda local_result, carry: F.coalesce(carry, local_result),
    )


def lag(value: Column) -> Scan:
    """Build a scan for the previous row's ``value``, which must be non-null. The group's first row gets null."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summarize=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, slice_window: F.lag(summary).over(slice_window),
        combine=F.coalesce,
    )


def lead(value: Column) -> Scan:
    """Build a scan for the next row's ``value``, which must be non-null. The group's last row gets null."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summarize=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, slice_window: F.lead(summary).over(slice_window),
        combine=F.coalesce,
    )


def forward_fill(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` at or before the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(_START, _CURRENT)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combine=F.coalesce,
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioning by ``keys`` and sorting by the ``order`` columns in ascending order.

    ``keys`` and ``order`` together must uniquely identify a row. If ``keys`` is empty, the whole table is one group.
    """
    if not keys:
        return scan_large_groups(rows, keys, order, **scans)
    return transform_by_key_size(
        materialize(rows),
        keys,
        ordinary=lambda df: scan_small_groups(df, keys, order, **scans),
        hot=lambda df: scan_large_groups(df, keys, order, **scans),
    )


def scan_small_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Evaluate ``scan_in_order`` with a standard window, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: scan.within(window) for name, scan in scans.items()})


def scan_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Evaluate ``scan_in_order`` over range-partitioned slices, at the cost of a second shuffle."""
    # Range boundaries are sampled, so materialize the slices to keep both downstream branches consistent.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned_by_slice = sliced.repartitionById(
        shuffle_partitions(rows.sparkSession), "_slice"
    )

    group_window = Window.partitionBy(*keys)
    slice_window = group_window.orderBy("_slice")
    carries = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(
                scan.summarize(F.struct(*order)).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            F.struct(*keys, "_slice").alias("_part"),
            F.count(F.lit(1)).over(group_window).alias("_slices"),
            *(
                scan.carry(F.col(name), slice_window).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ),
        )
        .where(F.col("_slices") > 1)
    )

    # Only a slice's first and last groups can cross its boundaries, so the broadcast has at most two rows per slice.
    return (
        scan_small_groups(partitioned_by_slice, [*keys, "_slice"], order, **scans)
        .join(F.broadcast(carries), F.struct(*keys, "_slice") == F.col("_part"), "left")
        .select(
            *rows.columns,
            *(
                scan.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )
