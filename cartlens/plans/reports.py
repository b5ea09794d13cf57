"""The six standard reports: overall, daily, category, province, hourly and top items."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    ADDITIVE_MEASURES,
    additive_totals,
    is_behavior,
    round_to_cents,
    rate,
    sum_columns,
)
from cartlens.schema import BUY
from cartlens.scratch import materialize
from cartlens.session import run_concurrently
from cartlens.sources.star_schema import as_events, star_schema_events
from cartlens.sources.tables import load_events

DEFAULT_TOP_N = 10

# Report columns derived from a group's additive totals and ``uv``. The two conversion rates differ on purpose:
# the overall rate is purchases per view, while the category rate is units per view and can exceed 1.
_DERIVED_MEASURES = {
    "total_events": lambda: F.coalesce("events", F.lit(0)),
    "uv": lambda: F.coalesce("uv", F.lit(0)),
    "buy_events": lambda: F.col("orders"),
    "gmv": lambda: round_to_cents("pay_amount"),
    "buy_conversion_rate": lambda: rate("orders", "pv"),
    "category_conversion_rate": lambda: rate("sales_volume", "pv"),
}


@dataclass(frozen=True)
class Report:
    """A report definition: ``measures`` grouped by ``keys``, excluding rows with a null key.

    Rows are sorted by the ``best_first`` measures, descending, and then by the keys to break ties
    deterministically.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    best_first: tuple[str, ...] = ()
    purchases_only: bool = False
    limit: int | None = None
    nulls_as_zero: bool = False

    @property
    def counts_users(self) -> bool:
        return "uv" in self.measures

    @property
    def order(self) -> list[Column]:
        return [*map(F.desc, self.best_first), *map(F.asc, self.keys)]

    def build(self, events: DataFrame) -> DataFrame:
        """Build this report as a standalone lazy plan that reads only the columns it needs."""
        return self.sort(self.unsorted(events))

    def unsorted(self, events: DataFrame) -> DataFrame:
        source_df = events.where(is_behavior(BUY)) if self.purchases_only else events
        uv_aggs = [F.countDistinct("user_id").alias("uv")] if self.counts_users else []
        return self.present(
            source_df.groupBy(*self.keys).agg(*additive_totals(), *uv_aggs)
        )

    def present(self, totals: DataFrame) -> DataFrame:
        """Derive the report's output rows from its per-group totals."""
        if not self.keys:
            # Empty input still produces one row, with null sums rather than zeros.
            totals = totals.where(F.col("events") > 0).agg(
                *sum_columns(*totals.columns)
            )
        for key in self.keys:
            totals = totals.where(F.col(key).isNotNull())
        report_df = totals.select(
            *self.keys, *(self._column(name) for name in self.measures)
        )
        return (
            report_df if self.limit is None else self.sort(report_df).limit(self.limit)
        )

    def sort(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.order) if self.keys else df

    def _column(self, name: str) -> Column:
        measure = (
            _DERIVED_MEASURES[name]() if name in _DERIVED_MEASURES else F.col(name)
        )
        return (F.coalesce(measure, F.lit(0)) if self.nulls_as_zero else measure).alias(
            name
        )


OVERALL = Report(
    keys=(),
    measures=(
        "total_events",
        "pv",
        "uv",
        "buy_events",
        "sales_volume",
        "gmv",
        "buy_conversion_rate",
    ),
)
DAILY = Report(keys=("event_date",), measures=("events", "pv", "uv", "orders", "gmv"))
CATEGORY = Report(
    keys=("category",),
    measures=("pv", "uv", "sales_volume", "gmv", "category_conversion_rate"),
    best_first=("gmv", "pv"),
)
PROVINCE = Report(
    keys=("province",), measures=("uv", "pv", "orders", "gmv"), best_first=("gmv",)
)
HOURLY = Report(keys=("event_hour",), measures=("pv", "orders", "gmv"))
TOP_ITEMS = Report(
    keys=("item_id", "category"),
    measures=("sales_volume", "gmv"),
    best_first=("gmv", "sales_volume"),
    purchases_only=True,
    limit=DEFAULT_TOP_N,
)


def standard_reports(top_n: int = DEFAULT_TOP_N) -> dict[str, Report]:
    return {
        "overall": OVERALL,
        "daily": DAILY,
        "category": CATEGORY,
        "province": PROVINCE,
        "hourly": HOURLY,
        "top_items": replace(TOP_ITEMS, limit=top_n),
    }


def _grouping_keys(report: Report) -> list[str]:
    return [f"sold_{key}" if report.purchases_only else key for key in report.keys]


def _aggregate_grouping_sets(events: DataFrame, reports: list[Report]) -> DataFrame:
    """Aggregate totals for all reports in one scan; ``grouped_by`` lists each row's grouping keys."""
    # Keys of purchase-only reports are null for non-purchase rows, which collapses them into one unused group.
    purchase_key_cols = {
        f"sold_{key}": F.when(is_behavior(BUY), F.col(key))
        for report in reports
        if report.purchases_only
        for key in report.keys
    }
    keys = sorted({key for report in reports for key in _grouping_keys(report)})
    uv_sets = {
        tuple(_grouping_keys(report)) for report in reports if report.counts_users
    }
    key_sets = sorted({tuple(_grouping_keys(report)) for report in reports})
    group_cols = [*keys, "user_id"] if uv_sets else keys
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(key) == 0, key) for key in keys))
    return (
        events.withColumns(purchase_key_cols)
        .groupingSets(
            [
                [*key_set, "user_id"] if key_set in uv_sets else [*key_set]
                for key_set in key_sets
            ],
            *group_cols,
        )
        .agg(grouped_by.alias("grouped_by"), *additive_totals())
        .groupBy("grouped_by", *keys)
        .agg(
            *sum_columns(*ADDITIVE_MEASURES),
            (F.count("user_id") if uv_sets else F.lit(0)).alias("uv"),
        )
    )


def build_reports(
    events: DataFrame, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Compute several reports from a single scan of the events, without caching the events.

    Each report is materialized for reuse by previews and sinks, and returned as one sorted partition.
    This is safe because report size is bounded by the number of dates, categories or provinces, or by a limit.
    """
    all_totals = materialize(_aggregate_grouping_sets(events, list(reports.values())))

    def materialize_report(name: str) -> DataFrame:
        report = reports[name]
        keys = _grouping_keys(report)
        totals = all_totals.where(F.col("grouped_by") == ",".join(sorted(keys))).select(
            *(F.col(key).alias(original) for key, original in zip(keys, report.keys)),
            *ADDITIVE_MEASURES,
            "uv",
        )
        return report.sort(materialize(report.present(totals)).coalesce(1))

    return run_concurrently(events.sparkSession, materialize_report, reports)


def build_standard_reports(
    events: DataFrame, top_n: int = DEFAULT_TOP_N
) -> dict[str, DataFrame]:
    return build_reports(events, standard_reports(top_n))


def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, users, purchases, units sold, GMV and conversion rate for the whole log."""
    return OVERALL.build(load_events(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, users, orders and GMV per day."""
    return DAILY.build(load_events(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, users, units sold, GMV and conversion rate per category, sorted by GMV descending."""
    return CATEGORY.build(load_events(spark, data_dir))


def province_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, views, orders and GMV per province, sorted by GMV descending."""
    return PROVINCE.build(load_events(spark, data_dir))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, orders and GMV per hour of day, aggregated across all dates."""
    return HOURLY.build(load_events(spark, data_dir))


def top_items_report(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top items by GMV. An item sold in multiple categories has a separate entry for each."""
    return replace(TOP_ITEMS, limit=top_n).build(load_events(spark, data_dir, BUY))


def star_schema_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report from a warehouse star schema instead of the event log."""
    return CATEGORY.build(as_events(star_schema_events(spark, data_dir)))
