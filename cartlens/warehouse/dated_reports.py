"""Date-partitioned reports that refresh only the partitions affected by a delivery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import storage
from cartlens.functions.measures import additive_totals, gmv, is_behavior, sum_columns
from cartlens.operators.ranking import top_per_group
from cartlens.operators.subtotals import aggregate_per_user
from cartlens.plans.reports import DEFAULT_TOP_N, TOP_ITEMS
from cartlens.schema import BUY, EVENT_SCHEMA
from cartlens.scratch import output_folder
from cartlens.warehouse.deliveries import numbered_deliveries
from cartlens.warehouse.ledger import Ledger
from cartlens.warehouse.partitions import read_dates, replace_partitions, stored_dates


@dataclass(frozen=True)
class DatedReport(ABC):
    """A report in ``<path>/report``, backed by per-delivery partial aggregates in ``<path>/parts``.

    Distinct counts and ranks cannot be updated from the final report alone, so each affected date is
    recomputed from its partial aggregates. The source events are never reread.
    """

    spark: SparkSession
    path: str

    @abstractmethod
    def summarize(self, events: DataFrame) -> DataFrame:
        """Compute partial aggregates of ``events``, including an ``event_date`` column."""

    @abstractmethod
    def finish(self, partials: DataFrame) -> DataFrame:
        """Build report rows from all partial aggregates for a set of dates, each tagged with its ``delivery``."""

    def apply(self, events: DataFrame, delivery_number: int) -> None:
        """Merge ``events`` into the report. Idempotent per ``delivery_number``, even after an interrupted run."""
        ledger = Ledger(self.spark, self.path)
        if str(delivery_number) in ledger:
            return
        partials_path = f"{self.path}/parts"
        new_partials = self._parts(events, delivery_number)
        replace_partitions(new_partials, partials_path, "delivery")
        affected_dates = stored_dates(
            self.spark, partials_path, holding=f"delivery={delivery_number}"
        )
        if affected_dates:
            partials = read_dates(
                self.spark, partials_path, new_partials.schema, affected_dates
            )
            replace_partitions(self.finish(partials), f"{self.path}/report")
        ledger.record(str(delivery_number))

    def read(self) -> DataFrame:
        schema = self.finish(
            self._parts(storage.empty_table(self.spark, EVENT_SCHEMA), 0)
        ).schema
        return storage.read_table(self.spark, f"{self.path}/report", schema)

    def _parts(self, events: DataFrame, delivery_number: int) -> DataFrame:
        return self.summarize(events).withColumn(
            "delivery", F.lit(delivery_number).cast("long")
        )


class DailyReport(DatedReport):
    """The daily report with exact distinct user counts and the first and last delivery to affect each date."""

    def summarize(self, events: DataFrame) -> DataFrame:
        return aggregate_per_user(events, "event_date").drop("sales_volume")

    def finish(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("event_date").agg(
            *sum_columns("events", "pv"),
            F.countDistinct("user_id").alias("uv"),
            *sum_columns("orders"),
            gmv().alias("gmv"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
        )

    def figures(self) -> DataFrame:
        return self.read().drop("first_delivery", "last_delivery")

    def changes(self, latest_delivery: int) -> DataFrame:
        """Return daily metrics with a ``status`` of inserted, updated or kept, relative to the latest delivery."""
        status = (
            F.when(F.col("first_delivery") == latest_delivery, "inserted")
            .when(F.col("last_delivery") == latest_delivery, "updated")
            .otherwise("kept")
        )
        return (
            self.read()
            .withColumn("status", status)
            .drop("first_delivery", "last_delivery")
        )


@dataclass(frozen=True)
class Leaderboard(DatedReport):
    """The best-selling items per date. Totals are retained for all items, as a refund can move any of them up."""

    top_n: int = DEFAULT_TOP_N

    def summarize(self, events: DataFrame) -> DataFrame:
        totals = (
            events.where(is_behavior(BUY))
            .groupBy("event_date", *TOP_ITEMS.keys)
            .agg(*additive_totals())
        )
        return totals.drop("events", "pv", "orders")

    def finish(self, partials: DataFrame) -> DataFrame:
        items = partials.groupBy("event_date", *TOP_ITEMS.keys).agg(
            *sum_columns("sales_volume"), gmv().alias("gmv")
        )
        ranked = top_per_group(
            items, ["event_date"], TOP_ITEMS.order, self.top_n, "item_rank"
        )
        return ranked.select(
            "event_date", "item_rank", *TOP_ITEMS.keys, *TOP_ITEMS.measures
        )


def daily_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily report from the log, then overwrite only the dates that the next delivery adds or updates."""
    path = output or output_folder(spark, "daily-report")
    history, incoming = numbered_deliveries(spark, data_dir, path)
    report = DailyReport(spark, path)
    report.apply(*history)
    report.apply(*incoming)
    return report.changes(incoming.number)
