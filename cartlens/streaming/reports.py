"""Reports updated incrementally from the event stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlens.functions.measures import (
    gmv,
    gmv_or_zero,
    is_behavior,
    order_count,
    sum_columns,
    units_sold,
    view_count,
)
from cartlens.operators.cleaning import clean
from cartlens.operators.ranking import top_per_group
from cartlens.plans.reports import DEFAULT_TOP_N, TOP_ITEMS
from cartlens.schema import BUY
from cartlens.streaming.job import (
    StreamJob,
    compute_replayed,
    foreach_batch,
    is_first_batch_of_group,
    with_batch_time,
)
from cartlens.streaming.lateness import WatermarkedJob, event_count
from cartlens.streaming.latest import LatestRows
from cartlens.warehouse.keyed_table import KeyedTable

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"

_DAILY_SCHEMA = "event_date date, totals struct<events: bigint, pv: bigint, orders: bigint, gmv: double>, uv bigint"


class LiveDailyReport(StreamJob):
    """Maintain the daily report, applying each row to its event date however late it arrives.

    State holds each date's running totals and distinct users, so a batch only processes its own rows.
    """

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/report",
            StructType.fromDDL(_DAILY_SCHEMA),
            self._fold,
        )

    @staticmethod
    def _fold(changes: DataFrame) -> DataFrame:
        """Merge changes per date, keeping the latest totals (highest event count) and summing new users."""
        return changes.groupBy("event_date").agg(
            F.max("totals").alias("totals"), *sum_columns("uv")
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        if not self._table().upsert(self._fold(changes), batch_id):
            compute_replayed(changes)

    def writers(self) -> dict[str, DataStreamWriter]:
        is_daily_total = F.col("user_id").isNull()
        totals = F.struct(
            event_count(),
            view_count().alias("pv"),
            order_count().alias("orders"),
            gmv().alias("gmv"),
        )
        changes = (
            with_batch_time(clean(self.deliveries()))
            .withColumn("user_id", F.explode(F.array("user_id", F.lit(None))))
            .groupBy("event_date", "user_id")
            .agg(
                F.when(is_daily_total, totals).alias("totals"),
                is_first_batch_of_group().alias("is_new"),
            )
            .where(is_daily_total | F.col("is_new"))
            .select(
                "event_date", "totals", (~is_daily_total).cast("bigint").alias("uv")
            )
        )
        return {"main": foreach_batch(changes, self._store)}

    def result(self) -> DataFrame:
        report = self._table().read()
        return report.select(
            "event_date",
            "totals.events",
            "totals.pv",
            "uv",
            "totals.orders",
            "totals.gmv",
        )


@dataclass(frozen=True)
class LiveLeaderboard(StreamJob):
    """Maintain each day's ``top_n`` best-selling items, refreshed after every batch.

    State holds running totals for all items. Each day is re-ranked from its previous top N and the changed items.
    Its other items are only reread if refunds leave fewer than N candidates at or above the previous cutoff.
    """

    top_n: int = DEFAULT_TOP_N

    def _sales(self) -> DataFrame:
        purchases = clean(self.deliveries().where(is_behavior(BUY))).groupBy(
            "event_date", *TOP_ITEMS.keys
        )
        return purchases.agg(units_sold().alias("sales_volume"), gmv().alias("gmv"))

    def _totals(self) -> LatestRows:
        return LatestRows(
            self.spark,
            f"{self.output}/totals",
            self._sales(),
            ["event_date", *TOP_ITEMS.keys],
        )

    def _board(self) -> LatestRows:
        rankings = self._sales().select(
            "event_date",
            F.lit(0).alias("item_rank"),
            *TOP_ITEMS.keys,
            *TOP_ITEMS.measures,
        )
        return LatestRows(
            self.spark, f"{self.output}/board", rankings, ["event_date", "item_rank"]
        )

    def _best(self, items: DataFrame, *tie_breakers: str) -> DataFrame:
        return top_per_group(
            items,
            ["event_date"],
            [*TOP_ITEMS.order, *tie_breakers],
            self.top_n,
            "item_rank",
        )

    def _refresh(self, changes: DataFrame, batch_id: int) -> None:
        totals = self._totals()
        leaderboard = self._board()
        changes.persist()
        try:
            dates = [
                date for (date,) in changes.select("event_date").distinct().collect()
            ]
            totals.upsert(changes, batch_id)
            previous = leaderboard.read().where(F.col("event_date").isin(dates))
            unchanged = previous.join(
                changes, ["event_date", *TOP_ITEMS.keys], "left_anti"
            ).drop("item_rank")
            cutoffs = (
                previous.where(F.col("item_rank") == self.top_n)
                .drop("item_rank")
                .withColumn("is_bar", F.lit(True))
            )
            ranked = self._best(
                changes.unionByName(unchanged).unionByName(
                    cutoffs, allowMissingColumns=True
                ),
                "is_bar",
            )
            if rebuild_dates := [
                date
                for (date,) in ranked.where("is_bar").select("event_date").collect()
            ]:
                needs_rebuild = F.col("event_date").isin(rebuild_dates)
                ranked = (
                    ranked.where(~needs_rebuild)
                    .drop("is_bar")
                    .unionByName(self._best(totals.read().where(needs_rebuild)))
                )
            leaderboard.upsert(ranked, batch_id)
        finally:
            changes.unpersist()

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"main": foreach_batch(self._sales(), self._refresh)}

    def result(self) -> DataFrame:
        return self._board().read()


class CategoryWindows(WatermarkedJob):
    """Aggregate views, orders and sales per category over one-hour windows that slide every 15 minutes.

    A window is stored as soon as it has rows and updated until the watermark closes it.
    """

    def _table(self) -> LatestRows:
        windows = (
            self.timely_events()
            .groupBy(F.window("event_ts", WINDOW_LENGTH, WINDOW_STEP), "category")
            .agg(
                event_count(),
                view_count().alias("pv"),
                order_count().alias("orders"),
                gmv_or_zero().alias("gmv"),
            )
            .where(F.col("events") > 0)
            .select(
                F.col("window.start").alias("window_start"),
                "category",
                "events",
                "pv",
                "orders",
                "gmv",
            )
        )
        return LatestRows(
            self.spark, f"{self.output}/windows", windows, ["window_start", "category"]
        )

    def main_writer(self) -> DataStreamWriter:
        return self._table().writer()

    def result(self) -> DataFrame:
        return self._table().read()
