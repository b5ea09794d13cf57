"""Streaming cart jobs: cart-to-purchase matching and open cart tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartlens.functions.measures import is_behavior
from cartlens.functions.times import SECONDS_PER_HOUR, floor_div
from cartlens.operators.cleaning import clean
from cartlens.operators.skew import explode_range
from cartlens.schema import BUY, CART
from cartlens.streaming.job import StreamJob
from cartlens.streaming.lateness import WatermarkedJob, event_count
from cartlens.streaming.latest import LatestRows

MATCH_SECONDS = SECONDS_PER_HOUR


class CartPurchaseJoin(WatermarkedJob):
    """Join each cart addition to purchases of the same item by the same user within the next hour.

    Unmatched additions are written with a null ``buy_ts`` to trigger a reminder. Both sides are
    pre-aggregated per second and joined on hourly buckets, so state per key is bounded by time rather than
    event volume. The trade-off is that matches, like reminders, wait for the watermark.
    """

    waits_for_watermark = True

    def _moments(self, behavior: str, *extra_columns: str) -> DataFrame:
        # Spark pushes null join key filters down to the source, which would drop heartbeats before the watermark.
        counts_per_second = (
            self.timely_events(is_behavior(behavior))
            .fillna("", ["user_id", "item_id"])
            .groupBy(
                F.window("event_ts", "1 second"), "user_id", "item_id", *extra_columns
            )
            .agg(event_count())
            .where(F.col("events") > 0)
        )
        # window_time, the window's last instant, propagates the watermark to the join.
        window_time = F.window_time("window").alias("moment")
        return counts_per_second.select(
            "user_id", "item_id", window_time, *extra_columns, "events"
        )

    def _matches(self) -> DataFrame:
        hour = floor_div(F.unix_seconds("moment"), MATCH_SECONDS)
        carts = self._moments(CART).withColumn("cart_hour", hour).alias("cart")
        buys = (
            self._moments(BUY, "pay_amount")
            .withColumn("cart_hour", F.explode(F.array(hour - 1, hour)))
            .alias("buy")
        )
        cart_time = F.col("cart.moment")
        buy_time = F.col("buy.moment")
        join_conditions = [
            *(
                F.col(f"cart.{key}") == F.col(f"buy.{key}")
                for key in ("user_id", "item_id", "cart_hour")
            ),
            buy_time >= cart_time,
            buy_time <= cart_time + F.expr(f"INTERVAL {MATCH_SECONDS} SECONDS"),
        ]
        return carts.join(buys, join_conditions, "left").select(
            "cart.user_id",
            "cart.item_id",
            F.timestamp_seconds(F.unix_seconds(cart_time)).alias("cart_ts"),
            F.timestamp_seconds(F.unix_seconds(buy_time)).alias("buy_ts"),
            "pay_amount",
            (F.col("cart.events") * F.coalesce("buy.events", F.lit(1))).alias("pairs"),
        )

    def main_writer(self) -> DataStreamWriter:
        return self.append_to("matches", self._matches())

    def result(self) -> DataFrame:
        """Return one row per event pair, expanding identical pairs that are stored once with a count."""
        matches = self.stored("matches", self._matches().schema)
        return explode_range(matches, F.col("pairs"), "copy").drop("pairs", "copy")


class OpenCarts(StreamJob):
    """Track the items each user has not purchased since last adding them to the cart.

    Events are ordered by event time however late they arrive, so state retains both timestamps for each
    user and item indefinitely.
    """

    def _table(self) -> LatestRows:
        last_cart = F.max(
            F.when(
                is_behavior(CART),
                F.struct(F.col("event_ts").alias("cart_ts"), "quantity"),
            )
        )
        last_buy = F.max(F.when(is_behavior(BUY), F.col("event_ts")))
        is_open = last_cart.isNotNull() & (
            last_buy.isNull() | (last_cart["cart_ts"] > last_buy)
        )
        carts = (
            clean(self.deliveries())
            .where(is_behavior(CART, BUY))
            .groupBy("user_id", "item_id")
            .agg(F.when(is_open, last_cart).alias("open"))
            .select("user_id", "item_id", "open.*")
        )
        return LatestRows(
            self.spark,
            f"{self.output}/carts",
            carts,
            ["user_id", "item_id"],
            removed=F.col("cart_ts").isNull(),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"main": self._table().writer()}

    def result(self) -> DataFrame:
        return self._table().read()
