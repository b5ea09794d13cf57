"""Per-user lifetime summary, updated incrementally from each delivery without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.measures import (
    round_to_cents,
    order_count,
    row_count,
    sum_columns,
)
from cartlens.scratch import output_folder
from cartlens.warehouse.deliveries import numbered_deliveries
from cartlens.warehouse.keyed_table import KeyedTable

# pay_amount is stored unrounded so that rounding errors do not accumulate across deliveries.
_SUMMARY_SCHEMA = (
    "user_id string, first_ts timestamp, last_ts timestamp, events bigint, orders bigint, "
    "pay_amount double, last_province string"
)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate to one summary per user, taking the latest event's province (the smallest value on ties)."""
    latest_first = F.struct(-F.unix_seconds("last_ts"), "last_province")
    return summaries.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *sum_columns("events", "orders", "pay_amount"),
        F.min(latest_first)["last_province"].alias("last_province"),
    )


class UserSummary:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(_SUMMARY_SCHEMA), _merge_summaries
        )

    def apply(self, events: DataFrame, delivery_id: int) -> None:
        """Upsert user summaries from ``events``. Replaying a ``delivery_id`` is a no-op."""
        per_province = events.groupBy(
            "user_id", F.col("province").alias("last_province")
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            row_count().alias("events"),
            order_count().alias("orders"),
            *sum_columns("pay_amount"),
        )
        self._table.upsert(_merge_summaries(per_province), delivery_id)

    def read(self) -> DataFrame:
        gmv = round_to_cents(F.coalesce("pay_amount", F.lit(0.0))).alias("gmv")
        return self._table.read().select(
            "user_id", "first_ts", "last_ts", "events", "orders", gmv, "last_province"
        )


def user_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user summary from the event log, upsert the next delivery, and return the table."""
    path = output or output_folder(spark, "user-summary")
    summary = UserSummary(spark, path)
    for delivery in numbered_deliveries(spark, data_dir, path):
        summary.apply(*delivery)
    return summary.read()
