"""Star schema for BI tools: the event log as a fact table and dimension tables with stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.measures import gmv_or_zero, row_count
from cartlens.operators.ordered import row_number, scan_in_order
from cartlens.operators.skew import Salt
from cartlens.scratch import materialize, output_folder
from cartlens.session import run_concurrently
from cartlens.storage import empty_table
from cartlens.warehouse.deliveries import numbered_deliveries
from cartlens.warehouse.ledger import Ledger

# Maps each dimension to its natural key column in the event log.
DIMENSIONS = {
    "user": "user_id",
    "item": "item_id",
    "category": "category",
    "province": "province",
}

_KEYS = [f"{name}_key" for name in DIMENSIONS]
_MEMBER_SCHEMA = "member string, surrogate_key bigint, load int"
_MEASURE_SCHEMA = (
    "event_ts timestamp, behavior string, price double, quantity int, pay_amount double"
)
_FACT_SCHEMA = ", ".join(
    [*(f"{key} bigint" for key in _KEYS), _MEASURE_SCHEMA, "load int"]
)


@dataclass(frozen=True)
class DimensionalModel:
    """The ``facts`` and ``dim_<name>`` tables under ``path``, partitioned by load.

    Loads are append-only, so existing keys and facts never change. A load is visible once recorded in the ledger.
    """

    spark: SparkSession
    path: str

    def load(self, events: DataFrame, load_id: int) -> None:
        """Append the new members and all facts in ``events``. Load IDs must increase; a replayed load is a no-op."""
        committed_loads = self._finished()
        if load_id in committed_loads:
            return
        if load_id < max(committed_loads, default=load_id):
            raise ValueError(
                f"load {load_id} comes too late: {self.path} is at load {max(committed_loads)}"
            )

        fields = [F.col(field).alias(name) for name, field in DIMENSIONS.items()]
        members = materialize(
            events.unpivot([], fields, "dimension", "member")
            .groupBy("dimension", "member")
            .count()
        )
        run_concurrently(
            self.spark,
            lambda name: self._add_members(name, members, load_id),
            DIMENSIONS,
        )

        facts = events
        # Join the small dimensions first, so their strings are replaced by keys before the facts are shuffled.
        for name, field in reversed(DIMENSIONS.items()):
            keys = self._read(
                f"dim_{name}", _MEMBER_SCHEMA, [*committed_loads, load_id]
            ).drop("load")
            key_counts = members.where(F.col("dimension") == name).select(
                F.col("member").alias(field), "count"
            )
            facts = Salt.for_lookups(events, [field]).look_up(
                facts, keys.toDF(field, f"{name}_key"), key_counts
            )
        self._write(
            facts.select(*_KEYS, *StructType.fromDDL(_MEASURE_SCHEMA).names),
            "facts",
            load_id,
        )
        Ledger(self.spark, self.path).record(str(load_id))

    def dimension(self, name: str) -> DataFrame:
        """Return each ``member`` with its ``surrogate_key`` (consecutive from 1) and the ``load`` that inserted it."""
        return self._read(f"dim_{name}", _MEMBER_SCHEMA, self._finished())

    def facts(self) -> DataFrame:
        return self._read("facts", _FACT_SCHEMA, self._finished())

    def member_totals(self) -> DataFrame:
        """Return the event count and GMV of every dimension member, scanning the fact table once."""
        keys = [F.col(key).alias(name) for name, key in zip(DIMENSIONS, _KEYS)]
        totals = (
            self.facts()
            .unpivot("pay_amount", keys, "dimension", "surrogate_key")
            .groupBy("dimension", "surrogate_key")
            .agg(row_count().alias("events"), gmv_or_zero().alias("gmv"))
        )
        members = (
            self.dimension(name).withColumn("dimension", F.lit(name))
            for name in DIMENSIONS
        )
        return (
            reduce(DataFrame.union, members)
            .join(totals, ["dimension", "surrogate_key"])
            .select(
                "dimension",
                "member",
                "surrogate_key",
                F.col("load").alias("first_load"),
                "events",
                "gmv",
            )
        )

    def _add_members(self, name: str, members: DataFrame, load_id: int) -> None:
        existing = self.dimension(name)
        new = materialize(
            members.where(F.col("dimension") == name)
            .select("member")
            .join(existing, "member", "left_anti")
        )
        numbered = scan_in_order(new, [], ["member"], place=row_number())
        surrogate_key = (F.col("place") + existing.count()).alias("surrogate_key")
        self._write(numbered.select("member", surrogate_key), f"dim_{name}", load_id)

    def _finished(self) -> list[int]:
        return [int(entry) for entry in Ledger(self.spark, self.path).entries()]

    def _write(self, df: DataFrame, table: str, load_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{table}/load={load_id}")

    def _read(self, table: str, schema: str, load_ids: list[int]) -> DataFrame:
        if not load_ids:
            return empty_table(self.spark, StructType.fromDDL(schema))
        table_path = f"{self.path}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(*(f"{table_path}/load={load_id}" for load_id in load_ids))


def dimensional_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the event log and the next delivery into the star schema, and return each member's key and totals."""
    model = DimensionalModel(spark, output or output_folder(spark, "dimensional-model"))
    for events, delivery_id in numbered_deliveries(spark, data_dir, model.path):
        model.load(events, delivery_id + 1)
    return model.member_totals()
