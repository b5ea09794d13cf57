"""An upsert sink for update-mode aggregations that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlens.streaming.job import compute_replayed, foreach_batch
from cartlens.warehouse.keyed_table import KeyedTable


class LatestRows:
    """A table at ``path`` that stores the latest row of ``updates`` for each key.

    Keys whose latest row matches ``removed`` are treated as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        updates: DataFrame,
        keys: Sequence[str],
        removed: Column | None = None,
    ) -> None:
        self._updates, self._keys = updates, list(keys)
        schema = StructType([*updates.schema]).add("batch", "long")
        self._table = KeyedTable(spark, path, schema, self._latest, removed)

    def writer(self) -> DataStreamWriter:
        return foreach_batch(self._updates, self._write)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch's changed rows and return whether the batch was new."""
        return self._table.upsert(
            df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if not self.upsert(df, batch_id):
            compute_replayed(df)

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(column for column in df.columns if column not in self._keys)
        )
        latest = df.groupBy(*self._keys).agg(F.max_by(values, "batch").alias("latest"))
        return latest.select(*self._keys, "latest.*").select(*df.columns)
