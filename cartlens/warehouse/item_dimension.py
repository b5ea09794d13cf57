"""Dimension of items currently on sale, maintained from the catalogue's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.plans.catalogue import current_listings
from cartlens.schema import LISTING_SCHEMA
from cartlens.scratch import output_folder
from cartlens.sources.tables import load_listings
from cartlens.warehouse.deliveries import fingerprint, resolve_delivery_number
from cartlens.warehouse.keyed_table import KeyedTable

FEED_BATCHES = 3


class ItemDimension:
    """Current item state. Delisted items are soft-deleted so that a backdated change cannot restore them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, LISTING_SCHEMA, current_listings)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Insert, update and soft-delete items. Duplicate changes and replayed batches have no effect."""
        self._table.upsert(current_listings(changes), batch_id)

    def apply_feed(self, feed: DataFrame) -> None:
        """Apply a feed in equal-width ``change_id`` ranges, unless an identical feed was already applied.

        A feed with additional records is reapplied in full, since new changes may not have the highest IDs.
        """
        min_id, max_id = feed.agg(F.min("change_id"), F.max("change_id")).first()
        if min_id is None:
            return
        width = (max_id - min_id) // FEED_BATCHES + 1
        first_batch_id = FEED_BATCHES * resolve_delivery_number(
            feed.sparkSession, self._table.path, fingerprint(feed)
        )
        for batch_id, start in enumerate(
            range(min_id, max_id + 1, width), first_batch_id
        ):
            self.apply(
                feed.where(
                    F.col("change_id").between(start, min(start + width - 1, max_id))
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        on_sale = self._table.read().where(F.col("on_sale"))
        return on_sale.select(
            "item_id", "change_id", "changed_at", "category", "price", "title"
        )


def item_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the item dimension in batches and return the items currently on sale."""
    dimension = ItemDimension(spark, output or output_folder(spark, "item-dimension"))
    dimension.apply_feed(load_listings(spark, data_dir))
    return dimension.read()
