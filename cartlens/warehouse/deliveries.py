"""Detect previously seen deliveries when the source provides no sequence number."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import row_count
from cartlens.operators.cleaning import clean
from cartlens.sources.tables import load_log, load_next_delivery
from cartlens.warehouse.ledger import Ledger


class Delivery(NamedTuple):
    events: DataFrame
    number: int


def fingerprint(df: DataFrame) -> str:
    """Compute a content fingerprint that is independent of row order and file layout."""
    return "{}x{}".format(
        *df.agg(row_count(), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first()
    )


def _registered_names(ledger: Ledger) -> list[str]:
    return [entry.partition("-")[2] for entry in ledger.entries()]


def resolve_delivery_number(spark: SparkSession, store_path: str, name: str) -> int:
    """Return the store's zero-based delivery number for ``name``, registering the next number if it is new."""
    ledger = Ledger(spark, f"{store_path}/_deliveries")
    registered = _registered_names(ledger)
    if name in registered:
        return registered.index(name)
    ledger.record(f"{len(registered):012d}-{name}")
    return len(registered)


def numbered_deliveries(
    spark: SparkSession, data_dir: str, store_path: str
) -> tuple[Delivery, Delivery]:
    """Load the history and the next delivery from ``data_dir``, cleaned and numbered for the given store.

    A store is initialized from one historical load, fingerprinted by its arrival times alone. A different
    history is rejected, because there is no way to tell which of its rows have already been applied.
    """
    log = load_log(spark, data_dir)
    incoming = load_next_delivery(spark, data_dir)
    history_name = f"history{fingerprint(log.select('received_at'))}"
    if _registered_names(Ledger(spark, f"{store_path}/_deliveries"))[:1] not in (
        [],
        [history_name],
    ):
        raise ValueError(
            f"{store_path} was built from another history; pass new rows as the next delivery"
        )
    return (
        Delivery(clean(log), resolve_delivery_number(spark, store_path, history_name)),
        Delivery(
            clean(incoming),
            resolve_delivery_number(spark, store_path, fingerprint(incoming)),
        ),
    )
