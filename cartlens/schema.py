"""Schemas and behaviour codes for the behaviour log."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Behaviour codes in purchase funnel order. The log may also contain other codes.
VIEW, FAVOURITE, CART, BUY = BEHAVIORS = ("pv", "fav", "cart", "buy")

# Raw log record schema, in CSV column order.
LOG_SCHEMA = (
    StructType()
    .add("event_time", StringType())
    .add("user_id", StringType())
    .add("item_id", StringType())
    .add("category", StringType())
    .add("behavior", StringType())
    .add("province", StringType())
    .add("price", DoubleType())
    .add("quantity", IntegerType())
)
LOG_FIELDS = tuple(LOG_SCHEMA.names)

# A valid event requires these fields in addition to a valid timestamp.
REQUIRED_FIELDS = ("user_id", "item_id", "category", "behavior", "province")

# Schema of log records as delivered by the collector.
DELIVERY_SCHEMA = StructType([*LOG_SCHEMA, StructField("received_at", TimestampType())])

# Schema of cleaned events.
EVENT_SCHEMA = (
    StructType([*LOG_SCHEMA])
    .add("event_ts", TimestampType())
    .add("event_date", DateType())
    .add("event_hour", IntegerType())
    .add("pay_amount", DoubleType())
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Catalogue change feed: each row is a full snapshot of an item, effective from changed_at.
LISTING_SCHEMA = (
    StructType()
    .add("change_id", LongType())
    .add("item_id", StringType())
    .add("changed_at", TimestampType())
    .add("on_sale", BooleanType())
    .add("category", StringType())
    .add("price", DoubleType())
    .add("title", StringType())
)
