"""Table schemas of the event lake.

Every field is nullable: producers are not trusted, so decoding never rejects a
record and the rollups treat a missing value as data (a null category is a group
of its own).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight event fields, in the order the bronze table stores them.
EVENT_FIELDS = (
    "event_id",
    "event_time",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "category",
    "price",
)

EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

WINDOW = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("category", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("total_events", T.LongType()),
    ]
)

# Columns of a topic record, as a Kafka source yields them and as archived
# topic dumps store them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("rule", T.StringType(), False),
        T.StructField("observed", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)

VISIT = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("ended", T.TimestampType()),
        *[T.StructField(name, T.LongType()) for name in ("events", "views", "carts", "removals", "purchases")],
    ]
)

# A topic record that was set aside, as it was sent, and why.
QUARANTINED = T.StructType(
    [field for name in ("partition", "offset", "timestamp", "value") for field in TOPIC_RECORD.fields if field.name == name]
    + [T.StructField("reason", T.StringType())]
)
