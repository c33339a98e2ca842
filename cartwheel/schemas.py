"""Data contract of the platform: the record shapes every job agrees on.

Column names follow the messages the shop front-end emits (``UserId``,
``TotalPrice``, ``Products`` ...). Money is a double, times are UTC instants,
ids are opaque strings and every field may be null once data is stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [
        T.StructField("ProductId", T.StringType()),
        T.StructField("ItemCount", T.IntegerType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemDiscount", T.DoubleType()),
    ]
)

# One order, as decoded from a purchase message.
PURCHASE = T.StructType(
    [
        T.StructField("SessionId", T.StringType()),
        T.StructField("TimeStamp", T.TimestampType()),
        T.StructField("UserId", T.StringType()),
        T.StructField("TotalPrice", T.DoubleType()),
        T.StructField("OrderId", T.StringType()),
        T.StructField("PaymentType", T.StringType()),
        T.StructField("Products", T.ArrayType(PRODUCT)),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASE.fields]

# A purchase as stored in the lake: the order plus the micro-batch that wrote it.
LAKE_PURCHASE = T.StructType(PURCHASE.fields + [T.StructField("batch_id", T.LongType())])

ATTRIBUTES = T.StructType(
    [
        T.StructField("ProductId", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Discount", T.DoubleType()),
    ]
)

# One user event; its TimeStamp is kept as the text the client sent.
EVENT = T.StructType(
    [
        T.StructField("UserId", T.StringType()),
        T.StructField("SessionId", T.StringType()),
        T.StructField("EventName", T.StringType()),
        T.StructField("TimeStamp", T.StringType()),
        T.StructField("Attributes", ATTRIBUTES),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT.fields]

# A stored event document in the raw event log.
EVENT_DOCUMENT = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + EVENT.fields
    + [T.StructField("ingested_at", T.TimestampType())]
)

# A record of a message topic (one row per record, ordered by partition and offset).
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

EVENT_COUNT = T.StructType(
    [
        T.StructField("UserId", T.StringType()),
        T.StructField("EventName", T.StringType()),
        T.StructField("EventCount", T.LongType()),
    ]
)

EVENT_COUNT_KEYS = ["UserId", "EventName"]

PRODUCT_SALES = T.StructType(
    [T.StructField("ProductId", T.StringType()), T.StructField("TotalSold", T.LongType())]
)

PURCHASE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# An order that passed the ingress contract; ItemCount may be any 64-bit integer there.
ACCEPTED_PRODUCT = T.StructType(
    [
        T.StructField("ProductId", T.StringType()),
        T.StructField("ItemCount", T.LongType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemDiscount", T.DoubleType()),
    ]
)
