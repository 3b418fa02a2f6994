"""Schemas and column lists of every stage of the order flow."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()

# The 18 fields of one order record, in export order (the CSV field positions).
EXTRACT_FIELDS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "payment_type",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "order_item_id",
    "product_id",
    "seller_ids",
    "shipping_limit_date",
    "price",
    "freight_value",
]

# The record as logged and served: load time first, then the export fields.
RECORD_FIELDS = ["log_time"] + EXTRACT_FIELDS

TIME_FIELDS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "shipping_limit_date",
]
INT_FIELDS = ["payment_sequential", "payment_installments", "order_item_id"]
MONEY_FIELDS = ["payment_value", "price", "freight_value"]

# Fields an order record must carry (the rest are optional).
REQUIRED_FIELDS = [
    "log_time",
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "order_item_id",
    "price",
    "freight_value",
]
ID_FIELDS = ["order_id", "customer_id"]
MAX_ID_LENGTH = 32


def _type_of(name: str) -> T.DataType:
    if name == "log_time" or name in TIME_FIELDS:
        return NTZ
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in MONEY_FIELDS:
        return MONEY
    if name in ("product_id", "seller_ids"):
        return T.ArrayType(T.StringType())
    return T.StringType()


ORDER_LOG_SCHEMA = T.StructType([T.StructField(n, _type_of(n)) for n in RECORD_FIELDS])

# Raw export: every field as text, plus the line position.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in EXTRACT_FIELDS]
)

# The record as landed JSON or decoded from a message: amounts as double.
RECORD_JSON_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n in MONEY_FIELDS else _type_of(n))
        for n in RECORD_FIELDS
    ]
)

# Staging stores the record in this order (payment_sequential before payment_type).
STAGING_RECORD_ORDER = [
    "log_time",
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "order_item_id",
    "product_id",
    "seller_ids",
    "shipping_limit_date",
    "price",
    "freight_value",
]

# Columns a collection run writes to staging.
STAGING_COLUMNS = ["ack_id", "timestamp"] + STAGING_RECORD_ORDER + ["publish_time", "ordering_key"]

# Columns of a staging row as collection produces it, record fields in record order.
STAGED_COLUMNS = ["ack_id", "timestamp"] + RECORD_FIELDS + ["publish_time", "ordering_key"]

STAGING_SCHEMA = T.StructType(
    [T.StructField("ack_id", T.StringType()), T.StructField("timestamp", NTZ)]
    + [
        T.StructField(n, T.StringType() if n == "seller_ids" else _type_of(n))
        for n in STAGING_RECORD_ORDER
    ]
    + [
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
    ]
)

# Record key of a staged record: redeliveries and republished copies share it.
RECORD_KEY = ["order_id", "order_item_id", "payment_sequential", "log_time"]

# Operational columns that curation removes before the completeness check.
CURATION_DROPPED = [
    "id",
    "order_estimated_delivery_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "delivery_attempt",
    "ordering_key",
]

FACT_COLUMNS = [
    "ack_id",
    "timestamp",
    "log_time",
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "order_item_id",
    "product_id",
    "seller_ids",
    "shipping_limit_date",
    "price",
    "freight_value",
    "publish_time",
    "delivery_time",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("ack_id", T.StringType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("data", T.StringType()),
                    T.StructField("message_id", T.StringType()),
                    T.StructField("publish_time", T.TimestampType()),
                    T.StructField("ordering_key", T.StringType()),
                ]
            ),
        ),
        T.StructField("delivery_attempt", T.IntegerType()),
    ]
)
