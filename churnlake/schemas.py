"""Schemas of the customer data platform's layers and messages."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight customer attributes, in the order every layer uses them.
CUSTOMER_FIELDS = [
    "customer_id",
    "age",
    "country",
    "gender",
    "annual_income_usd",
    "total_orders",
    "avg_order_value",
    "churn",
]

# Typed customer attributes: integers, doubles, and text kept as text.
CUSTOMER_TYPES = {
    "customer_id": "int",
    "age": "int",
    "country": "string",
    "gender": "string",
    "annual_income_usd": "double",
    "total_orders": "int",
    "avg_order_value": "double",
    "churn": "int",
}

# A snapshot message keeps the customer id as text.
SNAPSHOT_TYPES = dict(CUSTOMER_TYPES, customer_id="string")

_SPARK_TYPES = {"int": IntegerType(), "double": DoubleType(), "string": StringType()}


def typed_struct(types: dict[str, str]) -> StructType:
    return StructType([StructField(k, _SPARK_TYPES[v], True) for k, v in types.items()])


SNAPSHOT_MESSAGE = typed_struct(SNAPSHOT_TYPES)

# Silver: the typed customer attributes plus the change operation and time.
SILVER = StructType(
    typed_struct(CUSTOMER_TYPES).fields
    + [StructField("op", StringType(), True), StructField("ts_ms", LongType(), True)]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Bronze as read: both envelopes, every data field as text.
BRONZE_READER = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("ts_ms", LongType(), True),
        StructField("op", StringType(), True),
        StructField("kafka_ts", LongType(), True),
        StructField(
            "data", StructType([StructField(c, StringType(), True) for c in CUSTOMER_FIELDS]), True
        ),
    ]
)

# A message log record, with the columns a Kafka source delivers.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# After-image fields of the three change-data-capture topics.
CHANGE_FIELDS = {
    "customers": ["id", "name", "email"],
    "orders": ["id", "customer_id", "product_id", "quantity"],
    "products": ["id", "name", "price"],
}

# Default topic names of the platform's message log.
SNAPSHOT_TOPIC = "crm_customers"
CHANGE_TOPICS = {
    "customers": "shopdb.public.customers",
    "orders": "shopdb.public.orders",
    "products": "shopdb.public.products",
}

# Gold: the ten customer KPIs.
GOLD_COLUMNS = [
    "rows_total",
    "customers_distinct",
    "churned_customers",
    "churn_rate",
    "avg_age",
    "avg_income_usd",
    "avg_total_orders",
    "avg_order_value_mean",
    "min_ts_ms",
    "max_ts_ms",
]

# Training features of the churn model, numeric first in model order.
NUMERIC_FEATURES = ["age", "annual_income_usd", "total_orders", "avg_order_value"]
CATEGORICAL_FEATURES = ["country", "gender"]
LABEL = "churn"
# Order in which the training run lists the features it used.
FEATURE_LOG_ORDER = ["age", "country", "gender", "annual_income_usd", "total_orders", "avg_order_value"]
