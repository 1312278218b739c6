"""Batch jobs over the message log (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators import reconcile
from churnlake.operators import topics as ops
from churnlake.schemas import CHANGE_FIELDS, CHANGE_TOPICS, SILVER, SNAPSHOT_TOPIC, TOPIC_RECORD
from churnlake.sources.layers import read_parquet, read_table, write_parquet
from churnlake.workspace import job_root


# UTC hour of each record time, from epoch microseconds (independent of any time zone setting).
HOUR_BUCKETS_SQL = """
SELECT topic, "partition", "offset",
       strftime(make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000), '%Y/%m/%d/%H') AS hour_path,
       strftime(make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000), '%Y-%m-%d-%H') AS hour_value
FROM topic_records
"""

RETRY_DUPLICATES_SQL = """
SELECT topic, count(*)::BIGINT AS records,
       (SELECT count(*) FROM (SELECT DISTINCT "partition", key, value FROM topic_records t2 WHERE t2.topic = t.topic))::BIGINT
         AS distinct_messages,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT "partition", key, value FROM topic_records t2 WHERE t2.topic = t.topic)))::BIGINT
         AS repeats
FROM topic_records t GROUP BY topic
"""


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_records", TOPIC_RECORD)


def topic_message_inspect(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the three change topics with key and value as text and a JSON flag."""
    df = records(spark, tables)
    return ops.inspect_messages(df.where(df.topic.isin(list(CHANGE_TOPICS.values()))))


def utf8_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Key and value bytes as text, flagging values that are not valid UTF-8."""
    return ops.payload_text(records(spark, tables))


def hour_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """The UTC hour folder and partition value each record would be landed under."""
    return ops.hour_buckets(records(spark, tables))


def topic_retry_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Producer retries per topic."""
    return ops.retry_duplicates(records(spark, tables))


def approx_customers_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct entity keys per change topic."""
    df = records(spark, tables)
    return ops.approx_distinct_keys(df.where(df.topic.isin(list(CHANGE_TOPICS.values()))))


def snapshot_message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Customer snapshot messages decoded against the message schema."""
    df = records(spark, tables)
    return ops.decode_snapshots(df.where(df.topic == SNAPSHOT_TOPIC))


def snapshot_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """A silver history of real changes, from customer snapshots that are published again and again."""
    df = records(spark, tables)
    silver = f"{job_root(spark, 'snapshot_history')}/silver"
    write_parquet(ops.snapshot_changes(df.where(df.topic == SNAPSHOT_TOPIC)), silver)
    return read_parquet(spark, silver, SILVER)


def order_value_at_price(spark: SparkSession, tables: str) -> DataFrame:
    """Every current order valued at the product price in force when it last changed."""
    return reconcile.orders_at_price(records(spark, tables))


def source_replica_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and products whose source rows and change topics do not agree."""
    found = [
        reconcile.replica_differences(
            read_table(spark, tables, f"{entity[:-1]}_rows"), reconcile.replica(records(spark, tables), entity), entity, CHANGE_FIELDS[entity][1:]
        )
        for entity in ("orders", "products")
    ]
    return found[0].union(found[1])
