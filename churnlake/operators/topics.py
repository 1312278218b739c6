"""Operators over message-log records (Kafka source columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.casts import lenient_int
from churnlake.functions.jsontext import is_json, parse_json_object, parsed_once, utf8_round_trip, utf8_text
from churnlake.functions.timebuckets import utc_hour_path, utc_hour_value
from churnlake.operators.timeline import with_value_before
from churnlake.schemas import CUSTOMER_FIELDS, SNAPSHOT_MESSAGE
from churnlake.workspace import job_root


def inspect_messages(records: DataFrame) -> DataFrame:
    """Topic, partition, offset, key and value as text, and whether the value is JSON."""
    value_text = utf8_text("value")
    return records.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        value_text.alias("value"),
        is_json(value_text).alias("value_json"),
    )


def payload_text(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8, and whether the value survives a round trip unchanged."""
    return records.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        utf8_round_trip("value").alias("round_trip"),
    )


def hour_buckets(records: DataFrame) -> DataFrame:
    """The UTC hour folder (``yyyy/MM/dd/HH``) and partition value (``yyyy-MM-dd-HH``) of each record's time."""
    ts = F.col("timestamp")
    return records.select(
        "topic", "partition", "offset", utc_hour_path(ts).alias("hour_path"), utc_hour_value(ts).alias("hour_value")
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Per topic: records, distinct (partition, key, value) messages, and repeats (producer retries).

    Grouping on the message itself keeps NULL keys and values equal to each
    other; partial aggregation collapses retries before the shuffle.
    """
    per_message = records.groupBy("topic", "partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_message.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_messages")
    )
    return out.withColumn("repeats", F.col("records") - F.col("distinct_messages"))


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact record count and a HyperLogLog++ estimate of distinct non-NULL keys."""
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def decode_snapshots(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Customer snapshot messages decoded against the message schema, leniently.

    A field whose JSON value does not fit its type is NULL and the others are
    kept; a NULL value or text that is not a JSON object gives all NULLs.
    """
    msg = parse_json_object(utf8_text("value"), SNAPSHOT_MESSAGE)
    return parsed_once(records, msg, "m", list(keep)).select(
        *keep, *[F.col(f"m.{f.name}").alias(f.name) for f in SNAPSHOT_MESSAGE.fields]
    )


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Silver rows of the snapshots in which a customer changed.

    A customer's first message is a creation (``c``), and one that differs
    from the message before it an update (``u``); repeated snapshots give no row. Messages
    without an integer customer id are skipped.
    """
    decoded = decode_snapshots(records, ("partition", "offset", "timestamp"))
    rows = decoded.select(
        lenient_int("customer_id").alias("customer_id"),
        F.struct(*CUSTOMER_FIELDS[1:]).alias("state"),
        F.unix_millis("timestamp").alias("ts_ms"),
        "timestamp",
        "partition",
        "offset",
    ).where("customer_id is not null")
    path = f"{job_root(records.sparkSession, 'snapshot_changes')}/messages"
    rows.write.parquet(path)
    rows = records.sparkSession.read.schema(rows.schema).parquet(path)
    rows = with_value_before(rows, "customer_id", ["ts_ms", "timestamp", "partition", "offset"], "state", "before")
    op = F.when(F.col("before").isNull(), "c").otherwise("u")
    changed = rows.where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("customer_id", "state.*", op.alias("op"), "ts_ms")
