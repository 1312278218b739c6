"""Message volume per topic in one-hour event-time windows, late records included.

The windowed count keeps its state bounded by a watermark (the lateness
allowance). The query runs in update mode: every micro-batch emits the
windows it changed, and ``foreachBatch`` records them under
``<table>/updates/batch_id=<n>`` (replaced when a batch is replayed). The
result table is the latest count per (topic, window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.ordering import Key, first_by
from churnlake.sources.topics import TopicLog, stream_topics
from churnlake.streaming.runner import Trigger, start


def hourly_counts(records: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Streaming count per topic and UTC hour window of the record timestamp."""
    return (
        records.withWatermark("timestamp", lateness)
        .groupBy("topic", F.window("timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "topic",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
        )
    )


class WindowTable:
    """Latest emitted count per (topic, window_start), kept as per-batch update folders."""

    def __init__(self, table: str):
        self.table = table

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.table}/updates")
        )

    def current(self, spark: SparkSession) -> DataFrame:
        schema = "topic string, window_start timestamp, window_end timestamp, records bigint, batch_id int"
        updates = spark.read.schema(schema).parquet(f"{self.table}/updates")
        latest = first_by(updates, ["topic", "window_start"], [Key("batch_id", descending=True)])
        return latest.select("topic", "window_start", "window_end", "records")


def run_hourly_volume(
    spark: SparkSession,
    log: TopicLog,
    table: str,
    checkpoint: str,
    lateness: str = "7 days",
    trigger: Trigger = Trigger(interval="1 minute"),
):
    """Start (or resume) counting records per topic and hour; returns the query and its result table."""
    counts = hourly_counts(stream_topics(spark, log), lateness)
    target = WindowTable(table)
    writer = counts.writeStream.outputMode("update").foreachBatch(target.write_batch)
    return start(writer, checkpoint, trigger), target
