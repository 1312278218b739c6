"""Change-data-capture topics: after-image feeds, current-table merges and price history.

Events are JSON objects ``{"payload": {"before", "after", "source", "op",
"ts_ms"}}``. All after-image fields are kept as text: a JSON string as is,
a number as its literal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnlake.functions.jsontext import as_col, parse_json_object, parsed_once
from churnlake.operators.ordering import Key, first_by
from churnlake.sources.topics import TopicLog, stream_topics
from churnlake.streaming.runner import Trigger, start
from churnlake.workspace import job_root


def _event_schema(fields: list[str]) -> StructType:
    image = StructType([StructField(f, StringType(), True) for f in fields])
    payload = StructType(
        [
            StructField("before", image, True),
            StructField("after", image, True),
            StructField("op", StringType(), True),
            StructField("ts_ms", LongType(), True),
        ]
    )
    return StructType([StructField("payload", payload, True)])


def decoded_value(value: Column | str) -> Column:
    """The value as text when it is valid UTF-8; NULL for undecodable bytes and tombstones."""
    text = as_col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def after_image(records: DataFrame, fields: list[str]) -> DataFrame:
    """One row per record with ``payload.after``'s fields as text.

    A delete, a tombstone, a value without the payload wrapper, undecodable
    bytes or text that is not JSON give a row of NULLs; nothing is filtered.
    """
    ev = parsed_once(records, parse_json_object(decoded_value("value"), _event_schema(fields)), "e", [])
    return ev.select(*[F.col("e.payload.after")[f].alias(f) for f in fields])


def change_events(records: DataFrame, fields: list[str]) -> DataFrame:
    """Applicable change events: merge key, op, after-image, ts_ms, partition and offset.

    The key is ``after.id``, or ``before.id`` for a delete, as text. Tombstones,
    undecodable or non-JSON values, values without the payload wrapper and
    events without an id are skipped.
    """
    ev = parse_json_object(decoded_value("value"), _event_schema(fields))
    p = F.col("e.payload")
    op = p["op"]
    key = F.when(op == "d", F.coalesce(p["before"]["id"], p["after"]["id"])).otherwise(p["after"]["id"])
    out = parsed_once(records, ev, "e", ["partition", "offset"]).select(
        key.alias("key"),
        op.alias("op"),
        *[p["after"][f].alias(f) for f in fields],
        p["ts_ms"].alias("ts_ms"),
        F.col("partition"),
        F.col("offset"),
    )
    return out.where(F.col("key").isNotNull() & F.col("op").isin("c", "r", "u", "d"))


# Event order of a key: offset order within its partition.
EVENT_ORDER = [Key("offset", descending=True), Key("partition", descending=True)]


def latest_events(events: DataFrame) -> DataFrame:
    """The last event per key (a plain aggregate, combined map-side, so hot keys are cheap)."""
    return first_by(events, ["key"], EVENT_ORDER)


def current_table(events: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of keys whose last event is not a delete: the after-image, its ts_ms and source offset."""
    last = latest_events(events).where(F.col("op") != "d")
    image = [F.col(f) for f in fields if f != "id"]
    return last.select(F.col("key").alias("id"), *image, "ts_ms", F.col("offset").alias("source_offset"))


class ChangeMerge:
    """Merge a change stream into a current table: a compacted base plus a log of recent batches.

    Each micro-batch reduces its events to the last one per key and writes
    them to ``<table>/changes/batch_id=<n>``, replacing that batch's folder,
    so a batch replayed after a failure is written once. The current table
    is the last event per key over the newest base and the batches logged
    after it, deletes removed; it does not depend on how the stream was cut
    into batches. Every ``compact_every`` batches the last events are
    written as a new base (``<table>/base/upto=<n>``), so reads stay bounded
    by the table size plus the recent log.
    """

    def __init__(self, fields: list[str], table: str, compact_every: int = 50):
        self.fields = fields
        self.table = table
        self.compact_every = compact_every

    def _read(self, spark: SparkSession, path: str, more: str = "") -> DataFrame:
        """Logged events; the declared schema also covers folders in which no event was written."""
        fields = "".join(f"`{f}` string, " for f in self.fields)
        schema = f"key string, op string, {fields}ts_ms bigint, partition int, offset bigint{more}"
        return spark.read.schema(schema).parquet(path)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = latest_events(change_events(batch, self.fields))
        (
            events.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.table}/changes")
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.table}/base")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _bases(self, spark: SparkSession) -> list[int]:
        fs, path = self._fs(spark)
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        done = [n for n in names if n.startswith("upto=")]
        return sorted(int(n.split("=")[1]) for n in done if fs.exists(path.suffix(f"/{n}/_SUCCESS")))

    def _events(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        log = self._read(spark, f"{self.table}/changes", ", batch_id int")
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        bases = self._bases(spark)
        bases = [b for b in bases if upto is None or b <= upto]
        if not bases:
            return log.drop("batch_id")
        newest = bases[-1]
        base = self._read(spark, f"{self.table}/base/upto={newest}")
        return base.unionByName(log.where(F.col("batch_id") > newest).drop("batch_id"))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the last event per key over batches up to ``upto`` as a new base.

        Deletes stay in it, so that an older event arriving later cannot bring a key back.
        """
        latest_events(self._events(spark, upto)).write.mode("overwrite").parquet(f"{self.table}/base/upto={upto}")

    def current(self, spark: SparkSession) -> DataFrame:
        return current_table(self._events(spark), self.fields)


def run_merge(
    spark: SparkSession,
    log: TopicLog,
    topic: str,
    fields: list[str],
    table: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    compact_every: int = 50,
):
    """Start (or resume) merging a change topic into ``table``; returns the query and the merge."""
    merge = ChangeMerge(fields, table, compact_every)
    stream = stream_topics(spark, log, [topic]).select("value", "partition", "offset")
    query = start(stream.writeStream.foreachBatch(merge.merge_batch), checkpoint, trigger)
    return query, merge


def run_feed(
    spark: SparkSession,
    log: TopicLog,
    topic: str,
    fields: list[str],
    sink: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    sink_format: str = "parquet",
):
    """Start (or resume) an append-only after-image feed of ``topic``: each new row is emitted once."""
    stream = after_image(stream_topics(spark, log, [topic]), fields)
    writer = stream.writeStream.outputMode("append").format(sink_format)
    return start(writer, checkpoint, trigger, sink if sink_format != "console" else None)


# Events of one key are scanned in slices of this many consecutive offsets, so a
# hot key is spread over many tasks instead of one window partition.
SLICE_OFFSETS = 65_536


def price_history(events: DataFrame, slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """Validity intervals of each product's price from applied change events.

    A version starts at an upsert whose price text differs from the current
    version's (or when there is none); a delete ends the current version.

    The ordered scan per key runs in two levels: events are windowed per
    (key, offset slice), each slice is summarised (its last event, its
    number of version starts, its first version end), and those summaries
    (few rows per key) carry state from slice to slice.
    """
    ev = events.select("key", "op", "price", "ts_ms", "offset", "partition").withColumn(
        "slice", F.floor(F.col("offset") / F.lit(slice_offsets)).cast("bigint")
    )
    local = Window.partitionBy("key", "slice").orderBy("offset", "partition")
    ev = ev.withColumn("rn", F.row_number().over(local)).withColumn("l_op", F.lag("op").over(local)).withColumn(
        "l_price", F.lag("price").over(local)
    )
    # State entering each slice: the last event of the previous slice of the key.
    last = first_by(ev, ["key", "slice"], EVENT_ORDER, keep=["op", "price"])
    by_slice = Window.partitionBy("key").orderBy("slice")
    entering = last.select(
        "key",
        "slice",
        F.lag("op").over(by_slice).alias("p_op"),
        F.lag("price").over(by_slice).alias("p_price"),
    )
    ev = ev.join(entering, ["key", "slice"])
    first_in_slice = F.col("rn") == 1
    prev_op = F.when(first_in_slice, F.col("p_op")).otherwise(F.col("l_op"))
    prev_price = F.when(first_in_slice, F.col("p_price")).otherwise(F.col("l_price"))
    upsert = F.col("op") != "d"
    open_before = prev_op.isNotNull() & (prev_op != "d")
    starts = upsert & (~open_before | ~F.col("price").eqNullSafe(prev_price))
    ev = ev.withColumn("starts", starts).withColumn("ends_prev", open_before & ((F.col("op") == "d") | starts))
    ev = ev.withColumn("end_ts", F.when(F.col("ends_prev"), F.col("ts_ms")))
    # From here on only events that start or end a version matter.
    ev = ev.where(F.col("starts") | F.col("ends_prev"))
    # Local running count of starts, and the nearest later version end inside the slice.
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("key", "slice").orderBy(F.desc("offset"), F.desc("partition")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = ev.withColumn("cs", F.sum(F.col("starts").cast("int")).over(running)).withColumn(
        "next_end", F.last("end_ts", ignorenulls=True).over(later)
    )
    # Per slice: starts before it (version offset) and the first version end after it.
    end = F.when(F.col("end_ts").isNotNull(), F.struct("offset", "partition", "end_ts"))
    per_slice = ev.groupBy("key", "slice").agg(
        F.count_if("starts").alias("n_starts"), F.min(end)["end_ts"].alias("first_end")
    )
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(
        "key",
        "slice",
        F.coalesce(F.sum("n_starts").over(before), F.lit(0)).alias("v_base"),
        F.last("first_end", ignorenulls=True).over(after).alias("end_after"),
    )
    versions = numbered.where("starts").join(carry, ["key", "slice"])
    valid_to = F.coalesce(F.col("next_end"), F.col("end_after"))
    return versions.select(
        F.col("key").alias("id"),
        (F.col("v_base") + F.col("cs")).cast("int").alias("version"),
        "price",
        F.col("ts_ms").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def product_price_history(records: DataFrame) -> DataFrame:
    """Price versions of every product from the product change topic.

    The records are parsed once, into a table of slim events in a folder of this
    run, which every step of the history reads.
    """
    spark = records.sparkSession
    events = f"{job_root(spark, 'price_history')}/events"
    change_events(records, ["id", "price"]).write.parquet(events)
    return price_history(spark.read.parquet(events))
