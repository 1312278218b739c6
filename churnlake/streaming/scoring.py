"""Scoring customer snapshot messages with a saved churn model as they arrive.

The model is loaded once when the query starts; its transform is part of
the streaming plan, so every micro-batch is scored by the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.casts import lenient_double
from churnlake.functions.jsontext import parse_json_object, parsed_once, utf8_text
from churnlake.operators.ml.model import churn_probability
from churnlake.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from churnlake.sources.topics import TopicLog, stream_topics
from churnlake.streaming.runner import Trigger, start

_MESSAGE = ", ".join(f"`{c}`: string" for c in ["customer_id"] + NUMERIC_FEATURES + CATEGORICAL_FEATURES)


def snapshot_features(records: DataFrame) -> DataFrame:
    """Features of snapshot messages that are JSON objects (numeric text counts as a number, NaN as missing)."""
    msg = parse_json_object(utf8_text("value"), StructType.fromDDL(_MESSAGE.replace("`: ", "` ")))
    rows = parsed_once(records, msg, "m", ["partition", "offset"]).where(F.col("m").isNotNull())
    return rows.select(
        "partition",
        "offset",
        F.col("m.customer_id").alias("customer_id"),
        *[lenient_double(F.col(f"m.{c}")).alias(c) for c in NUMERIC_FEATURES],
        *[F.col(f"m.{c}").alias(c) for c in CATEGORICAL_FEATURES],
    )


def score_snapshots(model: PipelineModel, records: DataFrame) -> DataFrame:
    """partition, offset, customer_id, churn probability and class (1 when probability > 0.5)."""
    scored = model.transform(snapshot_features(records))
    p = churn_probability()
    return scored.select("partition", "offset", "customer_id", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def run_stream_scoring(
    spark: SparkSession,
    log: TopicLog,
    topic: str,
    model: PipelineModel,
    sink: str,
    checkpoint: str,
    trigger: Trigger = Trigger(interval="30 seconds"),
):
    """Start (or resume) scoring ``topic`` into a Parquet sink."""
    scored = score_snapshots(model, stream_topics(spark, log, [topic]))
    return start(scored.writeStream.outputMode("append").format("parquet"), checkpoint, trigger, sink)
