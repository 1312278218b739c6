"""Gold customer KPIs kept up to date while silver rows arrive as a stream.

Every KPI except the distinct customer count is a sum, count, minimum or
maximum, so each micro-batch adds one row of partial aggregates. The exact
distinct count keeps the set of customer ids seen so far as a table: a batch
adds only ids not yet in it. After each batch the KPI row over everything
seen so far is written under ``<table>/gold/batch_id=<n>``. Every write
replaces that batch's folder, so a replay after a failure counts nothing
twice, and the final row does not depend on how rows were split into
batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.schemas import GOLD_COLUMNS, SILVER
from churnlake.streaming.runner import Trigger, start

_MEANS = {
    "avg_age": "age",
    "avg_income_usd": "annual_income_usd",
    "avg_total_orders": "total_orders",
    "avg_order_value_mean": "avg_order_value",
}


def _partials(batch: DataFrame) -> DataFrame:
    churn = F.col("churn")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(churn == 1, 1).otherwise(0)).cast("bigint").alias("churned"),
        F.count(F.when(churn.isin(0, 1), churn)).alias("churn_n"),
        F.sum(F.when(churn.isin(0, 1), churn)).cast("bigint").alias("churn_sum"),
        F.min("ts_ms").alias("min_ts"),
        F.max("ts_ms").alias("max_ts"),
    ]
    for out, c in _MEANS.items():
        aggs += [F.sum(F.col(c).cast("double")).alias(f"{out}_sum"), F.count(c).alias(f"{out}_n")]
    return batch.agg(*aggs)


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class RunningGold:
    def __init__(self, table: str):
        self.table = table

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds two writes; read it from the source once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write(_partials(batch), f"{self.table}/partials", batch_id)
            ids = batch.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
            if batch_id > 0:
                seen = spark.read.schema("customer_id int, batch_id int").parquet(f"{self.table}/ids").where(F.col("batch_id") < batch_id).select("customer_id")
                ids = ids.join(seen, "customer_id", "left_anti")
            _write(ids, f"{self.table}/ids", batch_id)
        finally:
            batch.unpersist()
        _write(self._row_upto(spark, batch_id), f"{self.table}/gold", batch_id)

    def _row_upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        p = spark.read.parquet(f"{self.table}/partials").where(F.col("batch_id") <= batch_id)
        sums = [
            F.sum("rows").cast("bigint").alias("rows_total"),
            F.sum("churned").cast("bigint").alias("churned_customers"),
            F.try_divide(F.sum("churn_sum"), F.sum("churn_n")).cast("double").alias("churn_rate"),
            F.min("min_ts").alias("min_ts_ms"),
            F.max("max_ts").alias("max_ts_ms"),
        ]
        for out in _MEANS:
            sums.append(F.try_divide(F.sum(f"{out}_sum"), F.sum(f"{out}_n")).cast("double").alias(out))
        totals = p.agg(*sums)
        ids = spark.read.schema("customer_id int, batch_id int").parquet(f"{self.table}/ids").where(F.col("batch_id") <= batch_id)
        distinct = ids.agg(F.count(F.lit(1)))
        return totals.withColumn("customers_distinct", distinct.scalar()).select(*GOLD_COLUMNS)

    def history(self, spark: SparkSession) -> DataFrame:
        """The KPI row after each batch, with its batch id."""
        return spark.read.parquet(f"{self.table}/gold")

    def current(self, spark: SparkSession) -> DataFrame:
        """The KPI row after the last completed batch."""
        h = self.history(spark)
        last = h.agg(F.max("batch_id").alias("batch_id"))
        return h.join(last, "batch_id").select(*GOLD_COLUMNS)


def run_gold_stream(
    spark: SparkSession,
    silver_path: str,
    table: str,
    checkpoint: str,
    trigger: Trigger = Trigger(interval="1 minute"),
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
):
    """Start (or resume) the live KPIs over Parquet silver files arriving under ``silver_path``."""
    reader = spark.readStream.schema(SILVER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(silver_path)
    gold = RunningGold(table)
    return start(stream.writeStream.foreachBatch(gold.update), checkpoint, trigger), gold
