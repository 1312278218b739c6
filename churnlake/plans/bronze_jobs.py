"""Jobs over bronze JSON lines held as a table of ``(object_path, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.jsontext import parse_json_object, parsed_once
from churnlake.functions.timebuckets import millis_hour_index
from churnlake.operators import refine
from churnlake.sources.bronze import flat_bronze, folder_hour_start, parse_bronze_lines
from churnlake.sources.layers import read_table, write_parquet
from churnlake.workspace import job_root


def bronze_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bronze_lines")


def bronze_json_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Each bronze line read against the bronze reader schema, data fields lifted to the top."""
    return flat_bronze(parse_bronze_lines(bronze_lines(spark, tables)))


def lateness_profile(lines: DataFrame) -> DataFrame:
    """Lines per whole-hour lag between the folder hour and the change hour (ts_ms, else kafka_ts)."""
    times = StructType.fromDDL("ts_ms bigint, kafka_ts bigint")
    parsed = parsed_once(lines, parse_json_object(F.col("line"), times), "t", ["object_path"])
    ms = F.coalesce(F.col("t.ts_ms"), F.col("t.kafka_ts"))
    lag = folder_hour_start(F.col("object_path")) - millis_hour_index(ms)
    return (
        parsed.select(lag.alias("lag_hours"))
        .where(F.col("lag_hours").isNotNull())
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def bronze_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How many hours bronze lines land after their change time."""
    return lateness_profile(bronze_lines(spark, tables))


def quarantine_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Split bronze lines below ``root``: (quarantined lines with a reason, silver rows of the good ones).

    The lines are parsed once, into a table of their parses that both results read.
    """
    write_parquet(refine.tag_lines(lines), f"{root}/parsed")
    parsed = lines.sparkSession.read.parquet(f"{root}/parsed")
    bad = parsed.where(F.col("reason").isNotNull())
    write_parquet(bad.select("object_path", "line_no", "line", "reason"), f"{root}/quarantine")
    write_parquet(refine.bronze_to_silver_frame(refine.good_bronze(parsed)), f"{root}/silver")
    return tuple(lines.sparkSession.read.parquet(f"{root}/{name}") for name in ("quarantine", "silver"))


def quarantine_bad_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze lines that cannot give a keyed silver row, written to a quarantine table; good lines go on to silver."""
    return quarantine_lines(bronze_lines(spark, tables), job_root(spark, "quarantine"))[0]


def flatten_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Every bronze line typed into silver columns with the lenient casts, before keys and de-duplication.

    Broken lines and lines without a usable key stay as rows (their key is
    NULL), so this is the stage to inspect what the key filter will drop.
    """
    return refine.flatten_typed(parse_bronze_lines(bronze_lines(spark, tables)), keep_kafka_ts=True)
