"""Parquet and JSON layers of the lake, and named input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """Path pattern of the Parquet table ``<folder>/<name>.parquet``, be it one file or a folder of files.

    A stream takes a single file only by a pattern.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet layer, with a declared schema when given (no footer inference)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet layer."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace a JSON layer (one JSON object per line; NULL fields are left out)."""
    df.write.mode("overwrite").json(path)
