"""Relational source tables: replaced from CSV files, read back as snapshots.

Two back ends share one interface:

* a JDBC database (``jdbc_url`` given): ``write.jdbc(mode='overwrite')``
  drops and recreates the table, and the snapshot read runs one query per
  slice predicate in parallel;
* Spark's own catalog (no URL): an external table at a given location,
  dropped and recreated on each load; its files are read in parallel splits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableStore:
    """Where source tables live: a JDBC database, or tables of a catalog database of their own under ``location``."""

    location: str | None = None
    database: str = "churnlake_sources"
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        if self.location is None:
            raise ValueError("a catalog table store needs a location")
        return f"{self.location.rstrip('/')}/{name}"


def as_text_table(df: DataFrame) -> DataFrame:
    """Every column as text, in header order."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def replace_table(spark: SparkSession, df: DataFrame, name: str, store: TableStore) -> None:
    """Drop ``name`` if it exists, recreate it with one text column per input column, insert all rows."""
    text = as_text_table(df)
    if store.jdbc_url:
        # Overwrite without truncate drops and recreates the table.
        text.write.mode("overwrite").option("truncate", "false").jdbc(
            store.jdbc_url, name, properties=dict(store.jdbc_properties)
        )
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.database}")
    table = f"{store.database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    text.write.mode("overwrite").format("parquet").option("path", store.table_path(name)).saveAsTable(table)


def read_snapshot(
    spark: SparkSession,
    name: str,
    columns: list[str],
    store: TableStore,
    slices: int = 8,
    slice_key: str | None = None,
) -> DataFrame:
    """Read the named columns of every row of a source table, in parallel slices.

    For JDBC, ``slice_key`` is a text column and :func:`slice_predicates`
    splits the table into one query per slice, so no row is dropped or
    repeated whatever the key holds.
    """
    if store.jdbc_url:
        preds = slice_predicates(f'"{slice_key or columns[0]}"', slices)
        df = spark.read.jdbc(store.jdbc_url, name, predicates=preds, properties=dict(store.jdbc_properties))
        return df.select(*columns)
    return spark.table(f"{store.database}.{name}").select(*columns)


def slice_predicates(key: str, slices: int) -> list[str]:
    """WHERE clauses that split rows by the last character of a text key.

    Keys ending in a digit (numeric ids: a near-even spread) are shared
    among up to ten slices; keys ending in anything else (padded or prefixed
    ids, empty text) form one more slice and NULL keys a last one. Only
    SUBSTR, LENGTH, COALESCE and IN are used, which every SQL database has.
    """
    last = f"COALESCE(SUBSTR({key}, LENGTH({key}), 1), '')"
    digits = [str(d) for d in range(10)]
    groups = [digits[i :: min(max(slices, 1), 10)] for i in range(min(max(slices, 1), 10))]
    preds = [f"{last} IN ({', '.join(repr(d) for d in g)})" for g in groups]
    preds.append(f"{key} IS NOT NULL AND {last} NOT IN ({', '.join(repr(d) for d in digits)})")
    preds.append(f"{key} IS NULL")
    return preds
