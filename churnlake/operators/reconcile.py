"""Change topics set against each other and against the source tables they copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.casts import lenient_double, lenient_int
from churnlake.operators.timeline import with_value_before
from churnlake.schemas import CHANGE_FIELDS, CHANGE_TOPICS
from churnlake.streaming.changes import change_events, current_table
from churnlake.workspace import job_root


def entity_events(records: DataFrame, entity: str) -> DataFrame:
    return change_events(records.where(F.col("topic") == CHANGE_TOPICS[entity]), CHANGE_FIELDS[entity])


def replica(records: DataFrame, entity: str) -> DataFrame:
    """The current rows of a table, rebuilt from its change topic."""
    return current_table(entity_events(records, entity), CHANGE_FIELDS[entity])


def orders_at_price(records: DataFrame) -> DataFrame:
    """Every current order with the product price in force when the order last changed.

    The price is NULL when the product had no event by then, was deleted, or its
    price is not a number; the order value is NULL without price or quantity.
    """
    prices = entity_events(records, "products").where("ts_ms is not null").select(
        F.col("key").alias("product_id"),
        "ts_ms",
        "offset",
        "partition",
        F.struct(F.when(F.col("op") != "d", F.col("price")).alias("text")).alias("price"),
    )
    orders = replica(records, "orders").select("id", "product_id", lenient_int("quantity").alias("quantity"), "ts_ms")
    # one timeline per product; at the same time a price comes before an order
    path = f"{job_root(records.sparkSession, 'orders_at_price')}/timeline"
    both = prices.withColumn("is_order", F.lit(False)).unionByName(orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True)
    both.write.parquet(path)
    both = records.sparkSession.read.schema(both.schema).parquet(path)
    placed = F.col("product_id").isNotNull() & F.col("ts_ms").isNotNull()
    priced = with_value_before(both.where(placed), "product_id", ["ts_ms", "is_order", "offset", "partition"], "price", "in_force")
    priced = priced.where("is_order").select("id", "product_id", "quantity", "ts_ms", lenient_double("in_force.text").alias("price"))
    others = both.where(F.col("is_order") & ~placed).select("id", "product_id", "quantity", "ts_ms", F.lit(None).cast("double").alias("price"))
    return priced.union(others).withColumn("order_value", F.col("quantity") * F.col("price"))


def _agree(a: Column, b: Column) -> Column:
    """Equal as text or as numbers, or both missing."""
    return a.eqNullSafe(b) | F.coalesce(lenient_double(a) == lenient_double(b), F.lit(False))


def replica_differences(source: DataFrame, copy: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """Ids on which a source table and its rebuilt copy do not agree, with the problem and the differing columns.

    Repeated source rows count once, rows without an id are left out. An id with several different
    source rows is ``ambiguous``, whatever the copy holds.
    """
    row = F.struct(*fields)
    rows = source.where("id is not null").groupBy("id").agg(F.min(row).alias("s"), F.max(row).alias("other"))
    both = rows.join(copy.select("id", row.alias("c")), "id", "full")
    apart = F.array_join(F.array(*[F.when(~_agree(F.col(f"s.{f}"), F.col(f"c.{f}")), F.lit(f)) for f in fields]), ",")
    problem = (
        F.when(F.col("s") != F.col("other"), "ambiguous")
        .when(F.col("c").isNull(), "missing")
        .when(F.col("s").isNull(), "extra")
        .when(apart != "", "differs")
    )
    found = both.select(F.lit(table).alias("source_table"), "id", problem.alias("problem"), apart.alias("apart"))
    return found.where("problem is not null").select(
        "source_table", "id", "problem", F.when(F.col("problem") == "differs", F.col("apart")).alias("differing")
    )
