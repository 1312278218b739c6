"""Ordered look-back per key: what was known just before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a key are scanned in slices of a day, so that a hot key is spread over many tasks.
SLICE_MS = 86_400_000


def with_value_before(rows: DataFrame, key: str, order: list[str], value: str, name: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL among the key's earlier rows.

    ``order`` starts with a time in milliseconds; rows without a time come
    first. Each slice of a key is scanned on its own, and its last value is
    carried to the slices after it. ``rows`` is read twice, so it should be a stored table.
    """
    time = F.coalesce(F.floor(F.col(order[0]) / slice_ms), F.lit(-(1 << 62)))
    rows = rows.withColumn("_slice", time)
    inside = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value)))[value]
    carried = rows.groupBy(key, "_slice").agg(latest.alias("_latest"))
    carried = carried.select(key, "_slice", F.last("_latest", ignorenulls=True).over(before).alias("_carried"))
    found = rows.withColumn(name, F.last(value, ignorenulls=True).over(inside)).join(carried, [key, "_slice"])
    return found.withColumn(name, F.coalesce(name, "_carried")).drop("_slice", "_carried")
