"""Pick one row per group by an ordering, with a plain aggregate.

``min(struct(sort keys..., payload...))`` is an aggregate that Spark
combines map-side before the shuffle: a hot group (one key holding a large
share of the rows) is reduced inside each task instead of being sent whole
to one task, as a ``row_number()`` window would do. Columns that are
ascending sort keys travel once, as keys; the rest ride along as payload.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType


@dataclass(frozen=True)
class Key:
    """One sort key: a column, its direction and where NULLs go.

    Descending order is supported for numeric columns. NaN sorts above every
    number, as in Spark.
    """

    column: str
    descending: bool = False
    nulls_last: bool = False


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _encode(df: DataFrame, k: Key) -> Column:
    c = F.col(k.column)
    if not k.descending:
        return c
    if isinstance(df.schema[k.column].dataType, _INTEGRAL):
        return F.bitwise_not(c)  # order-reversing and overflow-free
    return -c


def _decode(df: DataFrame, k: Key, field: Column) -> Column:
    if not k.descending:
        return field
    if isinstance(df.schema[k.column].dataType, _INTEGRAL):
        return F.bitwise_not(field)
    return -field


def first_by(df: DataFrame, group: Sequence[str], keys: Sequence[Key], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``group``: the first under ``keys``, carrying the ``keep`` columns (default: all others)."""
    keep = [c for c in (keep if keep is not None else df.columns) if c not in group]
    fields: list[Column] = []
    key_field: dict[str, str] = {}
    for i, k in enumerate(keys):
        if k.nulls_last:
            fields.append(F.col(k.column).isNull().alias(f"_n{i}"))
        fields.append(_encode(df, k).alias(f"_k{i}"))
        key_field.setdefault(k.column, f"_k{i}")
    payload = [c for c in keep if c not in key_field]
    winner = F.min(F.struct(*fields, *[F.col(c).alias(f"_p_{c}") for c in payload])).alias("_w")
    out = df.groupBy(*group).agg(winner)
    by_name = {k.column: k for k in keys}
    cols = []
    for c in keep:
        if c in key_field:
            cols.append(_decode(df, by_name[c], F.col(f"_w.{key_field[c]}")).alias(c))
        else:
            cols.append(F.col(f"_w._p_{c}").alias(c))
    return out.select(*[F.col(g) for g in group], *cols)


def ascending(columns: Sequence[str]) -> list[Key]:
    """Ascending keys, NULL first, in the given order."""
    return [Key(c) for c in columns]
