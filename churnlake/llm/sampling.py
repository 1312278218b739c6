"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted on about this many labelled rows at most.
FIT_ROWS = 20_000


def bounded_sample(rows: DataFrame, key: str, limit: int = FIT_ROWS) -> DataFrame:
    """About ``limit`` rows chosen by a hash of ``key``, or all rows if there are fewer."""
    share = limit / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds
