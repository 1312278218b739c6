"""A table that grows by many small batches and is compacted into fewer, larger files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class CompactionFailed(RuntimeError):
    """The rewritten rows differ from the stored ones; readers stay with the old files."""


@dataclass
class BatchTable:
    """Rows under ``root``, in one folder per compaction.

    Readers use the folder that was committed last, so they see the old files or the new
    ones, never a mix. A commit is the creation of one empty file. Folders no longer
    in use are left to the store's retention rules. One writer at a time appends or compacts.
    """

    root: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def _commits(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/committed")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _current(self, spark: SparkSession) -> str:
        fs, path = self._commits(spark)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return max(names, default="00000000")

    def append(self, rows: DataFrame) -> None:
        folder = f"{self.root}/data/{self._current(rows.sparkSession)}"
        rows.select(*self.schema.names).write.mode("append").partitionBy(*self.partition_by).parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._current(spark))

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.root}/data/{name}").select(*self.schema.names)

    def compact(self, spark: SparkSession) -> tuple[int, int]:
        """Rewrite all rows unchanged, partitions kept; returns the number of files before and after.

        File sizes follow ``spark.sql.adaptive.advisoryPartitionSizeInBytes``; large partitions are split. Row
        counts and checksums must agree before the new files are committed.
        """
        name = self._current(spark)
        new = f"{int(name[:8]) + 1:08d}-{uuid.uuid4().hex}"
        old = self._read(spark, name)
        even = old.hint("rebalance", *[F.col(c) for c in self.partition_by])
        even.write.partitionBy(*self.partition_by).parquet(f"{self.root}/data/{new}")
        written = self._read(spark, new)
        if _fingerprint(old) != _fingerprint(written):
            raise CompactionFailed(f"rows of {self.root} changed while they were rewritten")
        fs, path = self._commits(spark)
        fs.create(path.suffix(f"/{new}"), False).close()
        return len(old.inputFiles()), len(written.inputFiles())


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and a checksum that does not depend on the order of rows but counts repeats."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())
