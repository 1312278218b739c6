"""A keyed table whose hash buckets are replaced one by one, with a log of the files it was built from.

Every run writes the buckets it changes, the list of where each bucket lies now, and
the files it has read, all under names of its own. Creating one empty file then makes them
count, together. A run that is cut short leaves the table as it was, and its input
files are read again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class BucketStore:
    """The table under ``root``. One writer at a time; folders no longer in use are left to retention rules."""

    root: str
    schema: StructType
    key: str
    buckets: int = 64

    def _path(self, spark: SparkSession, name: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def commits(self, spark: SparkSession) -> list[str]:
        """Names of the finished runs, oldest first."""
        fs, path = self._path(spark, "committed")
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _places(self, spark: SparkSession) -> dict[int, str]:
        """The run that wrote each bucket last."""
        done = self.commits(spark)
        return dict(map(tuple, spark.read.parquet(f"{self.root}/places/{done[-1]}").collect())) if done else {}

    def read(self, spark: SparkSession, only: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        places = self._places(spark)
        paths = [f"{self.root}/data/{run}/bucket={b}" for b, run in places.items() if only is None or b in only]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def unread(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose ``file`` no finished run has read."""
        spark = files.sparkSession
        done = self.commits(spark)
        if not done:
            return files
        runs = spark.createDataFrame([(r,) for r in done], "run string")
        read = spark.read.schema("file string, run string").parquet(f"{self.root}/files")
        return files.join(read.join(F.broadcast(runs), "run"), "file", "left_anti")

    def replace(self, rows: DataFrame, touched: list[int], files: DataFrame) -> None:
        """Make ``rows`` the content of the ``touched`` buckets, and count ``files`` as read."""
        spark = rows.sparkSession
        run = f"{len(self.commits(spark)):08d}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names, self.bucket().alias("bucket")).write.partitionBy("bucket").parquet(f"{self.root}/data/{run}")
        places = self._places(spark) | dict.fromkeys(touched, run)
        spark.createDataFrame(list(places.items()), "bucket int, run string").coalesce(1).write.parquet(f"{self.root}/places/{run}")
        files.select("file").write.parquet(f"{self.root}/files/run={run}")
        fs, path = self._path(spark, f"committed/{run}")
        fs.create(path, False).close()
