"""From crawled documents to a training mixture, in five stages.

Each stage is a function of (spark, docs, sf_dir): ``docs`` is what the stage
before kept, ``sf_dir`` the folder of the other tables. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import decontam, langid, mixing, neardup, pii
from churnlake.workspace import job_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter; the others get the language they are written in.

    If no document has a known language to learn from, they keep their own ``lang``.
    """
    named = langid.identify(docs.where(F.col("text").rlike(r"\p{L}")), langid.fit(docs))
    known = F.when(F.col("lang_pred") != langid.UNDETERMINED, F.col("lang_pred")).otherwise(F.col("lang"))
    return named.withColumn("lang", known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return neardup.one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy test items, and cut short copied passages out of the others."""
    return _recounted(decontam.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return _recounted(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into training order, small sources repeated."""
    return mixing.mixture(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again as the next one's input."""
    folder = job_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
