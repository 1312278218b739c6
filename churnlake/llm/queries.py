"""Jobs over whole corpus tables: each reads its tables, applies one operator and shapes the result.

``tables`` names the folder that holds ``documents.parquet`` and the other
tables. Every job covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import decontam, langid, maxent, mixing, nearest, neardup, periodic, pii, quality, tokencount, toxicity
from churnlake.llm.sampling import bounded_sample, fold


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = table(spark, tables, "documents")
    model = langid.fit(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return langid.identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how many of its words are copied from benchmark items, and from which."""
    found = decontam.find_passages(table(spark, tables, "documents").select("doc_id", "text"), table(spark, tables, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        decontam.words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        decontam.is_contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from texts marked as good and from unmarked web text."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = table(spark, tables, "documents").select("doc_id", "text", held_out.alias("held_out"))
    learn = docs.where(~F.col("held_out"))
    good = table(spark, tables, "labels").where("quality = 1").select("doc_id").distinct()
    model = quality.fit(learn.join(good, "doc_id"), learn.join(good, "doc_id", "left_anti"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = table(spark, tables, "documents").select("doc_id", "text", held_out.alias("held_out"))
    marks = table(spark, tables, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    # the sample is bounded, so it goes to the texts rather than all texts to it
    model = toxicity.fit(docs.join(F.broadcast(bounded_sample(marks, "doc_id")), "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its class of near-duplicates and its number of links."""
    return neardup.similar_texts(table(spark, tables, "documents"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the personal data in it, as counts and spans."""
    found = pii.find_identifiers(table(spark, tables, "documents").select("doc_id", "text"))
    base = pii.KINDS[:-1]
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(pii.described(base), 256).alias("base_sha256"),
        pii.described(pii.KINDS).alias("spans"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The training order of all documents, with small sources repeated up to four times."""
    return mixing.mixture(table(spark, tables, "documents")).select("doc_id", "source", "pass", "block", "position")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of every document under models learned from nine tenths of them."""
    return maxent.score(table(spark, tables, "documents"), fold(F.col("doc_id"), 10) != 0)


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is a tokenizer file, by default the one for lower-case words in the folder ``TOKENIZER_DIR`` names.
    """
    definition = tokencount.load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = tokencount.count_tokens(table(spark, tables, "documents").select("doc_id", size.alias("n_bytes"), "text"), definition)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic.find_runs(documents)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.sha2(F.array_join(F.transform(line, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        periodic.longest().alias("longest"),
    ).select("doc_id", "n_runs", "longest.*", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
