"""Mixing sources to target weights: small sources are repeated, so that large ones do not drown them.

A source's weight is its share of all tokens raised to an exponent between 0
(all equal) and 1 (as they are). The exponent is narrowed down until the
mixture meets a repetition limit or a target entropy. No document is left out:
the largest source passes once, others as often as their weight asks for.

The mixture is an order, not a copy of the data: each pass over a source is a new
random permutation spread evenly over the whole run, so every block of the
run holds all sources at their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.workspace import job_root

#: No document is repeated more often than this.
MAX_PASSES = 4.0
BLOCK_TOKENS = 1_000_000
_GRID, _ROUNDS = 16, 4
_SLOTS = 4096


def _tokens(text: str) -> Column:
    """Number of tokens: runs without white space."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S++")).cast("long")


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 that looks random but depends only on its parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def find_exponent(shares: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> float:
    """The exponent for a table with one ``share`` per source.

    With ``entropy`` (in nats) the largest exponent whose weights reach it,
    otherwise the smallest one that repeats no source more than ``max_passes``
    times. The interval is cut into equal parts again and again, all tried in
    one pass over the table.
    """
    p = F.col("share")
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        grid = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        if entropy is None:
            most = shares.agg(F.max(p), F.min(p)).first()
            if not most[0]:
                return 1.0
            fits = [(most[0] / most[1]) ** (1 - a) <= max_passes * (1 + 1e-9) for a in grid]
            first = fits.index(True)
            low, high = grid[max(0, first - 1)], grid[first]
        else:
            sums = shares.agg(*[x for a in grid for x in (F.sum(p**a), F.sum(p**a * a * F.log(p)))]).first()
            if not sums[0]:
                return 1.0
            reached = [math.log(z) - s / z >= entropy - 1e-12 for z, s in zip(sums[::2], sums[1::2], strict=True)]
            last = max((i for i, r in enumerate(reached) if r), default=0)
            low, high = grid[last], grid[min(last + 1, _GRID)]
    return high if entropy is None else low


def mixture(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_passes: float = MAX_PASSES,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """Every document as often as the mixture takes it, with ``pass``, ``block`` and ``position``.

    Sorting by ``position`` gives the training order; ``block`` numbers stretches of
    about ``block_tokens`` tokens. A last partial pass takes the documents
    that come first in its permutation, up to the source's token budget. Null is a
    source of its own; a source without tokens passes once. The three columns
    are replaced if they exist, all others pass through.
    """
    spark = documents.sparkSession
    folder = job_root(spark, "mixture")
    sizes = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), _tokens(text).alias("tokens"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = spark.read.schema(sizes.schema).parquet(f"{folder}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.max("tokens")).first()
    sources.withColumn("share", F.col("tokens") / max(1, total[0])).write.parquet(f"{folder}/sources")
    sources = spark.read.schema("source string, tokens long, share double").parquet(f"{folder}/sources")
    exponent = find_exponent(sources.where("share > 0"), max_passes, entropy)
    most = (total[1] or 0) / max(1, total[0])
    passes = F.when(F.col("share") > 0, F.pow(most / F.col("share"), F.lit(1 - exponent))).otherwise(1.0)
    sources = sources.withColumn("passes", F.round(passes, 9)).withColumn("whole", F.floor("passes"))

    # how much of the last permutation fits the budget: token sums of its slots, added up in order
    joined = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    slot = F.floor(_uniform(F.col("key"), F.col("whole"), F.lit(seed)) * _SLOTS)
    slots = joined.groupBy("s.source", slot.alias("slot")).agg(
        F.sum("d.tokens").alias("tokens"), F.first((F.col("passes") - F.col("whole")) * F.col("s.tokens")).alias("budget")
    )
    upto = slots.selectExpr("*", "sum(tokens) over (partition by source order by slot) as upto")
    cuts = upto.where("upto <= budget and budget > 0").groupBy("source").agg((F.max("slot") + 1).alias("cut"))
    plan = sources.join(cuts.withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    plan = plan.select("source", "passes", "whole", F.coalesce("cut", F.lit(0)).alias("cut"), "tokens")
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    blocks = max(1, math.ceil((plan.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0) / block_tokens))

    out = documents.drop("pass", "block", "position")
    names = out.columns
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    out = out.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    out = out.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_whole"))))
    u = _uniform(F.col(key), F.col("pass"), F.lit(seed))
    out = out.where((F.col("pass") < F.col("_whole")) | (F.floor(u * _SLOTS) < F.col("_cut")))
    position = F.least((F.col("pass") + u) / F.col("_passes"), F.lit(1 - 2.0**-53))
    return out.select(*names, "pass", F.floor(position * blocks).alias("block"), position.alias("position"))
