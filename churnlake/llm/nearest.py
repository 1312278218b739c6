"""Approximate nearest neighbours by largest inner product, with multi-index hashing.

Vectors get binary codes from learned rotations. A code is split into bytes,
and each byte position is an index. If two codes differ in at most r bits, they
differ in few bits at some position (the pigeonhole principle), so probing near values
at every position retrieves all codes within the radius. Those within it are
ranked by their inner products on the original vectors, in double precision.
Queries that find too few vectors within the radius are searched again with a larger one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.workspace import job_root

#: Vectors that the rotations and the radius are learned from, chosen by a hash of their ids.
FIT_VECTORS = 8_192
ROTATIONS = 4
#: Share of the true neighbours in the sample that the radius must reach.
REACH = 0.98
#: A task compares about this many vectors with this many queries.
BASE_BLOCK, QUERY_BLOCK = 8_192, 8_192

_FAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Rotations, the largest vector length, and the Hamming radius to search."""

    rotations: np.ndarray  # dimension + 1, bits
    longest: float
    radius: int = 0

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes. One more dimension makes all vectors equally long, so that angles rank inner products."""
        size = np.linalg.norm(vectors, axis=1)
        if query:
            unit = np.column_stack([vectors / size[:, None], np.zeros(len(vectors))])
        else:
            unit = vectors / self.longest
            unit = np.column_stack([unit, np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))])
        return np.packbits(unit @ self.rotations > 0, axis=1)


def _learn_rotation(sample: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """A rotation that loses little when coordinates are cut down to their signs (iterative quantisation)."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation), full_matrices=False)
        rotation = left @ right
    return rotation


def fit(sample: np.ndarray, longest: float, neighbours: int, seed: int = 3) -> Codes:
    """Learn codes and radius from a sample of distinct vectors."""
    size = np.linalg.norm(sample, axis=1)
    unit = np.column_stack([sample, np.sqrt(np.maximum(0, longest**2 - size**2))]) / longest
    found = [_learn_rotation(unit, seed + i) for i in range(ROTATIONS)]
    width = unit.shape[1] * ROTATIONS
    codes = Codes(np.column_stack([*found, np.zeros((unit.shape[1], -width % 8))]), longest)
    queries = sample[:: max(1, len(sample) // 512)]
    products = queries @ sample.T
    products[np.arange(len(queries)), np.arange(len(sample))[:: max(1, len(sample) // 512)]] = -np.inf
    k = min(neighbours, len(sample) - 1)
    if k < 1:
        codes.radius = width
        return codes
    near = np.argpartition(-products, k - 1, axis=1)[:, :k]
    apart = np.bitwise_count(codes.encode(queries, True)[:, None] ^ codes.encode(sample)[near]).sum(axis=2)
    codes.radius = int(np.quantile(apart, REACH, method="higher"))
    return codes


def _within(query: np.ndarray, index: np.ndarray, radius: int) -> np.ndarray:
    """Rows of the index within the radius of one code."""
    positions = index.shape[0]
    # spare bits: if every position exceeded its limit, the codes would differ in more than radius bits
    limit, rest = divmod(radius + 1 - positions, positions) if radius + 1 >= positions else (-1, radius + 1)
    reached = np.zeros(index.shape[1], bool)
    for i in range(positions):
        near = _FAR[query[i]] <= limit + (i < rest)
        if near.any():
            reached |= near[index[i]]
    rows = np.flatnonzero(reached)
    apart = np.zeros(len(rows), np.uint16)
    for i in range(positions):
        apart += _FAR[query[i]][index[i, rows]]
    return rows[apart <= radius]


def search_block(base: tuple, queries: tuple, codes: Codes, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best base ids for each query id, as (query_id, vec_id, score). Equal vectors are compared once."""
    (base_ids, base_vectors), (query_ids, query_vectors) = base, queries
    order = np.argsort(base_ids, kind="stable")
    base_ids, base_vectors = base_ids[order], base_vectors[order]
    distinct, which = np.unique(base_vectors, axis=0, return_inverse=True)
    members = np.argsort(which, kind="stable")  # ids of equal vectors, smallest first
    cuts = np.searchsorted(which[members], np.arange(len(distinct) + 1))
    asked, asked_by = np.unique(query_vectors, axis=0, return_inverse=True)
    index = np.ascontiguousarray(codes.encode(distinct).T)
    probes = codes.encode(asked, query=True)
    by_query = np.split(np.argsort(asked_by, kind="stable"), np.cumsum(np.bincount(asked_by))[:-1])
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for vector, code, askers in zip(asked, probes, by_query, strict=True):
        rows = _within(code, index, codes.radius)
        score = (distinct[rows] * vector).sum(axis=1)
        if len(rows) > k + 1:
            best = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1])
            rows, score = rows[best], score[best]
        ids = [base_ids[members[cuts[r] : min(cuts[r + 1], cuts[r] + k + 1)]] for r in rows]
        scores = np.repeat(score, [len(i) for i in ids])
        ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        best = np.lexsort((ids, -scores))[: k + 1]
        for q in query_ids[askers]:
            kept = best[ids[best] != q][:k]
            out.append((np.full(len(kept), q), ids[kept], scores[kept]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64) if table.num_rows else flat


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query does not find itself; ties go to the smaller id. Vectors that are
    null, all zero, or hold null, NaN or infinite components take no part, nor do those whose length
    is not the most common one. Rows with a repeated id all count. Queries and
    vectors are dealt out in blocks, every vector is searched for every query. A
    query gets fewer than ``k`` rows only if there are no more vectors.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable)
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    kinds = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(size).alias("longest"), F.count_if("asks").alias("asked"))
    most = kinds.orderBy(F.desc("n"), "width").first()
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most.width)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("id", "vector").toArrow()
    codes = fit(np.unique(_vectors(sample)[1], axis=0), most.longest, k)

    def search(asking: DataFrame, count: int, codes: Codes) -> DataFrame:
        """The best vectors within the radius for each query, and how many were found."""
        blocks, turns = most.n // BASE_BLOCK + 1, count // QUERY_BLOCK + 1
        dealt = F.xxhash64("id", F.lit(1))
        each = {name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for name, n in (("block", blocks), ("turn", turns))}
        base = rows.select("id", "vector", F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), each["turn"].alias("turn"))
        asked = asking.select("id", "vector", each["block"].alias("block"), F.pmod(dealt, F.lit(turns)).cast("int").alias("turn"))

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])
            found = search_block(_vectors(left), _vectors(right), codes, k)
            return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

        found = base.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInArrow(compare, result)
        place = "row_number() over (partition by query_id order by score desc, vec_id) as rank"
        return found.selectExpr("*", place, "count(*) over (partition by query_id) as found").where(F.col("rank") <= k)

    folder, bits, parts = job_root(spark, "nearest"), codes.rotations.shape[1], []
    reader = spark.read.schema(f"{result}, rank int, final boolean")
    asking, count = rows.where("asks").select("id", "vector"), most.asked
    while count or not parts:
        parts.append(f"{folder}/radius{codes.radius}")
        everything = codes.radius >= bits
        final = (F.col("found") >= k) | F.lit(everything)
        search(asking, count, codes).withColumn("final", final).drop("found").write.parquet(parts[-1])
        if everything:
            break
        served = reader.parquet(parts[-1]).where(F.col("final") & (F.col("rank") == 1)).select(F.col("query_id").alias("id"))
        asking = asking.join(served, "id", "left_anti").toDF("id", "vector")
        count = asking.count()
        codes = replace(codes, radius=min(bits, 2 * codes.radius + 8))
    return reader.parquet(*parts).where("final").select("query_id", "rank", "vec_id", "score")
