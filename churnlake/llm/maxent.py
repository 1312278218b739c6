"""Language model scoring with a hashed maximum-entropy model.

A token's probability is that of its class given what comes before, times that of the
token within its class. The class model is log-linear with three hashed
features: the classes of the two tokens before, the token before, and, skipping one, the
token before that. It is trained by gradient rounds in which every task sums
observed and expected feature counts over its documents and the sums set the
next weights. Token counts cover all training documents.

Frequent tokens are looked up in a table of bounded size that every task
holds; the others are counted by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.textbytes import TOKEN_BYTES, mix, slices, split_words, utf8
from churnlake.workspace import job_root

#: Classes are the low bits of a token's key; the last one is the end of a text.
CLASSES = 32
_END = np.uint64(0x5851F42D4C957F00 | (CLASSES - 1))
_START = np.uint64(0x14057B7EF767814F)
#: Rows of the weight table: pairs of classes, then hashed tokens one and two places back.
_PAIRS, _HASHED = CLASSES * CLASSES, 1 << 13
_ROWS = _PAIRS + 2 * _HASHED
#: Training documents are split among this many gradient rounds.
ROUNDS = 3
#: Tokens in the table that every task holds.
FREQUENT = 500_000
SMOOTHING = 0.1
_CHUNK = 1 << 16


class Sequence(NamedTuple):
    """Token keys of several texts in a row, each text closed by an end token."""

    key: np.ndarray
    bounds: np.ndarray


def tokens(column: pa.Array) -> Sequence:
    """Tokens (runs without white space, A-Z lower-cased) of each text."""
    data, offsets = utf8(column)
    words = split_words(data, offsets, TOKEN_BYTES)
    last = TOKEN_BYTES[data[words.end - 1]].astype(np.uint64)
    before = np.where(words.end - words.start > 1, TOKEN_BYTES[data[np.maximum(words.end - 2, 0)]], 0).astype(np.uint64)
    kind = mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1)
    key = (words.key & ~np.uint64(CLASSES - 1)) | kind
    return Sequence(np.insert(key, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds)))


def _features(text: Sequence) -> tuple[np.ndarray, np.ndarray]:
    """The three active rows of the weight table for each token, and its class."""
    one = np.concatenate([[_START], text.key[:-1]])
    two = np.concatenate([[_START, _START], text.key[:-2]])[: len(text.key)]
    one[text.bounds[:-1]] = _START
    two[text.bounds[:-1]] = _START
    second = text.bounds[:-1][np.diff(text.bounds) > 1] + 1
    two[second] = _START
    low = np.uint64(CLASSES - 1)
    rows = np.empty((3, len(text.key)), np.int64)
    rows[0] = (one & low) * np.uint64(CLASSES) + (two & low)
    rows[1] = _PAIRS + (one >> np.uint64(64 - 13)).astype(np.int64)
    rows[2] = _PAIRS + _HASHED + (two >> np.uint64(64 - 13)).astype(np.int64)
    return rows, (text.key & low).astype(np.int64)


def _class_log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows[0]] + weights[rows[1]] + weights[rows[2]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of values to its row of the total."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(ordered) != 0]))
    total[ordered[first]] += np.add.reduceat(values[order], first)


def _column(documents: DataFrame, text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs in all documents, as (``token``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for a, b in slices(batch.column(0)):
                held.append(np.unique(tokens(batch.column(0).slice(a, b - a)).key, return_counts=True))
                if sum(len(k) for k, _ in held) > 2_000_000:
                    held = [_merge(held)]
                    if len(held[0][0]) > 1_000_000:
                        yield _counted(held.pop())
        if held:
            yield _counted(_merge(held))

    return documents.select(_column(documents, text)).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def _counted(part: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], ["token", "n"])


def train_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights of the class model. Each document takes part in one of the rounds."""
    weights = np.zeros((_ROWS, CLASSES), np.float32)
    for turn in range(ROUNDS):
        shared = documents.sparkSession.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            now = shared.value
            expected, observed = np.zeros(now.shape, np.float32), np.zeros(now.size)
            for batch in batches:
                for a, b in slices(batch.column(0)):
                    rows, kind = _features(tokens(batch.column(0).slice(a, b - a)))
                    for i in range(0, len(kind), _CHUNK):
                        part = rows[:, i : i + _CHUNK]
                        chance = np.exp(_class_log_probabilities(now, part))
                        for r in part:
                            _add_rows(expected, r, chance)
                            observed += np.bincount(r * CLASSES + kind[i : i + _CHUNK], minlength=now.size)
            observed = observed.reshape(now.shape).astype(np.float32)
            used = np.flatnonzero(observed.any(axis=1) | expected.any(axis=1))
            sums = [pa.array([v.tobytes() for v in x[used]], pa.binary()) for x in (observed, expected)]
            yield pa.RecordBatch.from_arrays([pa.array(used), *sums], ["row", "observed", "expected"])

        def add(table: pa.Table) -> pa.Table:
            rows = table.column("row").to_numpy()
            found, where = np.unique(rows, return_inverse=True)
            sums = []
            for name in ("observed", "expected"):
                values = np.frombuffer(b"".join(table.column(name).to_pylist()), np.float32).reshape(len(rows), -1)
                total = np.zeros((len(found), CLASSES))
                np.add.at(total, where, values)
                sums.append(pa.array([v.tobytes() for v in total.astype(np.float32)], pa.binary()))
            return pa.table([pa.array(found), *sums], ["row", "observed", "expected"])

        kinds = "row long, observed binary, expected binary"
        mine = documents.where(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == turn).select(_column(documents, text))
        sums = mine.mapInArrow(gradient, kinds).groupBy(F.col("row") % 64).applyInArrow(add, kinds).toArrow()
        if sums.num_rows:
            observed, expected = (
                np.frombuffer(b"".join(sums.column(c).to_pylist()), np.float32).reshape(-1, CLASSES) for c in ("observed", "expected")
            )
            # iterative scaling with three active features; rare rows stay near what the others say
            prior = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1) * 10 + 0.01
            weights = weights.copy()
            weights[sums.column("row").to_numpy()] += np.log((observed + prior) / (expected + prior)) / (3 if turn == 0 else 2)
    return weights


class Lookup(NamedTuple):
    """What every task needs for scoring."""

    weights: np.ndarray
    token: np.ndarray
    n: np.ndarray
    class_total: np.ndarray  # log10 of each class's smoothed token count


def _frequent(counts: DataFrame) -> tuple[pa.Table, float]:
    """The most frequent tokens, at most ``FREQUENT``, and the count from which on all tokens are among them."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, float("inf")
    for row in levels:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["level"]
    return counts.where(level >= least).select("token", "n").toArrow(), least


def score(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a unigram model and the maximum-entropy model.

    Learns from the rows where ``training`` holds. Returns ``key`` and ``held_out``
    (rows it did not learn from), ``n_tokens`` with the end of the text, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``. Null texts
    are empty and hold only their end. Repeated rows are scored each.
    """
    spark = documents.sparkSession
    folder = job_root(spark, "maxent")
    learn = documents.where(training)
    count_tokens(learn, text).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("token long, n long").parquet(f"{folder}/counts")
    kinds = counts.groupBy(F.col("token").bitwiseAND(CLASSES - 1).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = sum(r.n for r in kinds), sum(r.v for r in kinds)
    class_total = np.full(CLASSES, np.log10(SMOOTHING))
    for r in kinds:
        class_total[r.kind] = np.log10(r.n + SMOOTHING * (r.v + 1))
    table, least = _frequent(counts)
    token, n = table.column("token").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(token)
    shared = spark.sparkContext.broadcast(Lookup(train_classes(learn, key, text), token[order], n[order], class_total))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                columns = _score_slice(batch.column(2).slice(a, b - a), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), *columns], names)

    schema = f"{key} {documents.schema[key].dataType.simpleString()}, held_out boolean, n_tokens long, known long, counted double, classed double, rare array<struct<token:long,times:long>>"
    names = [key, "held_out", "n_tokens", "known", "counted", "classed", "rare"]
    held_out = ~F.coalesce(training, F.lit(False))
    scored = documents.select(key, held_out.alias("held_out"), _column(documents, text).alias("text")).mapInArrow(rate, schema)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rare = scored.select("row", F.explode("rare").alias("t")).select("row", "t.token", "t.times")
    others = counts.where(F.floor(F.log2("n") * 8) < least)
    found = rare.join(others, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_counted"),
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    base = counted - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(found, "row", "left").select(
        key,
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )


def _score_slice(column: pa.Array, model: Lookup) -> list[pa.Array]:
    """Per text: tokens, known frequent tokens, their log counts, class terms, and the tokens to be counted by a join."""
    text = tokens(column)
    rows, kind = _features(text)
    chance = np.empty(len(kind))
    for i in range(0, len(kind), _CHUNK):
        part = _class_log_probabilities(model.weights, rows[:, i : i + _CHUNK])
        chance[i : i + _CHUNK] = part[np.arange(len(part)), kind[i : i + _CHUNK]]
    chance = chance / np.log(10) - model.class_total[kind]
    keys, which = np.unique(text.key, return_inverse=True)
    at = np.minimum(np.searchsorted(model.token, keys), max(len(model.token) - 1, 0))
    known = model.token[at] == keys if len(model.token) else np.zeros(len(keys), bool)
    logs = np.where(known, np.log10(model.n[at] + SMOOTHING), 0.0) if len(model.token) else np.zeros(len(keys))
    starts = text.bounds[:-1]
    sums = [np.add.reduceat(v, starts) for v in (known[which].astype(np.int64), logs[which], chance)]

    owner = np.repeat(np.arange(len(column)), np.diff(text.bounds))
    rest = np.flatnonzero(~known[which])
    pair, times = np.unique(owner[rest] * len(keys) + which[rest], return_counts=True)
    values = pa.StructArray.from_arrays([pa.array(keys[pair % len(keys)].view(np.int64)), pa.array(times)], ["token", "times"])
    offsets = np.searchsorted(pair // len(keys), np.arange(len(column) + 1))
    rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return [pa.array(np.diff(text.bounds)), *[pa.array(s) for s in sums], rare]
