"""Quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no trusted bad texts: with the share of good
texts in the corpus (the class prior), the loss on bad texts is what remains of
the loss on unlabelled texts after taking off that on good ones. Where that
remainder turns negative the model is overfitting, and the step goes against
it (the non-negative risk).

A text is described by how its kinds of characters follow each other, which
tells prose from tables, shouting, symbols and noise in any language, and by how
often a word follows itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnlake.llm.sampling import bounded_sample
from churnlake.llm.textbytes import WORD_BYTES, per_text, slices, split_words, utf8

_KINDS = 12
_WIDTH = _KINDS * _KINDS + 3


def _kind_table() -> np.ndarray:
    """The kind of each byte: one number for each group of characters that behave alike."""
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:", "!?", "'\"()-"]
    table = np.full(256, len(groups) + 1, np.uint8)  # other symbols
    for i, group in enumerate(groups):
        table[list(group.encode())] = i
    table[128:192] = len(groups)  # inside a character beyond ASCII
    table[192:] = len(groups) + 2
    return table


_KIND_OF = _kind_table()


@dataclass
class QualityModel:
    """A linear model over scaled character statistics."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(column: pa.Array) -> np.ndarray:
    """Shares of each pair of neighbouring character kinds, length, and share of repeated words of every text."""
    out = []
    for a, b in slices(column):
        data, offsets = utf8(column.slice(a, b - a))
        kinds = _KIND_OF[data]
        pairs = np.zeros((b - a, _KINDS * _KINDS))
        size = np.diff(offsets)
        code = kinds[:-1].astype(np.int16) * _KINDS + kinds[1:] if len(kinds) else np.zeros(0, np.int16)
        for row, (i, j) in enumerate(zip(offsets, offsets[1:], strict=False)):
            if j - i > 1:
                pairs[row] = np.bincount(code[i : j - 1], minlength=_KINDS * _KINDS)
        pairs = np.sqrt(pairs / np.maximum(size - 1, 1)[:, None])
        words = split_words(data, offsets, WORD_BYTES)
        again = np.zeros(len(words.key))
        again[1:] = words.key[1:] == words.key[:-1]
        repeats = per_text(again, words.bounds) / np.maximum(np.diff(words.bounds), 1)
        out.append(np.column_stack([pairs, np.log1p(size), repeats, np.sqrt(repeats)]))
    return np.concatenate(out) if out else np.zeros((0, _WIDTH))


def _features(rows: DataFrame, text: str) -> np.ndarray:
    """Features of a bounded frame, computed in the tasks."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column(0).fill_null("")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary())], ["x"])

    found = rows.select(text).mapInArrow(describe, "x binary").toArrow().column("x").to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(len(found), _WIDTH).astype(np.float64)


def _minimise(slope: Callable[[np.ndarray], np.ndarray], width: int, steps: int, rate: float, decay: float) -> np.ndarray:
    """Weights found by gradient steps of adaptive size; the last weight, the bias, does not decay."""
    w = np.zeros(width)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        now = slope(w)
        now[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * now
        second = 0.999 * second + 0.001 * now**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, rest: np.ndarray, folds: int = 4) -> float:
    """The share of good texts among unlabelled ones, from features of trusted good and of unlabelled texts.

    A model tells the two samples apart, each fold scored by one that did not see
    it. Above any score limit there can't be fewer unlabelled texts than the good ones
    among them, so the limit where the unlabelled are rarest, compared with the good
    ones, gives the share. A margin for the sampling error keeps small tails from being chosen.
    """
    scores: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for k in range(folds):
        seen, new = ([x[np.arange(len(x)) % folds != k] for x in (good, rest)], [x[k::folds] for x in (good, rest)])
        if not min(map(len, seen)):
            return 0.5

        def apart(w: np.ndarray, seen: list[np.ndarray] = seen) -> np.ndarray:
            a, b = seen
            return a.T @ (_sigmoid(a @ w) - 1) / len(a) + b.T @ _sigmoid(b @ w) / len(b)

        w = _minimise(apart, good.shape[1], 200, 0.05, 1e-3)
        for held, x in zip(scores, new, strict=True):
            held.append(x @ w)
    of_good, of_rest = (np.sort(np.concatenate(s)) for s in scores)
    above_good = 1 - np.arange(len(of_good)) / len(of_good)
    above_rest = 1 - np.searchsorted(of_rest, of_good) / len(of_rest)
    margin = np.sqrt(1 / len(of_good)) + np.sqrt(1 / len(of_rest))
    held = above_good > 2 * margin
    if not held.any():
        return 0.5
    at = np.argmin((above_rest + margin)[held] / above_good[held])
    return float(np.clip(above_rest[held][at] / above_good[held][at], 0.01, 0.99))


def fit(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    key: str = "doc_id",
    text: str = "text",
    steps: int = 600,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> QualityModel:
    """Minimise the non-negative unbiased risk on bounded samples of both sides (``sampling.FIT_ROWS`` each).

    ``prior`` is the share of good texts among the unlabelled ones; by default it is
    estimated from the two samples (:func:`estimate_prior`). With no positives or no unlabelled texts every
    text scores ``prior``, or one half.
    """
    good, rest = (_features(bounded_sample(side, key), text) for side in (positives, unlabelled))
    if not len(good) or not len(rest):
        p = min(max(0.5 if prior is None else prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(_WIDTH), float(np.log(p / (1 - p))), np.zeros(_WIDTH), np.ones(_WIDTH), p)
    mean, scale = rest.mean(axis=0), rest.std(axis=0) + 0.01
    good, rest = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (good, rest))
    prior = estimate_prior(good, rest) if prior is None else prior

    def slope(w: np.ndarray) -> np.ndarray:
        p_good, p_rest = _sigmoid(good @ w), _sigmoid(rest @ w)
        # logistic loss: as good -log p, as bad -log(1 - p)
        as_bad = -np.log1p(-np.minimum(p_rest, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        bad_slope = rest.T @ p_rest / len(rest) - prior * (good.T @ p_good) / len(good)
        good_slope = prior * (good.T @ (p_good - 1)) / len(good)
        return good_slope + bad_slope if as_bad >= 0 else -bad_slope

    w = _minimise(slope, good.shape[1], steps, rate, decay)
    return QualityModel(w[:-1], float(w[-1]), mean, scale, prior)


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the model's probability that the text is good; null counts as empty.

    An existing column ``score`` is replaced, all others pass through.
    """
    out = documents.drop("score")
    place = out.columns.index(text)
    schema = StructType([*out.schema.fields]).add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_features(batch.column(place).fill_null("")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return out.mapInArrow(rate, schema)
