"""Toxicity by compression: toxic words compress well against toxic text and badly against ordinary text.

Two zstandard dictionaries are made, one of the words that set toxic texts
apart, one of ordinary words. Every window, a word with the space around it, is
compressed against both. A window speaks for toxicity when the toxic dictionary
covers all of it and the ordinary one needs many more bytes; both limits are
calibrated on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.llm.sampling import bounded_sample
from churnlake.llm.textbytes import LETTER_BYTES, LOWER, per_text, slices, split_words, utf8

#: Each byte of a window is written this often, so that a byte no match covers weighs more than the match itself.
_REPEAT = 3
_DICTIONARY_BYTES = 30_000
#: A word marks toxicity if it is this many times as common in toxic texts, and occurs in this share of them.
_RATIO, _SHARE = 30, 0.01
#: Bytes beyond a complete match that a window may take; the calibration picks one.
_SLACKS = (0, 1, 2, 4)


@dataclass
class ToxicityModel:
    """Dictionary contents, and the calibrated limits on window lengths."""

    toxic: bytes
    ordinary: bytes
    covered: int = 0
    slack: int = 0
    threshold: float = 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            window_log=17,
            hash_log=15,
            chain_log=15,
            search_log=4,
            min_match=4,
            strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False,
            write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        made = []
        for content in (self.toxic, self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=params))
        return made

    def lengths(self, windows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compressed length of each window against the toxic and the ordinary dictionary."""
        ends = np.cumsum(sizes)
        segments = np.column_stack([ends - sizes, sizes]).astype(np.uint64).tobytes()
        packed = zstandard.BufferWithSegments(windows.tobytes(), segments)
        toxic, ordinary = (
            np.fromiter(map(len, c.multi_compress_to_buffer(packed)), np.int64, len(sizes)) for c in self._compressors
        )
        return toxic, ordinary

    def probability(self, excess: np.ndarray) -> np.ndarray:
        """A score that passes 0.3 where the excess reaches the threshold."""
        return 1 / (1 + np.exp(-(excess[:, _SLACKS.index(self.slack)] - self.threshold + 0.5 + np.log(0.3 / 0.7))))


def _windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with a space before and after it, every byte repeated, and the window sizes."""
    sizes = end - start + 2
    ends = np.cumsum(sizes)
    out = np.full(int(sizes.sum()), ord(" "), np.uint8)
    inner = np.repeat(start - (ends - sizes) - 1, sizes - 2)
    at = np.ones(len(out), bool)
    at[ends - 1] = at[ends - sizes] = False
    at = np.flatnonzero(at)
    out[at] = LETTER_BYTES[data[at + inner]]
    return np.repeat(out, _REPEAT), sizes * _REPEAT


def text_excess(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For each text, the largest excess of the ordinary over the toxic length among covered windows, by slack."""
    out = []
    for a, b in slices(column):
        data, offsets = utf8(column.slice(a, b - a))
        words = split_words(data, offsets, LETTER_BYTES)
        if not len(words.key):
            out.append(np.zeros((b - a, len(_SLACKS))))
            continue
        _, first, which = np.unique(words.key, return_index=True, return_inverse=True)
        toxic, ordinary = model.lengths(*_windows(data, words.start[first], words.end[first]))
        gain = [np.where(toxic <= model.covered + s, np.maximum(ordinary - toxic, 0), 0) for s in _SLACKS]
        out.append(per_text(np.column_stack(gain)[which], words.bounds, np.maximum))
    return np.concatenate(out).astype(np.float64) if out else np.zeros((0, len(_SLACKS)))


def _dictionary(words: list[str]) -> bytes:
    """Words as windows write them, the most important last, where they are cheapest to refer to."""
    content, size = [], 0
    for word in words:
        window = np.repeat(np.frombuffer(f" {word} ".encode(), np.uint8), _REPEAT).tobytes()
        size += len(window)
        if size > _DICTIONARY_BYTES:
            break
        content.append(window)
    return b"".join(reversed(content)) or b" " * 8


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn dictionaries and limits from texts labelled 0 or 1 (a bounded sample, ``sampling.FIT_ROWS`` rows)."""
    rows = bounded_sample(labelled.select(key, text, F.col(label).cast("int").alias("label")).dropna(), key)
    lower = F.translate(F.col(text), LOWER.upper(), LOWER)
    words = F.explode(F.array_distinct(F.split(lower, "[\\x00-\\x60\\x7B-\\x7F]+"))).alias("word")
    texts = rows.dropDuplicates([text])
    total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    toxic, ordinary = max(1, total[0]), max(1, total[1] - total[0])
    counts = texts.select("label", words).where("word <> ''").groupBy("word")
    counts = counts.agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o"))
    ratio = (F.col("t") / toxic) / ((F.col("o") + 0.5) / ordinary)
    marks = (F.col("t") >= max(3, _SHARE * toxic)) & (ratio >= _RATIO)
    most = _DICTIONARY_BYTES // (3 * _REPEAT)
    telling = counts.where(marks).orderBy(F.desc(F.col("t") * F.log(ratio)), "word").limit(most)
    usual = counts.where(~marks & (F.col("o") > 0)).orderBy(F.desc("o"), "word").limit(most)
    telling = [r.word for r in telling.select("word").collect()]
    model = ToxicityModel(_dictionary(telling), _dictionary([r.word for r in usual.select("word").collect()]))
    if not telling:
        model.covered, model.threshold = -max(_SLACKS) - 1, 30.0  # nothing to go by: no text is called toxic
        return model
    sample = np.frombuffer(" ".join(telling).encode(), np.uint8)
    found = split_words(sample, np.array([0, len(sample)]), LETTER_BYTES)
    model.covered = int(np.median(model.lengths(*_windows(sample, found.start, found.end))[0]))
    _calibrate(model, rows.select(text, "label"))
    return model


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Choose the slack and threshold with the best F1 score on the labelled sample."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excess = pa.array(text_excess(batch.column(0), model).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([excess, batch.column(1)], ["excess", "label"])

    found = rows.mapInArrow(measure, "excess array<double>, label int").toArrow()
    excess, label = np.array(found.column("excess").to_pylist()), found.column("label").to_numpy() == 1
    best = -1.0
    for i, slack in enumerate(_SLACKS):
        for threshold in np.unique(excess[:, i])[1:]:
            called = excess[:, i] >= threshold
            f1 = 2 * (called & label).sum() / (called.sum() + label.sum())
            if f1 > best:
                best, model.slack, model.threshold = f1, slack, float(threshold)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1; from 0.3 on a text counts as toxic. Null texts count as empty.

    An existing column ``score`` is replaced, all others pass through.
    """
    out = documents.drop("score")
    place = out.columns.index(text)
    schema = StructType([*out.schema.fields]).add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.probability(text_excess(batch.column(place).fill_null(""), shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return out.mapInArrow(rate, schema)
