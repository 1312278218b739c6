"""Language identification: label every word, with a penalty for switching language.

Each word gets a score per language from its three-byte sequences. Only
languages that write in the word's script are candidates. The best labelling
of a text is found with the Viterbi algorithm, so a foreign name does not
switch the language but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnlake.llm.sampling import bounded_sample
from churnlake.llm.textbytes import LETTER_BYTES, slices, utf8, word_ranges

UNDETERMINED = "und"
_TABLE_BITS = 17
_FIT_PARTITIONS = 8

#: First UTF-8 byte of the letters of a script, as ranges: (first, last).
SCRIPTS = {
    "latin": (0xC3, 0xCA),
    "greek": (0xCD, 0xCF),
    "cyrillic": (0xD0, 0xD4),
    "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDF),
    "indic": (0xE0, 0xE0),
    "east_asian": (0xE3, 0xED),
}


def _script_table() -> np.ndarray:
    """For each byte the script it opens; 0 is plain ASCII, which every Latin-script language uses."""
    table = np.zeros(256, np.uint8)
    for i, (first, last) in enumerate(SCRIPTS.values()):
        table[first : last + 1] = i
    return table


_SCRIPT_OF = _script_table()


@dataclass
class LanguageModel:
    """Log probabilities of byte sequences per language, and which languages write in which script."""

    languages: list[str]
    scores: np.ndarray  # language x hashed byte sequence
    scripts: np.ndarray  # script x language: whether the language uses it
    switch_penalty: float = 6.0


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte sequences centred on each byte, and the word ranges."""
    mapped = LETTER_BYTES[data]
    start, end = word_ranges(mapped, offsets)
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[1:-1] = mapped
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - _TABLE_BITS), start, end


def _word_scripts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT_OF[data], start) if len(start) else np.zeros(0, np.uint8)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from texts with a known language, on a bounded sample of them (``sampling.FIT_ROWS`` rows)."""
    rows = bounded_sample(labelled.select(key, text, lang).dropna(), key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for a, b in slices(texts):
                data, offsets = utf8(texts.slice(a, b - a))
                code, start, end = _sequences(data, offsets)
                inside = LETTER_BYTES[data] != 0
                script, bounds = _word_scripts(data, start, end), np.searchsorted(start, offsets)
                owner = np.repeat(np.arange(b - a), np.diff(offsets))
                word_owner = np.repeat(np.arange(b - a), np.diff(bounds))
                for name in set(names[a:b]):
                    mine = names[a:b] == name
                    seen = np.bincount(code[inside & mine[owner]], minlength=1 << _TABLE_BITS)
                    used = np.bincount(script[mine[word_owner]], minlength=len(SCRIPTS))
                    found[name] = found.get(name, 0) + seen
                    scripts[name] = scripts.get(name, 0) + used
        columns = [list(found), [x.astype(np.int64).tobytes() for x in found.values()]]
        columns.append([scripts[n].astype(np.int64).tobytes() for n in found])
        types = [pa.string(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "seen", "scripts"]
        )

    counts: dict[str, np.ndarray] = {}
    used: dict[str, np.ndarray] = {}
    counted = rows.select(text, lang).coalesce(_FIT_PARTITIONS).mapInArrow(count, "lang string, seen binary, scripts binary")
    for row in counted.toLocalIterator():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.seen, np.int64)
        used[row.lang] = used.get(row.lang, 0) + np.frombuffer(row.scripts, np.int64)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << _TABLE_BITS), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    table = np.stack([counts[n] for n in languages]) + 0.5
    scores = np.log(table / table.sum(axis=1, keepdims=True))
    scores -= scores.max(axis=0)
    share = np.stack([used[n] / max(1, used[n].sum()) for n in languages], axis=1)
    return LanguageModel(languages, np.maximum(scores, -6).astype(np.float32), share >= 0.001)


def _word_scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each word per language, word lengths in bytes, and the word range of each text."""
    code, start, end = _sequences(data, offsets)
    bounds = np.searchsorted(start, offsets)
    if not len(start):
        return np.zeros((0, len(model.languages)), np.float32), start, bounds
    inside = LETTER_BYTES[data] != 0
    out = np.empty((len(start), len(model.languages)), np.float32)
    for k, table in enumerate(model.scores):
        out[:, k] = np.add.reduceat(np.where(inside, table[code], np.float32(0)), start)
    allowed = model.scripts[_word_scripts(data, start, end)]
    out[~allowed & allowed.any(axis=1)[:, None]] -= 50
    return out, end - start, bounds


def best_labels(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language index of each word on the best path of its text, for all texts at once."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    first = bounds[:-1][order]
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.uint16)
    stay = np.arange(scores.shape[1], dtype=np.uint16)
    for t, n in enumerate(active):
        now = total[:n]
        if t:
            top = now.argmax(axis=1)
            jump = now[np.arange(n), top][:, None] - penalty
            moved = jump > now
            came[first[:n] + t] = np.where(moved, top[:, None], stay)
            now = np.where(moved, jump, now)
        total[:n] = now + scores[first[:n] + t]
    labels = np.zeros(len(scores), np.uint16)
    at = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = first[:n] + t
        labels[rows] = at[:n]
        at[:n] = came[rows, at[:n]] if t else at[:n]
    return labels


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", spans: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, and with ``spans`` the labelled stretches of the text.

    ``lang_pred`` is the language that labels most letters, ``score`` their share.
    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language. ``lang_spans`` holds (first word, end
    word, language) of each stretch. All other columns pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "lang_spans")]
    place = kept.index(text)
    extra = "lang_pred string, score double" + spans * ", lang_spans array<struct<first:int,end:int,lang:string>>"
    out = documents.select(*kept)
    schema = StructType([*out.schema.fields, *StructType.fromDDL(extra).fields])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            picks, shares, stretches = [], [], []
            texts = batch.column(place).fill_null("")
            for a, b in slices(texts):
                scores, size, bounds = _word_scores(known, *utf8(texts.slice(a, b - a)))
                letters = np.zeros((b - a, len(names)))
                written = pc.match_substring_regex(texts.slice(a, b - a), r"\p{L}").to_numpy(zero_copy_only=False)
                if known.languages:
                    labels = best_labels(scores, bounds, known.switch_penalty)
                    owner = np.repeat(np.arange(b - a), np.diff(bounds))
                    np.add.at(letters, (owner, labels), size)
                    if spans:
                        ranges = zip(bounds, bounds[1:], written, strict=False)
                        stretches += [_stretches(labels[i:j], names) if any_letter else [] for i, j, any_letter in ranges]
                elif spans:
                    stretches += [[]] * (b - a)
                letters[~written] = 0  # signs beyond ASCII alone are no language
                total = letters.sum(axis=1)
                picks.append(np.where(total > 0, letters.argmax(axis=1), len(names) - 1))
                shares.append(letters.max(axis=1) / np.maximum(total, 1))
            columns = [*batch.columns]
            columns.append(pa.array(names[np.concatenate(picks)] if picks else [], pa.string()))
            columns.append(pa.array(np.concatenate(shares) if shares else [], pa.float64()))
            if spans:
                kind = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
                columns.append(pa.array(stretches, pa.list_(kind)))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return out.mapInArrow(label, schema)


def _stretches(labels: np.ndarray, names: np.ndarray) -> list[dict]:
    cuts = [0, *(np.flatnonzero(np.diff(labels.astype(int))) + 1), len(labels)] if len(labels) else [0]
    return [{"first": int(a), "end": int(b), "lang": names[labels[a]]} for a, b in zip(cuts, cuts[1:], strict=False)]
