"""Benchmark decontamination: find passages of test items in training documents.

All items are indexed in one suffix automaton over their words, which accepts
every run of words that occurs in some item. A document's words are streamed
through it; where the longest match reaches the window length, those words
are contaminated. Words far from any two-word sequence of the items are
skipped, as no match can be long there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.llm.textbytes import WORD_BYTES, Words, slices, split_words, utf8

#: Consecutive words of an item that count as a copied passage.
WINDOW = 13
#: A document is contaminated when at least this share of its words is copied: one in twenty.
COVERAGE = 20
#: One automaton holds items of about this many bytes; further items go into further automata.
GROUP_BYTES = 16 << 20

_PAIR_BITS = 20
_PAIR = np.uint64(0x9DDFEA08EB382D69)


class SuffixAutomaton:
    """A generalised suffix automaton over sequences of word keys, with the items that hold each window."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            self._insert(words)
        self.whole: dict[int, dict[int, set]] = {}
        self.holders: dict[int, set] = {}
        for item, words in items:
            for state, length in self.match(words):
                if length >= window:
                    self.holders.setdefault(self._at_window(state), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.shortest = min((min(len(words), window) for _, words in items if words), default=0)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        self.singles = np.zeros(1 << _PAIR_BITS, bool)
        for _, words in items:
            keys = np.array(words, np.uint64)
            self.singles[keys >> np.uint64(64 - _PAIR_BITS)] = True
            self.pairs[_pair_slots(keys)] = True

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._state({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._split(at, target, word)
        return new

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, target: int, word: int) -> int:
        """Give the shorter strings of ``target`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.length[at] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _insert(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def match(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest item passage that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def _at_window(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Copied passages as (first word, end word, items)."""
        for i, (state, length) in enumerate(self.match(words)):
            if length >= self.window:
                yield i + 1 - self.window, i + 1, self.holders[self._at_window(state)]
            while self.whole and state > 0:
                for size, items in self.whole.get(state, {}).items():
                    if size <= length:
                        yield i + 1 - size, i + 1, items
                state = self.link[state]

    def promising(self, words: Words) -> Iterator[tuple[int, int]]:
        """Stretches of words long enough for a match whose neighbours all occur side by side in items."""
        if not self.shortest or not len(words.key):
            return
        if self.shortest == 1:
            good = self.singles[words.key >> np.uint64(64 - _PAIR_BITS)]
        else:
            good = self.pairs[_pair_slots(words.key)]
        edges = np.diff(np.concatenate(([False], good, [False])).astype(np.int8))
        first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        extra = int(self.shortest > 1)
        enough = end - first + extra >= self.shortest
        yield from zip(first[enough].tolist(), (end[enough] + extra).tolist(), strict=True)


def _pair_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys[:-1] * _PAIR) ^ keys[1:]) * _PAIR >> np.uint64(64 - _PAIR_BITS)


def _item_groups(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[int]]]]:
    """The items' words, in groups that fit one automaton each."""
    rows = items.select(F.col(item_id).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    for g in range(groups):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == g).toArrow()
        column = part.column("text").combine_chunks()
        words = split_words(*utf8(column), WORD_BYTES)
        cut = zip(words.bounds, words.bounds[1:], strict=False)
        yield [(i, words.key[a:b].tolist()) for i, (a, b) in zip(part.column("item").to_pylist(), cut, strict=True)]


_FOUND = "n_words long, hits array<struct<first:int,end:int,start_byte:int,end_byte:int>>, items array<long>"


def find_passages(
    documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add to each document its word count and the passages it shares with test items.

    ``n_words`` counts words (runs of letters, digits and characters beyond
    ASCII, lower-cased), ``hits`` holds the merged copied stretches as word and
    byte ranges, and ``items`` the distinct ids of the items found, null ids
    left out. An item shorter than the window counts when all of it occurs; an
    item without words never does. Null texts have no words. Columns of these
    three names are replaced, all others pass through.

    The automaton's size is bounded: when the items outgrow one automaton, the
    documents pass through several in turn.
    """
    added = StructType.fromDDL(_FOUND)
    out = documents.drop(*added.fieldNames())
    place = out.columns.index(text)
    schema = StructType([*out.schema.fields, *added.fields])
    n_words, *lists = added.fields
    out = out.withColumn(n_words.name, F.lit(0).cast("long")).withColumns({f.name: F.array().cast(f.dataType) for f in lists})
    for group in _item_groups(items, item_id, item_text):
        shared = documents.sparkSession.sparkContext.broadcast(SuffixAutomaton(group))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _search_batch(batch, shared.value, place, schema.names)

        out = out.mapInArrow(search, schema)
    return out


def _search_batch(batch: pa.RecordBatch, automaton: SuffixAutomaton, place: int, names: list[str]) -> pa.RecordBatch:
    texts = batch.column(place).fill_null("")
    hits, items = batch.column(len(names) - 2).to_pylist(), batch.column(len(names) - 1).to_pylist()
    counts = np.zeros(len(texts), np.int64)
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        words = split_words(data, offsets, WORD_BYTES)
        counts[a:b] = np.diff(words.bounds)
        for first, end in automaton.promising(words):
            row = int(np.searchsorted(words.bounds, first, "right")) - 1
            while first < end:
                stop = min(end, int(words.bounds[row + 1]))
                base, at = int(words.bounds[row]), int(offsets[row])
                for i, j, found in automaton.hits(words.key[first:stop].tolist()):
                    place_in_text = {"first": first + i - base, "end": first + j - base}
                    place_in_text["start_byte"] = int(words.start[first + i]) - at
                    place_in_text["end_byte"] = int(words.end[first + j - 1]) - at
                    _add_hit(hits[a + row], place_in_text)
                    items[a + row] = sorted({*items[a + row], *(x for x in found if x is not None)})
                first, row = stop, row + 1
    columns = [*batch.columns[:-3], pa.array(counts)]
    columns += [pa.array(v, batch.column(len(names) - k).type) for v, k in ((hits, 2), (items, 1))]
    return pa.RecordBatch.from_arrays(columns, names)


def _add_hit(hits: list[dict], new: dict) -> None:
    """Add a stretch and join it with those it overlaps."""
    keep = []
    for old in hits:
        if old["end"] < new["first"] or new["end"] < old["first"]:
            keep.append(old)
        else:
            new = {k: (min if k in ("first", "start_byte") else max)(old[k], new[k]) for k in new}
    hits[:] = sorted([*keep, new], key=lambda h: h["first"])


def words_hit() -> Column:
    """Number of words in the copied stretches."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])


def is_contaminated() -> Column:
    """Whether the copied words reach the coverage limit."""
    return (words_hit() > 0) & (words_hit() * COVERAGE >= F.col("n_words"))


def remove_passages(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Drop contaminated documents and cut shorter copied passages out of the others.

    The result has the columns of ``documents``; texts without a copied
    passage are unchanged.
    """
    found = find_passages(documents, items, text)
    raw = F.encode(F.col(text), "UTF-8")
    # what stands before each passage, from the end of the one before it, and the rest
    before = F.transform(
        "hits",
        lambda h, i: raw.substr(
            F.when(i > 0, F.get("hits", i - 1)["end_byte"]).otherwise(0) + 1,
            h["start_byte"] - F.when(i > 0, F.get("hits", i - 1)["end_byte"]).otherwise(0),
        ),
    )
    rest = raw.substr(F.element_at("hits", -1)["end_byte"] + 1, F.octet_length(text))
    joined = F.aggregate(before, F.lit(b""), lambda all_, part: F.concat(all_, part))
    cut = F.when(F.size("hits") > 0, F.decode(F.concat(joined, rest), "UTF-8")).otherwise(F.col(text))
    return found.where(~is_contaminated()).withColumn(text, cut).select(*documents.columns)
