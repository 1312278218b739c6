"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a longest stretch with smallest period ``q`` (words ``q`` apart are equal)
that holds at least two periods and 12 words. In every run, six words in
a row occur again one period further on, so only stretches covered by such repeats are
searched, each exactly:

A suffix automaton of the stretch is built, and its suffix links form a tree. Appending
the word at ``i`` makes ``i`` the last place where each suffix of the text so far
ends, which recolours the path from that prefix to the root. A link-cut tree keeps
the path's segments of equal colour together. If a segment last ended ``d`` words
before ``i`` and covers suffixes of length ``d``, those stand side by side: a square of
period ``d`` ends here. Squares that end at successive words make up one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from churnlake.llm.textbytes import mix, slices, split_words, utf8

#: A run has at least this many words.
SHORTEST = 12
#: Words in a row that occur twice in every run, one period apart.
_REPEATED = SHORTEST // 2

_RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))

#: Words are what white space separates; NUL maps to a byte that no character begins with.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[32, *range(9, 14)]] = 0
_WORD_BYTES[0] = 128


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix; state 0 is the empty text."""
    follow: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        new = len(link)
        follow.append({})
        length.append(n)
        link.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                clone = len(link)
                follow.append(follow[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = clone
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = clone
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, length, prefixes


class PathColours:
    """A link-cut tree over suffix links; each preferred path has one colour, the last place where its texts ended.

    A path is a splay tree ordered by depth. ``up`` leads to the parent in it, or
    from its root to the path above.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.up, self.length = link[:], length
        self.upper, self.lower = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)  # of splay roots only

    def _rotate(self, x: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        y = up[x]
        z = up[y]
        if z >= 0:
            if upper[z] == y:
                upper[z] = x
            elif lower[z] == y:
                lower[z] = x
        if upper[y] == x:
            moved = upper[y] = lower[x]
            lower[x] = y
        else:
            moved = lower[y] = upper[x]
            upper[x] = y
        if moved >= 0:
            up[moved] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, upper, lower, rotate = self.up, self.upper, self.lower, self._rotate
        while True:
            y = up[x]
            if y < 0 or (upper[y] != x and lower[y] != x):
                return
            z = up[y]
            if z < 0 or (upper[z] != y and lower[z] != y):
                self.colour[x] = self.colour[y]
                rotate(x)
                return
            root = up[z] < 0 or (upper[up[z]] != z and lower[up[z]] != z)
            if root:
                self.colour[x] = self.colour[z]
            rotate(y if (upper[z] == y) == (upper[y] == x) else x)
            rotate(x)

    def recolour(self, state: int, colour: int) -> Iterator[tuple[int, int, int]]:
        """Give the path from ``state`` to the root a new colour.

        Yields its segments from the longest texts to the shortest: the colour so
        far, and the text lengths the segment covers (above the first, up to the second).
        """
        below, at = -1, state
        while at >= 0:
            self._splay(at)
            if self.lower[at] >= 0:
                self.colour[self.lower[at]] = self.colour[at]
            self.lower[at] = below
            above = self.up[at]
            yield self.colour[at], self.length[above] if above >= 0 else 0, self.length[at]
            below, at = at, above
        self._splay(state)
        self.colour[state] = colour


def periodic_runs(words: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by start, then period."""
    link, length, prefixes = suffix_automaton(words)
    tree = PathColours(link, length)
    squares: dict[int, tuple[int, int]] = {}  # by period: the first and last end of squares that follow each other
    runs: list[tuple[int, int, int]] = []

    def close(period: int, first: int, last: int) -> None:
        start = first - 2 * period + 1
        if last + 1 - start >= shortest:
            runs.append((start, last + 1 - start, period))

    for end, state in enumerate(prefixes):
        for before, least, most in tree.recolour(state, end):
            period = end - before
            if before >= 0 and least < period <= most:
                first, last = squares.get(period, (end, end - 1))
                if last != end - 1:
                    close(period, first, last)
                    first = end
                squares[period] = (first, end)
    for period, (first, last) in squares.items():
        close(period, first, last)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_stretches(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs, given the words of several texts in a row.

    Each word of a run lies in six words that occur again one period away, and the
    run is at least twice as long as that. Repeats that are too far apart for the
    stretch they stand in are taken out until nothing changes.
    """
    n = len(keys)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(n) + _REPEATED <= bounds[1:][owner])
    six = owner[at].astype(np.uint64)
    for j in range(_REPEATED):
        six = mix(six * np.uint64(31) + keys[at + j])
    order = np.argsort(six, kind="stable")
    same = np.flatnonzero(six[order][1:] == six[order][:-1])
    apart = np.full(len(at), n + 1)
    gap = at[order[same + 1]] - at[order[same]]
    apart[order[same + 1]] = gap
    apart[order[same]] = np.minimum(apart[order[same]], gap)
    held = apart <= n
    at, apart = at[held], apart[held]
    while True:
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + _REPEATED, -1)
        covered = np.cumsum(change[:-1]) > 0
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (covered[1:] != covered[:-1]) | (owner[1:] != owner[:-1])
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        part = np.searchsorted(starts, at, "right") - 1
        near = 2 * apart <= (ends - starts)[part]
        if near.all():
            kept = covered[starts] & (ends - starts >= SHORTEST) if n else np.zeros(0, bool)
            return starts[kept], ends[kept]
        at, apart = at[near], apart[near]


def text_runs(column: pa.Array) -> list[list[tuple[int, int, int]]]:
    """The runs of each text."""
    words = split_words(*utf8(column), _WORD_BYTES)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    for start, end in zip(*repeated_stretches(words.key, words.bounds), strict=True):
        text = int(np.searchsorted(words.bounds, start, "right")) - 1
        offset = int(start - words.bounds[text])
        numbers = np.unique(words.key[start:end], return_inverse=True)[1].tolist()
        found[text] += [(a + offset, n, q) for a, n, q in periodic_runs(numbers)]
    return found


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text with one space between them; of each run only the first period stays."""
    words = text.encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def find_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the periodic runs of each whole text, and ``collapsed``, the text without their repeats.

    ``runs`` holds start (a word number from 0), length and period, by start, then
    period. Null and empty texts have no runs and collapse to an empty text. Columns already named ``runs`` or
    ``collapsed`` are replaced, all others pass through. Words are told apart by 64-bit keys.
    """
    rows = documents.drop("runs", "collapsed")
    place = rows.columns.index(text)
    schema = StructType([*rows.schema.fields]).add("runs", _RUNS).add("collapsed", "string")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(place)):
                part = batch.slice(a, b - a)
                texts = part.column(place).fill_null("")
                found = text_runs(texts)
                runs = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in r] for r in found], kind)
                collapsed = pa.array(map(collapse, texts.to_pylist(), found), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, runs, collapsed], schema.names)

    return rows.mapInArrow(search, schema)


def longest() -> Column:
    """The longest of ``runs``; of equals the one that starts first, then the one with the smallest period."""
    order = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    return F.when(order.isNotNull(), F.struct((-order["s"]).alias("start"), order["n"].alias("length"), (-order["p"]).alias("period")))
