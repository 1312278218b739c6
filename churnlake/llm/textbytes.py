"""Splitting and hashing the words of a column of texts with numpy, without a Python loop over texts.

The functions work on the UTF-8 bytes of an Arrow string column. A ``letters``
table says for each byte value what it counts as: 0 separates words, any other
value stands for the byte itself (upper-case letters map to lower case).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 22

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a slice: byte positions, 64-bit keys, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray


def letter_table(keep: str, above_ascii: bool = True) -> np.ndarray:
    """A ``letters`` table in which the ASCII characters of ``keep`` and, by default, all others form words."""
    table = np.zeros(256, np.uint8)
    for c in keep.encode():
        table[c] = c
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = table[upper + 32]
    if above_ascii:
        table[128:] = np.arange(128, 256)
    return table


LOWER = "abcdefghijklmnopqrstuvwxyz"
#: Lower-cased letters and digits; everything beyond ASCII belongs to words.
WORD_BYTES = letter_table(LOWER + "0123456789")
#: Letters only.
LETTER_BYTES = letter_table(LOWER)
#: Everything but white space.
TOKEN_BYTES = letter_table("".join(chr(c) for c in range(1, 128) if c != 32 and not 9 <= c <= 13))
TOKEN_BYTES[0] = 128  # a byte that never follows an ASCII character


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold at most ``limit`` bytes together; a longer text stands alone."""
    _, offsets = utf8(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end of the last)."""
    wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.full(1 << bits, f, np.uint64)) for f in (_FACTOR, _INVERSE))


def power_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial hash, and the factors that move a difference of two sums to position 0."""
    bits = int(len(values)).bit_length()
    powers, inverses = _power_tables(16 if bits <= 16 else max(22, bits))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums, inverses


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def word_ranges(mapped: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of non-zero bytes; runs end where a text ends."""
    inside = np.zeros(len(mapped) + 2, bool)
    np.not_equal(mapped, 0, out=inside[1:-1])
    cut = np.zeros(len(mapped) + 1, bool)
    cut[offsets] = True
    here, before = inside[1:], inside[:-1]
    starts = np.flatnonzero(here & (~before | cut))
    return starts, np.flatnonzero(before & (~here | cut))


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """The words of every text. A key is a polynomial hash of the word's mapped bytes."""
    mapped = letters[data]
    start, end = word_ranges(mapped, offsets)
    sums, inverses = power_sums(mapped)
    key = mix((sums[end] - sums[start]) * inverses[start])
    return Words(start, end, key, np.searchsorted(start, offsets))


def per_text(values: np.ndarray, bounds: np.ndarray, reduce: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
    """Reduce the values of each text; texts without values get ``empty``."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, bounds[:-1][full])
    return out
