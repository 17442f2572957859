"""Words of whole texts as arrays: a batch of texts is split and hashed at once, without a Python loop over words.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; only A-Z is folded to lower case. Texts
stay UTF-8 bytes, so other letters are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
BLOCK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` (positions in ``data``) per word. Text i has the words
    offsets[i]:offsets[i+1] and the bytes bounds[i]:bounds[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (splitmix64's finisher), so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """BASE**0 .. BASE**(n-1) modulo 2**64, or the powers of its inverse."""
    table = _powers[sign]
    if len(table) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, BASE if sign == 1 else BASE_INVERSE, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:
            _powers[sign] = table
    return table[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and each text's bounds in them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * powers(n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(n + 1, -1)[starts])


def split_words(column: pa.Array, lower: bool = True, letters: np.ndarray = ~SPACE) -> Words:
    """Split and hash all words of a string column; ``letters`` says of each byte whether it can stand in a word."""
    data, bounds = text_bytes(column)
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = letters[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return Words(span_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, bounds), data, bounds)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text whole."""
    for batch in batches:
        lengths = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(lengths, lengths[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` within each pair of neighbouring bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values in a row (as many as fit)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * BASE + hashes[i : i + count]
    return mix(out)


def shingles(hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """The sorted distinct hashes of ``n``-word shingles; a shorter text has its whole sequence as one."""
    if not len(hashes):
        return hashes
    return np.unique(sequence_hashes(hashes, min(n, len(hashes))) + np.uint64(min(n, len(hashes))))
