"""Vectorised hashing of words and word shingles over Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Every function works on the UTF-8 bytes of a block of texts at once: a prefix sum
of byte values times powers of an odd base gives the hash of any span in constant
time, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Words(NamedTuple):
    """Word hashes of a block of texts; text i owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = np.arange(256, dtype=np.uint64)
_CODES[65:91] += np.uint64(32)
_BYTE_VALUES = mix(_CODES + np.uint64(0x5851F42D4C957F2D))
_BLOCK_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _powers_for(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; those for one block are kept."""
    if size > BLOCK_BYTES:
        return [_powers(base, size + 1) for base in (_BASE, _INVERSE)]
    for base in (_BASE, _INVERSE):
        if base not in _BLOCK_POWERS:
            _BLOCK_POWERS[base] = _powers(base, BLOCK_BYTES + 1)
    return [_BLOCK_POWERS[_BASE], _BLOCK_POWERS[_INVERSE]]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: (first row, bytes, text offsets).

    A null counts as an empty text. A text longer than a block forms its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, raw[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Case-folded 64-bit hashes of the byte spans ``raw[starts:ends]``."""
    power, inverse = _powers_for(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and the number of words before each text.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(between[raw], out=inside[1:-1])
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def block_words(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> Words:
    """Hash every word of a block of texts."""
    starts, ends, first = word_spans(raw, offsets, between)
    return Words(span_hashes(raw, starts, ends), first)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words, repeats included.

    Fewer words form one shingle together; no words give none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i: i + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def block_shingles(raw: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The shingle hashes of each text of a block, in text order with repeats."""
    hashes, first = block_words(raw, offsets)
    whole = shingle_hashes(hashes, width)
    for a, b in zip(first[:-1], first[1:]):
        yield whole[a: b - width + 1] if b - a >= width else shingle_hashes(hashes[a:b], width)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for _, raw, offsets in text_blocks(column):
        for shingles in block_shingles(raw, offsets, width):
            yield distinct(shingles)
