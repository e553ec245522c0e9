"""Numpy hashing of the words and word shingles of a batch of texts.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z lowered unless asked otherwise; every other character counts as it stands. Those six characters
are single bytes in UTF-8, so all work happens on the bytes of an Arrow string column without
building Python strings. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; one longer text forms a chunk of its own.
CHUNK_BYTES = 2 << 20

SPACES = b" \t\n\v\f\r"
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
#: A random odd number per byte value, 0 for white space; folded, A-Z have those of a-z.
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[list(SPACES)] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        row = np.full(max(n, CHUNK_BYTES), base & _MASK, np.uint64)
        row[0] = 1
        _powers[kind] = np.cumprod(row, dtype=np.uint64)
    return _powers[kind][:n]


class Words(NamedTuple):
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``.

    ``start`` and ``end`` are byte positions in ``data``.
    """

    code: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def hash_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]`` (UTF-8 bytes, ``bounds[0] == 0``).

    ``fold`` takes A-Z as a-z.
    """
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = ~space[cuts]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none, data)
    sums = np.add.reduceat((_FOLDED if fold else _BYTE)[data] * _power("up", len(data)), start)
    stops = ~space
    stops[:-1] &= space[1:]
    inner = cuts[cuts > 0] - 1
    stops[inner] = ~space[inner]
    code = mix(sums * _power("down", len(data))[start])
    return Words(code, np.searchsorted(start, bounds), start, np.flatnonzero(stops) + 1, data)


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(index of the first text, bytes, bounds)`` for runs of at most :data:`CHUNK_BYTES`.

    NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the bounds of each text's runs.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.first[:-1], n)
    left = np.repeat(words.first[1:], n) - at
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.code, np.zeros(width, np.uint64)])
    for k in range(width):
        total += np.where(left > k, padded[at + k] * _PLACE[k], np.uint64(0))
    return mix(total + np.minimum(left, width).astype(np.uint64)), bounds
