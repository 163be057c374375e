"""Words and word-window hashes of whole columns of text, in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Every function works on whole texts: a column is cut into
slices of bounded size between texts, never inside one, so memory follows the
slice size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACES = b" \t\n\v\f\r"
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[list(_SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_NONE = np.zeros(0, np.uint64)


class Words(NamedTuple):
    """The words of some texts: byte span in the joined texts, row of the text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    """For each text the position of its first word, and at the end the number of words."""


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def column_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into (first row, slice) with about `limit` bytes of text each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and where each text begins in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(size, _BASE)[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(size, pow(_BASE, -1, 1 << 64))[start])


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return _WORD_BYTE[data]


def split_words(texts: pa.Array, lower: bool = False, letters: np.ndarray = _WORD_BYTE) -> Words:
    """Find and hash all words of a large_string column without nulls.

    `lower` folds A-Z; `letters` says for each byte value whether it belongs to words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads + 1]
    ends[heads[1:] - 1] = inside[heads[1:]]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    first = np.searchsorted(row, np.arange(len(offsets)))
    return Words(start, end, row, span_hashes(data, start, end), first)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the `n` values from each position on, for all positions that have so many."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_WINDOW_BASE) + words[i:i + count]
    return mix(out)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `n`-word windows by text, ascending, one text after the other.

    A text with fewer words gives the hash of its whole word sequence, one without
    words gives none. Returns the hashes and where each text's begin.
    """
    windows = window_hashes(words.hash, n)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            own = np.sort(windows[a:b - n + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(window_hashes(words.hash[a:b], b - a) if b > a else _NONE)
    starts = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=starts[1:])
    return (np.concatenate(sets) if sets else _NONE), starts
