"""Quality rules on repetition: how much of a text stands in repeated word windows and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.text import (column_slices, span_hashes, split_words, text_bytes,
                               window_hashes, word_bytes)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50
WINDOW_LIMITS = {5: 0.30, 7: 0.25, 10: 0.20}
"""Largest share of word characters that may stand in repeats of windows of so many words."""
MAX_REPEAT_LINE_CHARS = 0.30
MAX_SYMBOLS_PER_WORD = 0.25

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_NEW_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of these are not the first of their kind."""
    found, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        found = repeated[place] == keys
        at = np.flatnonzero(found)
        first = np.unique(keys[at], return_index=True)[1]
        again[at] = True
        again[at[first]] = False
    return found, again


def _covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of `total` words lie in a window of `n` words that begins at a marked position."""
    steps = np.zeros(total + n + 1, np.int32)
    at = np.flatnonzero(starts)
    steps[at] += 1
    steps[at + n] -= 1
    return np.cumsum(steps)[:total] > 0


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive cuts."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[cuts])


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text row of every line that holds a word."""
    breaks = np.flatnonzero(data == 10)
    heads = offsets[:-1][np.diff(offsets) > 0]
    start = np.unique(np.concatenate([heads, breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))[:len(start)]
    end = end - (data[end - 1] == 10)
    inside = np.concatenate([[0], np.cumsum(word_bytes(data))])
    keep = inside[end] > inside[start]
    start, end = start[keep], end[keep]
    return start, end, np.searchsorted(offsets, start, "right") - 1


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and repetition shares for a large_string column without nulls."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    total = len(words.start)
    owner = words.row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    chars = np.concatenate([[0], np.cumsum(word_bytes(data) & _NEW_CHAR[data])])
    length = chars[words.end] - chars[words.start]
    out = {"n_words": np.diff(words.first), "word_chars": _sums(length, words.first),
           "n_symbols": _sums(_SYMBOL[data], offsets)}

    start, end, row = _lines(data, offsets)
    again = _repeats(span_hashes(data, start, end) ^ (row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))[1]
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    out["n_dup_lines"] = _sums(again, cuts)
    all_chars = np.maximum(out["word_chars"], 1)
    out["repeat_line_share"] = _sums((chars[end] - chars[start]) * again, cuts) / all_chars

    for n in (3, *WINDOW_LIMITS):
        whole = np.zeros(total, bool)
        if total >= n:
            whole[:total - n + 1] = words.row[n - 1:] == words.row[:total - n + 1]
        at = np.flatnonzero(whole)
        found, again = _repeats(window_hashes(words.hash, n)[at] ^ owner[at])
        marked = np.zeros(total, bool)
        marked[at] = found if n == 3 else again
        inside = _covered(marked, n, total)
        if n == 3:
            out["n_repeat_words"] = _sums(inside, words.first)
        else:
            out[f"repeat_{n}_share"] = _sums(inside * length, words.first) / all_chars
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("repeat_line_share", *(f"repeat_{n}_share" for n in WINDOW_LIMITS))


def repetition_quality(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every text by its length and by how much of it repeats itself.

    Returns one row per input row: `key`, the counts `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`, `n_repeat_words`, the shares of word characters inside
    repeated lines and inside repeated windows of several lengths, `base_failed` and
    `kept`. A null text counts as empty and fails; repeated rows are judged alike;
    other columns are ignored.
    """
    spark_key = texts.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in column_slices(batch.column(1)):
                found = measure(part)
                columns = [batch.column(0).slice(at, len(part))]
                columns += [pa.array(found[c], pa.int64()) for c in COUNTS]
                columns += [pa.array(found[c], pa.float64()) for c in SHARES]
                yield pa.RecordBatch.from_arrays(columns, [key, *COUNTS, *SHARES])

    schema = ", ".join([f"`{key}` {spark_key}", *(f"{c} long" for c in COUNTS),
                        *(f"{c} double" for c in SHARES)])
    found = texts.select(F.col(key), F.col(text)).mapInArrow(judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORD_PERCENT * F.col("n_words"))
    bad = (F.col("repeat_line_share") > MAX_REPEAT_LINE_CHARS) | (
        F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
    for n, most in WINDOW_LIMITS.items():
        bad = bad | (F.col(f"repeat_{n}_share") > most)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~bad)
