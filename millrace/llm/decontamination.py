"""Finds benchmark questions in documents, also in other letter case or with other values put in.

Texts are compared as templates: numbers with their separators, units of measure and runs
of capitalised words each turn into one typed placeholder, all other words stay, without
regard to case, quotation marks or the way accents are written. In scripts without blanks
every character is a word. As capitals differ between copies, a second template keeps the
names as words. Stretches of words that a document shares with a question are linked in order, with
a few words more or less between them; the same value in the question must always have the
same counterpart in the document, as when a question was copied or given new values.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.text import column_slices, mix, split_words, text_bytes, window_hashes

BLOCK = 8
"""Fewest words in common with a question of that many words; also how far stretches may shift."""
LEAST_WORDS = 4
LEAST_PERCENT = 40
"""Share of a question's words that a document must hold."""
QUESTION_BYTES = 8_000_000
"""Question text sent to all executors at once; larger benchmarks take several passes."""

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds days "
         "weeks months years miles meters metres kilometers feet inches pounds grams kilograms liters "
         "litres dollars euros cents percent degrees mph kmh w kw kwh v a hz").split()

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SEPARATORS = np.frombuffer(b".,'/:", np.uint8)
_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_UNIT_HASHES = np.sort(split_words(pa.array(UNITS, pa.large_string())).hash)


_UNSPACED = {"CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "MYANMAR", "KHMER"}
"""Scripts without blanks between words, by the first word of their characters' names."""


class _Separated(dict):
    """Translates characters beyond ASCII so that only letters and digits remain, and words stand apart."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if code < 128:
            found = letter
        elif unicodedata.category(letter)[0] in "LMN":
            found = f" {letter} " if unicodedata.name(letter, "").split("-")[0].split(" ")[0] in _UNSPACED else letter
        else:
            found = "'" if letter in "‘’" else " "
        self[code] = found
        return found


_SEPARATED = _Separated()


class Template(NamedTuple):
    """Texts as words and placeholders, one text after the other."""

    values: np.ndarray
    slots: np.ndarray
    """What a placeholder stands for, 0 for words."""
    row: np.ndarray
    begin: np.ndarray
    """The first word of each value, and at the end the number of words."""
    words: np.ndarray


def _spaced(text: str) -> str:
    return text if text.isascii() else unicodedata.normalize("NFKC", text).translate(_SEPARATED)


def _capitals(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the characters that begin at `starts` in UTF-8 are capitals, in any script."""
    head = data[starts]
    found = (head >= 65) & (head < 91)
    other = np.flatnonzero(head >= 0xC0)
    if len(other):
        size = np.select([head[other] < 0xE0, head[other] < 0xF0], [2, 3], 4)
        places = np.minimum(starts[other][:, None] + np.arange(4), len(data) - 1)
        letters = np.where(np.arange(4) < size[:, None], data[places], 0).astype(np.uint8).view(np.uint32)[:, 0]
        known, at = np.unique(letters, return_inverse=True)
        names = [c.tobytes().rstrip(b"\0").decode() for c in known]
        found[other] = np.array([c.isupper() or c.istitle() for c in names])[at]
    return found


def _templates(texts: pa.Array) -> tuple[Template, Template]:
    """The texts with names as placeholders, and with names as words."""
    spaced = [_spaced(t) for t in texts.to_pylist()]
    texts, folded = (pa.array(t, pa.large_string()) for t in (spaced, [t.upper().casefold() for t in spaced]))
    words = split_words(folded, letters=_LETTERS)
    raw, data = text_bytes(texts)[0], text_bytes(folded)[0]
    starts = split_words(texts, letters=_LETTERS).start
    head = raw[starts]
    number = (head >= 48) & (head < 58)
    follows = np.zeros(len(head), bool)
    follows[1:] = words.row[1:] == words.row[:-1]
    unit = follows & np.roll(number, 1) & ~number & np.isin(words.hash, _UNIT_HASHES)
    name = _capitals(raw, starts) & ~unit
    joined = follows & number & np.roll(number, 1)
    joined[1:] &= (words.start[1:] - words.end[:-1] == 1) & np.isin(data[words.end[:-1]], _SEPARATORS)

    def template(name: np.ndarray, joined: np.ndarray) -> Template:
        begin = np.flatnonzero(~joined)
        values = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words.hash)[begin]
        place = np.arange(len(joined)) - np.repeat(begin, np.diff(begin, append=len(joined)))
        parts = mix(words.hash + place.astype(np.uint64))
        slots = np.add.reduceat(parts, begin) if len(begin) else parts
        return Template(values, np.where((number | unit | name)[begin], slots, np.uint64(0)), words.row[begin],
                        np.append(begin, len(joined)), words.hash)

    return template(name, joined | follows & name & np.roll(name, 1)), template(np.zeros_like(name), joined)


class Questions(NamedTuple):
    """Questions of one kind of template, and by window length the sorted windows and where they stand."""

    template: Template
    sizes: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def _index(texts: pa.Array) -> list[Questions]:
    """Windows at every word of the questions, half as long as a short question so that one more word leaves some."""
    found = []
    for template, least in zip(_templates(texts), (LEAST_WORDS, 1)):
        sizes = np.bincount(template.row, minlength=len(texts))
        long = np.bincount(template.row, np.diff(template.begin), len(texts)) >= LEAST_WORDS
        lengths = np.where(long & (sizes >= least), np.minimum(sizes, np.clip(sizes // 2, LEAST_WORDS, BLOCK)), 0)
        windows = {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            hashes = window_hashes(template.values, n)
            row = template.row[:len(hashes)]
            spots = np.flatnonzero((lengths[row] == n) & (template.row[n - 1:] == row))
            spots = spots[np.argsort(hashes[spots], kind="stable")]
            windows[n] = hashes[spots], spots
        found.append(Questions(template, sizes, windows))
    return found


def _stretches(texts: Template, asked: Questions, n: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Text, question and their common stretches (place in the texts, in the questions, length), if long enough."""
    known, spots = asked.windows[n]
    hashes = window_hashes(texts.values, n)
    low = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    at = np.flatnonzero((known[low] == hashes) & (texts.row[n - 1:] == texts.row[:len(hashes)]))
    low = low[at]
    times = np.searchsorted(known, hashes[at], "right") - low
    at, low = np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times)
    spot = spots[low + np.arange(len(low))]
    row, question = texts.row[at], asked.template.row[spot]
    order = np.lexsort((at, at - spot, question, row))
    at, spot, row, question = at[order], spot[order], row[order], question[order]
    cut = np.ones(len(at), bool)
    cut[1:] = (np.diff(at) != 1) | (np.diff(spot) != 1) | (np.diff(row) != 0) | (np.diff(question) != 0)
    cut = np.flatnonzero(cut)
    length = np.diff(cut, append=len(at)) + n - 1
    at, spot, row, question = at[cut], spot[cut], row[cut], question[cut]
    pair = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | np.diff(question, prepend=-1).astype(bool))
    if len(pair):
        enough = np.add.reduceat(length, pair) >= _needed(asked.sizes[question[pair]])
        for a, b in zip(pair[enough].tolist(), np.append(pair[1:], len(at))[enough].tolist()):
            yield int(row[a]), int(question[a]), list(zip(at[a:b].tolist(), spot[a:b].tolist(), length[a:b].tolist()))


def _needed(size):
    """How many words of questions of this size a document must hold."""
    return np.maximum(np.minimum(size, BLOCK), size * LEAST_PERCENT / 100)


def _counterparts(texts: Template, asked: Template, at: int, spot: int, length: int) -> tuple[dict, set] | None:
    """Counterpart of each value in a stretch, and the changed names at its ends; None if they contradict.

    Capitalised words before or after the stretch may have joined a name at its ends, which
    therefore has no certain counterpart.
    """
    values, ends = {}, set()
    for i in np.flatnonzero(asked.slots[spot:spot + length]).tolist():
        wanted, got = int(asked.slots[spot + i]), int(texts.slots[at + i])
        if i in (0, length - 1) and asked.values[spot + i] == _NAME:
            name = asked.words[asked.begin[spot + i]:asked.begin[spot + i + 1]]
            run = texts.words[texts.begin[at + i]:texts.begin[at + i + 1]]
            if not np.array_equal(name, run[-len(name):] if i == 0 else run[:len(name)]):
                ends.add(wanted)
        elif values.setdefault(wanted, got) != got:
            return None
    return values, ends


def _best_copy(texts: Template, asked: Questions, question: int,
               stretches: list[tuple[int, int, int]]) -> tuple[float, int] | None:
    """Share of the question and number of changed values in the fullest copy that a text holds."""
    size = int(asked.sizes[question])
    chains, best = [], None
    for at, spot, length in sorted(stretches):
        own = _counterparts(texts, asked.template, at, spot, length)
        if own is None:
            continue
        held, (values, ends) = length, own
        for at_2, spot_2, end_2, held_2, values_2, ends_2 in reversed(chains):
            if at_2 < at - size - BLOCK:
                break
            more = held_2 + spot + length - max(spot, end_2)
            if (more > held and at_2 < at and spot_2 < spot and end_2 < spot + length
                    and abs(at - spot - at_2 + spot_2) <= BLOCK
                    and all(values_2.get(k, v) == v for k, v in own[0].items())):
                held, values, ends = more, values_2 | own[0], ends_2 | own[1]
        chains.append((at, spot, spot + length, held, values, ends))
        if held >= _needed(size):
            changed = len(ends | {k for k, v in values.items() if k != v})
            best = max(best or (0.0, 0), (held / size, -changed))
    return best and (best[0], -best[1])


def _find(texts: DataFrame, questions: pa.Table) -> DataFrame:
    """Copies of the given questions in the texts."""
    ids = questions.column(0).to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(
        (ids, _index(questions.column(1).cast(pa.large_string()).combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, kinds = shared.value
        for batch in batches:
            for first, part in column_slices(batch.column(1)):
                found = []
                for template, asked in zip(_templates(part), kinds):
                    for n in asked.windows:
                        if len(template.values) >= n:
                            for row, question, stretches in _stretches(template, asked, n):
                                copy = _best_copy(template, asked, question, stretches)
                                if copy:
                                    found.append((first + row, ids[question], *copy))
                if found:
                    row, item, share, changed = zip(*found)
                    yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()),
                                           pa.array(share, pa.float64()), pa.array(changed, pa.int32())],
                                          ["id", "item", "share", "changed"])

    return texts.mapInArrow(search, "id long, item long, share double, changed int")


def find_leaks(texts: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text",
               question_key: str = "item_id", question: str = "text") -> DataFrame:
    """Documents that hold a benchmark question, in any letter case, as it is or with other values.

    Returns one row per document and question found: `key`, `question_key`, and for the
    fullest copy `share` (of the question's words) and `changed` (values that differ from
    the question's). Null and empty texts match nothing, nor do questions under four words;
    rows with a null key are ignored; repeated rows count once. Texts of any length are
    searched whole; without texts or questions there are no rows. Other columns are ignored.
    """
    texts = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    questions = (questions.select(F.col(question_key).cast("long").alias("item"), F.col(question).alias("text"))
                 .where("item IS NOT NULL AND text IS NOT NULL").distinct())
    size = questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUESTION_BYTES) or 1
    found = None
    for i in range(passes):
        part = _find(texts, questions.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toArrow())
        found = part if found is None else found.union(part)
    best = F.max(F.struct("share", (-F.col("changed")).alias("kept")))
    return (found.groupBy(F.col("id").alias(key), F.col("item").alias(question_key)).agg(best.alias("best"))
            .select(key, question_key, F.col("best.share").alias("share"), (-F.col("best.kept")).alias("changed")))
