"""Finds texts that quote exam questions with few words changed, and counts the changes exactly.

A question of n words may differ from the quotation in n // 5 words. Cut into one piece more
than that, at least one piece stands in the quotation unchanged. These pieces are looked up in
the texts, and around every place found the words are aligned with the whole question.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.decontamination import QUESTION_BYTES
from millrace.llm.text import window_hashes

WORDS_PER_EDIT = 5
_WORD = regex.compile(r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}]|[[\p{L}\p{M}\p{Nd}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+")


def words_of(text: str) -> np.ndarray:
    """Hashes of a text's words, without regard to case, marks between them and how letters are written.

    Han and kana characters are words of their own, others are runs of letters, marks and digits.
    """
    found = _WORD.findall(unicodedata.normalize("NFKC", text).lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


class Question(NamedTuple):
    """A question's id, its length in words, and for each word the bits of the places where it stands."""

    item: int
    size: int
    places: dict[int, int]

    def least_edits(self, words: list[int]) -> int:
        """Fewest words to insert, delete or replace that turn the question into a stretch of `words`.

        A column of the alignment table is kept as two numbers, whose bits say where the edits
        rise and fall by one from one word of the question to the next.
        """
        every, last = (1 << self.size) - 1, 1 << self.size - 1
        rises, falls, edits, least = every, 0, self.size, self.size
        for word in words:
            same = self.places.get(word, 0)
            level = same | falls
            diagonal = ((same & rises) + rises ^ rises) | same
            up, down = falls | ~(diagonal | rises) & every, rises & diagonal
            edits += bool(up & last) - bool(down & last)
            least = min(least, edits)
            up, down = up << 1 & every, down << 1 & every
            rises, falls = down | ~(level | up) & every, up & level
        return least


def _index(questions: list[tuple[int, str]]) -> tuple[list[Question], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The questions, and by length the sorted hashes of their pieces with (question, place in it)."""
    known, pieces = [], defaultdict(list)
    for item, text in questions:
        words = words_of(text)
        parts = len(words) // WORDS_PER_EDIT + 1
        places: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words.tolist()):
            places[word] |= 1 << i
        cuts = [i * len(words) // parts for i in range(parts + 1)] if len(words) else []
        for a, b in zip(cuts, cuts[1:]):
            pieces[b - a].append((int(window_hashes(words[a:b], b - a)[0]), len(known), a))
        known.append(Question(item, len(words), dict(places)))
    found = {}
    for size, own in pieces.items():
        own.sort()
        found[size] = np.array([p[0] for p in own], np.uint64), np.array([p[1:] for p in own], np.int64)
    return known, found


def _quoted(words: np.ndarray, known: list[Question], pieces: dict) -> Iterator[tuple[int, int]]:
    """Items that the words quote, and the edits of each."""
    starts = defaultdict(set)
    for size, (hashes, spots) in pieces.items():
        windows = window_hashes(words, size)
        low, high = np.searchsorted(hashes, windows), np.searchsorted(hashes, windows, "right")
        for at in np.flatnonzero(high > low).tolist():
            for question, place in spots[low[at]:high[at]].tolist():
                starts[question].add(at - place)
    for number, begins in starts.items():
        question = known[number]
        allowed, least = question.size // WORDS_PER_EDIT, question.size
        reach = None
        for begin in [*sorted(begins), None]:       # places whose surroundings overlap are aligned at once
            if reach and (begin is None or begin - allowed > reach[1]):
                least = min(least, question.least_edits(words[max(0, reach[0]):reach[1]].tolist()))
                reach = None
            if begin is not None:
                reach = (reach[0] if reach else begin - allowed, begin + question.size + allowed)
        if least <= allowed:
            yield question.item, least


def quoted_questions(texts: DataFrame, questions: DataFrame, key: str = "note_id", text: str = "text",
                     question_key: str = "item_id", question: str = "question") -> DataFrame:
    """Texts that hold a question with at most a fifth of its words changed: `key`, `question_key`, `edits`.

    `edits` is the smallest number of words to insert, delete or replace, 0 for a word-for-word
    copy. Null texts, and questions without words, give no rows; a question under two ids gives
    one for each; rows that repeat a key count as one text with the fewest edits. Texts of any
    length are searched whole. Keys are whole numbers; other columns are ignored.
    """
    texts = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    questions = questions.select(F.col(question_key).cast("long").alias("item"), F.col(question).alias("text")).where("text IS NOT NULL")
    passes = -(-(questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUESTION_BYTES) or 1

    def search(part: int) -> DataFrame:
        rows = questions.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        shared = texts.sparkSession.sparkContext.broadcast(_index([tuple(r) for r in rows]))

        def quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *hit) for i, t in enumerate(batch.column(1).to_pylist()) for hit in _quoted(words_of(t), *shared.value)]
                rows, items, edits = zip(*found) if found else ((), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                                       pa.array(edits, pa.int32())], ["id", "item", "edits"])

        return texts.mapInArrow(quoted, "id long, item long, edits int")

    found = search(0)
    for part in range(1, passes):
        found = found.union(search(part))
    return found.groupBy(F.col("id").alias(key), F.col("item").alias(question_key)).agg(F.min("edits").alias("edits"))
