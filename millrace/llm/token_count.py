"""Token counts that look up whole words and run the merges only for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MEMO_WORDS = 400_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_ALPHABET = byte_alphabet()


def in_byte_alphabet(text: str) -> str:
    return text.encode().decode("latin-1").translate(_ALPHABET)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings proved to encode alone as exactly one token.

    The strings are in the tokenizer's own byte alphabet, without its word-end mark.
    Each is put through the merge rules once; being in the vocabulary is not enough.
    """
    end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    names = (t[:len(t) - len(end)] for t in tokenizer.get_vocab(with_added_tokens=False)
             if t.endswith(end) and len(t) > len(end))
    return frozenset(t for t in names if len(tokenizer.model.tokenize(t)) == 1)


class WordCounts(dict):
    """Tokens of a word (bytes between ASCII white space), worked out when first asked for.

    For lower-casing tokenizers that split letters from other characters, such as
    letters with punctuation behind them, that split is made here; every other word
    goes through the tokenizer's own normaliser and splitter.
    """

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.whole = tokenizer, whole
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.splits_letters = self._parts("Ab-") == [in_byte_alphabet("ab"), in_byte_alphabet("-")]

    def _parts(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _merged(self, part: str) -> int:
        return 1 if part in self.whole else len(self.tokenizer.model.tokenize(part))

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        if self.splits_letters and (m := _PLAIN.fullmatch(text)):
            count = self._merged(in_byte_alphabet(m[1].lower())) + (self[m[2].encode()] if m[2] else 0)
        elif any(s in word for s in self.special):
            count = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            count = sum(map(self._merged, self._parts(text)))
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = count
        return count


@lru_cache(maxsize=2)
def _word_counts(definition: str, whole: frozenset[str]) -> WordCounts:
    return WordCounts(Tokenizer.from_str(definition), whole)


def count_tokens(texts: DataFrame, tokenizer_file: str, limit: int = 2048, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Count the tokens of every whole text: `key`, `n_bytes`, `n_tokens`, `over_limit`.

    Counts equal those of the tokenizers library without added begin or end tokens, for
    tokenizers whose words end at white space. A null text counts as empty; repeated
    rows are counted alike; other columns are ignored. The file is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_counts(*shared.value)
        for batch in batches:
            sizes, counts = [], []
            for data in batch.column(1).cast(pa.binary()).to_pylist():
                sizes.append(len(data or b""))
                counts.append(sum(map(words.__getitem__, data.split())) if data else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                [key, "n_bytes", "n_tokens"])

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(F.col(key), F.col(text))
            .mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
