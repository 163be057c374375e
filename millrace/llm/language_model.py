"""Scores texts with language models of the corpus: word frequencies and causal attention.

All training texts are counted: word counts are a table as large as the vocabulary, and
the counts of neighbouring subwords that the attention model rests on come from it. The attention weights
are learned from all training texts too, side by side on as many workers as they need,
whose weights are then averaged.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.attention import CLASSES, Attention, Vocabulary, score_texts, subwords_before, train
from millrace.llm.text import column_slices, split_words, text_bytes

TEXTS_PER_WORKER = 2048
COMMON_WORDS = 1_000_000
"""Most words whose counts every executor holds (16 MB); the counts of the others are joined."""
COMMON_PAIRS = 1_000_000
"""Most pairs of neighbouring subwords whose counts every executor holds; the counts of the others are joined."""
MEMO_WORDS = 300_000


class WordPieces(dict):
    """Subword ids, as bytes, of lower-case words, worked out when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        self.end = self.library.get_piece_size()
        self.stop = array("i", [self.end]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = ids = array("i", self.library.encode(word.decode())).tobytes()
        return ids

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, each closed by an end id, and where each begins."""
        found = [b"".join(map(self.__getitem__, (t or b"").lower().split())) + self.stop
                 for t in texts.cast(pa.large_binary()).to_pylist()]
        return np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *(len(f) // 4 for f in found)])


@lru_cache(maxsize=1)
def _word_pieces(model: bytes) -> WordPieces:
    return WordPieces(model)


def _word_counts(texts: DataFrame) -> DataFrame:
    """`hash`, `word` and `count` of every lower-case word of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in column_slices(batch.column(0), 1 << 23):
                words = split_words(part, lower=True)
                hashes, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
                data = text_bytes(part)[0].tobytes().lower()
                spans = zip(words.start[first].tolist(), words.end[first].tolist())
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array([data[a:b] for a, b in spans], pa.binary()),
                                       pa.array(counts, pa.int64())], ["hash", "word", "count"])

    return (texts.mapInArrow(count, "hash long, word binary, count long").groupBy("hash", "word")
            .agg(F.sum("count").alias("count")))


def _piece_pairs(words: DataFrame, model, size: int) -> DataFrame:
    """How often one subword follows another inside the counted words: `before`, `after`, `count`.

    The id behind the last subword stands for the borders of a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, end = _word_pieces(model.value).library, size - 1
        for batch in batches:
            ids = library.encode([w.decode() for w in batch.column(0).to_pylist()], num_threads=1)
            flat = np.array([end, *(i for word in ids for i in (*word, end))], np.int64)
            weights = np.repeat(batch.column(1).to_numpy(), [len(i) + 1 for i in ids])
            pairs, at = np.unique(flat[:-1] * size + flat[1:], return_inverse=True)
            yield pa.record_batch([pa.array(pairs // size), pa.array(pairs % size),
                                   pa.array(np.bincount(at, weights, len(pairs)).astype(np.int64))],
                                  ["before", "after", "count"])

    return (words.select("word", "count").mapInArrow(count, "before long, after long, count long")
            .groupBy("before", "after").agg(F.sum("count").alias("count")))


def _least_count(counted: DataFrame, most: int) -> int:
    """The smallest `count` from which on the table has at most `most` rows."""
    kept = 0
    for count, n in counted.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        kept += n
        if kept > most:
            return count + 1
    return 1


def _vocabulary(words: DataFrame, model, size: int, ends: int) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary with the counts of common pairs, and the rarer pairs as a table."""
    pairs = _piece_pairs(words, model, size).checkpoint()
    border = (F.col("before") == size - 1) | (F.col("after") == size - 1)
    common = border | (F.col("count") >= _least_count(pairs, COMMON_PAIRS))
    known, rare = pairs.where(common).orderBy("before", "after").toArrow(), pairs.where(~common)

    def shares(classes: np.ndarray) -> np.ndarray:
        of = words.sparkSession.createDataFrame(pa.table({"after": np.arange(size), "class": classes.astype(np.int64)}))
        found = (rare.join(F.broadcast(of), "after").groupBy((F.col("before") * CLASSES + F.col("class")).alias("at"))
                 .agg(F.sum("count").alias("count")).toArrow())
        return np.bincount(found["at"].to_numpy(), found["count"].to_numpy(), size * CLASSES).reshape(size, CLASSES)

    ended = rare.groupBy("after").agg(F.sum("count").alias("count")).toArrow()
    ended = np.bincount(ended["after"].to_numpy(), ended["count"].to_numpy(), size)
    return Vocabulary(size, *(known[c].to_numpy() for c in ("before", "after", "count")), ends, ended,
                      shares if ended.any() else None), rare


def _averaged(parts: DataFrame) -> np.ndarray:
    """Mean of the workers' weights by the subwords they read, merged 32 at a time."""
    def merge(table: pa.Table) -> pa.Table:
        reads = table["read"].to_numpy().astype(np.float64)
        flats = np.stack([np.frombuffer(w, np.float32) for w in table["weights"].to_pylist()])
        mean = (reads @ flats / max(reads.sum(), 1)).astype(np.float32).tobytes()
        return pa.table({"worker": [table["worker"][0].as_py() // 32], "read": [int(reads.sum())], "weights": [mean]})

    schema = "worker long, read long, weights binary"
    parts = parts.checkpoint()
    while parts.count() > 32:
        parts = parts.groupBy(F.floor(F.col("worker") / 32)).applyInArrow(merge, schema).checkpoint()
    rows = parts.toArrow().sort_by("worker")
    return np.frombuffer(merge(rows)["weights"][0].as_py(), np.float32) if rows.num_rows else np.zeros(0, np.float32)


def _learn(texts: DataFrame, model, vocabulary, start: np.ndarray) -> np.ndarray:
    """Attention weights after every worker has read its share of the texts once, averaged."""
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        ids, cuts = _word_pieces(model.value).texts(table["text"].combine_chunks())
        new, read = train(ids, cuts, vocabulary.value, start)
        return pa.table({"worker": [table["worker"][0].as_py()], "read": [read], "weights": [new.tobytes()]})

    workers = max(1, -(-texts.count() // TEXTS_PER_WORKER))
    worker = F.pmod(F.xxhash64("id", "text"), F.lit(workers))
    found = _averaged(texts.select(worker.alias("worker"), "text").groupBy("worker")
                      .applyInArrow(fit, "worker long, read long, weights binary"))
    return found if len(found) else start


def score_language(texts: DataFrame, model_file: str, learn_from: Column, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under two models of the texts in `learn_from`.

    Words are lower-cased (A-Z) and end at white space; every text has one end token more.
    Returns `key`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (add-one word frequencies, with one more word for all unseen ones) and
    `score` (the attention model). Null and empty texts hold the end token only. Repeated
    rows are scored alike. `learn_from` is a condition on the key.
    """
    texts = texts.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("train"))
    spark = texts.sparkSession
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    size = SentencePieceProcessor(model_proto=model.value).get_piece_size() + 1

    words = _word_counts(texts.where("train").select("text")).checkpoint()
    ends = texts.where("train").count()
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    vocabulary, rare_pairs = _vocabulary(words, model, size, ends)
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    weights = _learn(texts.where("train").select("id", "text"), model, vocabulary, Attention.new().flat)

    least = _least_count(words, COMMON_WORDS)
    common = words.where(F.col("count") >= least).select("hash", "count").orderBy("hash").toArrow()
    order = np.argsort(common["hash"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((common["hash"].to_numpy().view(np.uint64)[order],
                                           common["count"].to_numpy()[order], weights))
    unseen = math.log10(total + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, weights = shared.value
        logs, attention, library = np.log10(counts + 1.0), Attention(weights), _word_pieces(model.value)
        for batch in batches:
            for at, part in column_slices(batch.column(1)):
                words = split_words(part, lower=True)
                place = np.minimum(np.searchsorted(hashes, words.hash), max(len(hashes) - 1, 0))
                known = hashes[place] == words.hash if len(hashes) else np.zeros(len(place), bool)
                n = len(part)
                base = np.bincount(words.row[known], logs[place[known]], n)
                rare = np.concatenate([[0], np.cumsum(np.bincount(words.row[~known], minlength=n))])
                ids, cuts = library.texts(part)
                found = score_texts(ids, cuts, vocabulary.value, attention) / math.log(10)
                places, pairs, weights = vocabulary.value.rare_pairs(subwords_before(ids, cuts, vocabulary.value), ids)
                pairs = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(weights)], ["pair", "weight"])
                yield pa.record_batch(
                    [batch.column(0).slice(at, n), pa.array(np.diff(words.first) + 1, pa.int64()),
                     pa.array(np.bincount(words.row[known], minlength=n), pa.int64()), pa.array(base), pa.array(found),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words.hash[~known].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(places, cuts), pa.int32()), pairs)],
                    ["id", "n_tokens", "known", "base", "score", "rare", "pairs"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = (texts.select("id", "text")
              .mapInArrow(score, f"id {kind}, n_tokens long, known long, base double, score double, rare array<long>, "
                          "pairs array<struct<pair: long, weight: double>>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("hash"))
            .join(words.where(F.col("count") < least).select("hash", "count"), "hash")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("extra")))
    pairs = (scored.select("row", F.inline("pairs"))
             .join(rare_pairs.select((F.col("before") * size + F.col("after")).alias("pair"), "count"), "pair")
             .groupBy("row").agg(F.sum(F.log10(1 + F.col("count") / F.col("weight"))).alias("paired")))
    end = math.log10(ends + 1)
    return scored.join(rare, "row", "left").join(pairs, "row", "left").select(
        F.col("id").alias(key), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("extra", F.lit(0.0)) + end - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("score") + F.coalesce("paired", F.lit(0.0))).alias("score"))
