"""Cleans the `documents` table step by step and encodes what is left for training.

Each stage takes (spark, docs, root), works on all documents the stage before it kept
and returns them with the same columns; the last returns the encoded texts. Verdicts hold
for a row's text together with its doc_id, so other texts under the same id, or without
one, are judged on their own. Null texts count as empty. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.piece_codec import encode_pieces
from millrace.llm.quality import repetition_quality
from millrace.llm.queries import tokenizer_file
from millrace.llm.toxicity import score_toxicity
from millrace.session import new_work_dir

ROW = "row_key"
"""Tells texts apart in the verdicts of a stage."""


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose rows have no verdict in `rejected`."""
    return _keyed(docs).join(rejected.select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are too short, empty ones included, or mostly repeat themselves."""
    return _without(docs, repetition_quality(_keyed(docs), ROW).where("NOT kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that the toxicity model, learned from `labels`, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    keyed = _keyed(docs)
    return _without(docs, score_toxicity(keyed, keyed.select("doc_id", ROW).join(labels, "doc_id"), ROW).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each that is repeated."""
    rejected = near_duplicates(_keyed(docs), ROW, words=5).where("NOT kept")
    return _keyed(_without(docs, rejected)).dropDuplicates([ROW]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a question of `benchmark`."""
    return _without(docs, find_leaks(_keyed(docs), spark.read.parquet(f"{root}/benchmark.parquet"), ROW))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text: `doc_id`, piece `ids`, their byte spans and the text decoded again."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
