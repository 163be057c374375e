"""Corpus jobs over a folder of Parquet tables: `documents`, `labels`, `pages`, `benchmark`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import near_duplicates as near
from millrace.llm import (decontamination, exact_duplicates, filter_audit, language_model, piece_codec, quality,
                          quoted_questions, sharding, token_count, token_files, toxicity, url_filter)
from millrace.session import new_work_dir

SHARD_WEIGHTS = (1.0,) * 8
MAX_TOKENS = 2048
END_ID = 0
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to, and which one of them to keep."""
    return near.near_duplicates(_documents(spark, root))


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are long enough and do not repeat themselves."""
    return quality.repetition_quality(_documents(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    return token_count.count_tokens(_documents(spark, root), tokenizer_file("word_bpe_49k.json"), MAX_TOKENS)


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and say where each document lies."""
    folder = new_work_dir(spark, "token-files")
    files = token_files.write_token_files(_documents(spark, root), folder,
                                          tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_documents(files, folder, token_files.ids_crc32).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.col("summary").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    pieces = piece_codec.encode_pieces(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were added."""
    plan = sharding.shard_plan(_documents(spark, root), SHARD_WEIGHTS)
    return plan.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by rules on their urls and by the links between hosts."""
    return url_filter.judge_pages(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other values."""
    return decontamination.find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def held_out(key: str, parts: int) -> Column:
    """A fixed one of `parts` equal parts of all keys, which no model may learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, from the labels of three quarters of them."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = toxicity.score_toxicity(_documents(spark, root), labels, may_learn=~held_out("doc_id", 4))
    return scores.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", "predicted")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under models of six sevenths of them."""
    scores = language_model.score_language(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"),
                                           ~held_out("doc_id", 7))
    return scores.withColumn("held_out", held_out("doc_id", 7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes at each place in each order, by language."""
    return filter_audit.filter_audit(spark.read.parquet(f"{root}/documents.parquet"),
                                     spark.read.parquet(f"{root}/labels.parquet"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them to keep."""
    return exact_duplicates.exact_duplicates(_documents(spark, root))


def quoted_exam_questions(spark: SparkSession, root: str) -> DataFrame:
    """Study notes that hold an exam question with few words changed."""
    return quoted_questions.quoted_questions(spark.read.parquet(f"{root}/study_notes.parquet"),
                                             spark.read.parquet(f"{root}/exam_items.parquet"))
