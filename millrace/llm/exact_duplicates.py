"""Exact duplicates through content-defined chunks, in Spark's own expressions only.

Every text, freed of white space, is cut after punctuation into chunks of 256 to 4,096
characters. Where a chunk ends depends on the text near it alone, so documents that share
passages share chunks. Each different chunk travels once from each task to the chunk
dictionary, which proves that its 64-bit identifier stands for one text; identifiers that
stand for several are disputed. A document's recipe is the ordered list of its chunks'
identifiers, together with the texts of those disputed, so equal recipes mean equal texts.
From there on only recipes move, never the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import new_work_dir

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
CHUNK = r"(?s).{255,4095}?\p{P}|.{1,4096}"
LARGE_GROUPS = 1000
"""Groups that hold more than one row in so many are joined by broadcast, so at most this many."""


def _chunked(texts: DataFrame, identify: Callable[[Column], Column]) -> DataFrame:
    """Adds `bare`, the text without white space, and its `chunks` as (identifier, text)."""
    bare = texts.withColumn("bare", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, ""))
    pieces = F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0))
    return bare.withColumn("chunks", F.transform(pieces, lambda c: F.struct(identify(c).alias("chunk_id"), c.alias("chunk"))))


def recipes(texts: DataFrame, identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of `texts` (`id`, `text`): `id`, `length`, `text_sha256` and the recipe.

    The recipe is `chunk_ids` and `disputed`, the texts of chunks whose identifier also
    stands for another text. With 64-bit identifiers about a thousand are disputed in 100 TB.
    """
    dictionary = _chunked(texts, identify).select(F.inline("chunks")).distinct()
    disputed = (dictionary.groupBy("chunk_id").count().where("count > 1")
                .agg(F.collect_list("chunk_id").alias("shared_ids")))
    cut = _chunked(texts, identify).withColumn("shared_ids", disputed.scalar())
    return cut.select(
        "id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("length"),
        F.sha2("bare", 256).alias("text_sha256"), F.col("chunks.chunk_id").alias("chunk_ids"),
        F.expr("transform(filter(chunks, c -> array_contains(shared_ids, c.chunk_id)), c -> c.chunk)").alias("disputed"))


def exact_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are equal once white space is deleted, and keep the longest original.

    Returns one row per input row: `key`, `keep_id`, `group_size`, `kept` and `text_sha256`
    (of the text without white space). Of equal texts the one with the most characters stays,
    then the smallest key; null keys come last. Null, empty and blank texts are all equal.
    Rows that repeat both key and length share their verdict. Texts of any length are compared
    whole; an empty table gives no rows. Other columns are ignored.
    """
    recipe = ["chunk_ids", "disputed"]
    folder = new_work_dir(texts.sparkSession, "recipes")
    recipes(texts.select(F.col(key).alias("id"), F.col(text).alias("text"))).write.parquet(folder)
    rows = texts.sparkSession.read.parquet(folder)

    order = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id")
    groups = rows.groupBy(*recipe).agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    large = F.col("group_size") * LARGE_GROUPS > rows.count()
    placed = rows.join(F.broadcast(groups.where(large)), recipe, "left")
    others = placed.where("group_size IS NULL").drop("group_size", "first").join(groups.where(~large), recipe)
    return placed.where("group_size IS NOT NULL").unionByName(others).select(
        F.col("id").alias(key), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("length") == -F.col("first.shorter"))).alias("kept"),
        "text_sha256")
