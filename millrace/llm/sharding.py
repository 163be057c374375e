"""Weighted rendezvous hashing: records keep their shard when the number of shards changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard a key belongs to, 0 to len(weights) - 1, in proportion to the weights.

    Every shard draws -ln(u) / weight from a hash of the key and its own number; the
    smallest draw wins. A new shard can only take keys for itself, and a shard that
    goes gives up only its own keys. All null keys share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = [F.struct((-F.ln((F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5))
                             / F.lit(float(1 << 53))) / F.lit(float(w))).alias("draw"),
                      F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"] if len(draws) > 1 else F.lit(0)


def with_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot",
               rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Shards are cut into blocks by a hash of the key; rows are numbered inside their
    block and moved up by the rows of the blocks before it, so no task orders a shard.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    block = F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks))
    rows = rows.withColumn("_block", block)
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_block").count()
              .select(shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(shard, "_block").orderBy(*[F.col(c) for c in rows.columns
                                                           if c not in (shard, "_block")])
    return (rows.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_block"])
            .withColumn(slot, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_block", "_start", "_place"))


def shard_plan(texts: DataFrame, weights: Sequence[float], key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Where every record goes: `key`, `size`, `text_crc32`, `shard`, `slot`, `grown_shard`.

    `size` is the UTF-8 length plus one, with nothing for a null text. `grown_shard` is
    the shard once a further one of average weight is added. Only the key decides, so
    repeated keys stay together; other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    more = [*weights, sum(weights) / len(weights)]
    rows = texts.select(F.col(key), (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
                        shard_of(F.col(key), weights).alias("shard"),
                        shard_of(F.col(key), more).alias("grown_shard"))
    return with_slots(rows, "shard", key)
