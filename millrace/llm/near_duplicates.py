"""Near-duplicate documents through a multi-index Hamming join of MinHash signatures.

A signature has 48 slots of 16 bits in 8 chunks of 6. Two signatures that differ in at
most 15 slots have, by the pigeonhole principle, a chunk with at most one difference,
so they agree on one of the 48 keys made by leaving out one slot of one chunk. Texts
whose 4-word shingle sets have a Jaccard similarity of 0.8 differ in about 9.6 slots;
the chance that such a pair shares no key is 2 in 10,000, and 6 in a million at 0.85.

Equal sets become one class before anything is paired. Inside a key, every class is
first compared with one leader only; after these links are joined to components, just
the classes outside the leader's component are compared with the others, after a bound
on their similarity has ruled out nearly all pairs. All links are confirmed on the full
shingle sets, so groups of near copies never turn into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.text import column_slices, mix, shingle_sets, split_words

CHUNKS, SLOTS = 8, 6
MAX_DISTANCE = 20
"""Slots in which candidates may differ, four deviations above the mean at the threshold."""
PARITIES = tuple(f"p{i}" for i in range(16))
"""Columns that hold, for 1,024 groups of hashes, whether a set has an odd number of them."""

LONGS = ("n", "h1", "h2", "s0", "s1", "s2", *PARITIES)

_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, CHUNKS * SLOTS, dtype=np.uint64) * 2 + 1
_NIBBLES = 0x1111111111111111


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash slots (rows: slots, columns: sets) of consecutive non-empty sets of hashes."""
    return np.stack([np.minimum.reduceat(mix(hashes * f), starts) for f in _FACTORS])


def chunk_keys(slots: np.ndarray) -> np.ndarray:
    """One row of keys for each signature: every chunk with every one of its slots left out."""
    keys = []
    for c in range(CHUNKS):
        for out in range(SLOTS):
            key = np.full(slots.shape[1], c * SLOTS + out + 1, np.uint64)
            for i in range(SLOTS):
                if i != out:
                    key = (key << np.uint64(13) | key >> np.uint64(51)) * np.uint64(0x9E3779B97F4A7C15) + slots[c * SLOTS + i]
            keys.append(mix(key))
    return np.stack(keys, axis=1)


def _signed(texts: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in column_slices(batch.column(1)):
                hashes, starts = shingle_sets(split_words(part, lower=True), words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                heads = starts[full]
                digests = np.zeros((2, len(part)), np.uint64)
                sketch = np.zeros((3, len(part)), np.uint64)
                parity = np.zeros((len(PARITIES), len(part)), np.uint64)
                keys = np.zeros((len(full), CHUNKS * SLOTS), np.uint64)
                if len(full):
                    digests[0, full] = np.add.reduceat(mix(hashes), heads)
                    digests[1, full] = np.add.reduceat(mix(~hashes), heads)
                    bit, group = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(15)
                    for i in range(len(PARITIES)):
                        parity[i, full] = np.bitwise_xor.reduceat(np.where(group == i, bit, 0), heads)
                    slots = signatures(hashes, heads) >> np.uint64(8) & np.uint64(0xFFFF)
                    for i, slot in enumerate(slots):
                        sketch[i // 16, full] |= (slot & np.uint64(15)) << np.uint64(4 * (i % 16))
                    keys = chunk_keys(slots)
                cuts = np.concatenate([[0], np.cumsum((sizes > 0) * CHUNKS * SLOTS)])
                longs = [pa.array(x.view(np.int64)) for x in (*digests, *sketch, *parity)]
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)), pa.array(sizes, pa.int64()), *longs,
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                    ["id", *LONGS, "keys"])

    return texts.mapInArrow(sign, f"id long, {', '.join(f'{c} long' for c in LONGS)}, keys array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in column_slices(batch.column(1)):
                hashes, starts = shingle_sets(split_words(part, lower=True), words)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["id", "shingles"])

    return texts.mapInArrow(collect, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs `a`, `b` whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for c in (2, 3):
                column = batch.column(c)
                sides.append((column.offsets.to_numpy() - column.offsets[0].as_py(),
                              column.flatten().to_numpy().view(np.uint64)))
            keep = np.zeros(batch.num_rows, bool)
            (cut_a, all_a), (cut_b, all_b) = sides
            for i in range(batch.num_rows):
                a, b = all_a[cut_a[i]:cut_a[i + 1]], all_b[cut_b[i]:cut_b[i + 1]]
                if len(a) and len(b):
                    at = np.searchsorted(a, b)
                    same = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                    keep[i] = 100 * same >= percent * (len(a) + len(b) - same)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long"))


def _close(x: str, y: str, percent: int) -> Column:
    """Whether the sketches and sizes of two classes allow the similarity."""
    apart = F.lit(0)
    for s in ("s0", "s1", "s2"):
        d = F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))
        for shift in (1, 2):
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        apart = apart + F.bit_count(d.bitwiseAND(F.lit(_NIBBLES)))
    sizes = [F.col(f"{x}.n"), F.col(f"{y}.n")]
    return (apart <= MAX_DISTANCE) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be so similar, going by the hashes that surely stand in one only.

    Each group whose parity differs holds a hash that just one of the sets has.
    """
    apart = sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITIES), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    percent: int = 80) -> DataFrame:
    """Group documents whose `words`-word shingle sets are at least `percent` % similar.

    Returns one row per input row: `key`, `n_shingles`, `component_id` (the smallest key
    reachable over links, itself included) and `kept` (the key is that smallest one).
    A text with fewer words is one shingle; texts without words, null ones included,
    have none and are linked with nothing. Rows with a null key are kept and have no
    component. Repeated rows get the same answer. Keys are whole numbers.
    """
    texts = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = _signed(texts, words).checkpoint()
    classes = (signed.where("n > 0 AND id IS NOT NULL").groupBy("h1", "h2")
               .agg(F.min("id").alias("rep"), *(F.first(c).alias(c) for c in ("n", "s0", "s1", "s2", *PARITIES, "keys"))))
    classes = classes.checkpoint()

    keys = classes.select("rep", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keys.join(sizes, "key").checkpoint()
    about = (shared.groupBy("rep").agg(F.sum("size").alias("standing"))
             .join(classes.select("rep", "n", "s0", "s1", "s2"), "rep"))
    members = shared.join(about, "rep").checkpoint()
    sets = _sets(texts.join(about.select(F.col("rep").alias("id")), "id", "left_semi"), words).checkpoint()

    best = F.struct("standing", -F.col("rep"))
    leaders = members.groupBy("key").agg(F.max_by(F.struct("rep", "n", "s0", "s1", "s2"), best).alias("l"))
    leaders = leaders.select("key", "l.*")
    near = (members.alias("x").join(leaders.alias("y"), "key")
            .where((F.col("x.rep") != F.col("y.rep")) & _close("x", "y", percent))
            .select(F.col("y.rep").alias("a"), F.col("x.rep").alias("b")).distinct())
    first = connected_components(_confirmed(near, sets, percent)).checkpoint()

    placed = (members.join(first.withColumnRenamed("node", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mains = placed.groupBy("key").agg(F.max_by("component", best).alias("main"),
                                      F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = mains.where("low < high").select("key", "main")
    placed = (placed.join(open_keys, "key").withColumn("outside", F.col("component") != F.col("main"))
              .join(classes.select("rep", *PARITIES), "rep").checkpoint())
    rest = (placed.where("outside").alias("x").join(placed.alias("y"), "key")
            .where((F.col("x.component") != F.col("y.component"))
                   & (~F.col("y.outside") | (F.col("x.rep") < F.col("y.rep")))
                   & _may_match("x", "y", percent) & _close("x", "y", percent))
            .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct())
    more = _confirmed(rest, sets, percent)
    second = connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    found = (classes.select("h1", "h2", "rep").join(second.withColumnRenamed("node", "rep"), "rep", "left")
             .select("h1", "h2", F.coalesce("component", "rep").alias("component_id")))
    own = F.when(F.col("n") > 0, F.col("h1")).otherwise(F.col("id"))
    return (signed.select("id", "n", own.alias("h1"), "h2").join(found, ["h1", "h2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id"))
                           .otherwise(F.col("id"))).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
