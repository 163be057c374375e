"""How document filters overlap, for every order in which they could be applied.

Each document has a mask of the filters it fails; documents with equal masks form a cell.
A Gray-code walk visits all sets of active filters and switches one filter at a time. Each
cell counts how many active filters it fails: at 0 its documents survive. The survivors of
every set are stored, and any step of any order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("n", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters() -> dict[str, Column]:
    """When a `text` fails: short (A), repetitive (B), rich in capitals (C), with markup signs (D)."""
    words = F.regexp_extract_all("text", F.lit("[^\\x20\\x09-\\x0D]+"), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def surviving(cells: np.ndarray, filters: int) -> np.ndarray:
    """What survives each set of active filters.

    `cells` holds counts by failure mask in its second axis; the result has the sets of
    active filters, as masks too, in that axis.
    """
    masks = np.arange(1 << filters)
    failures = np.zeros(len(masks), int)
    survivors = np.empty_like(cells)
    survivors[:, 0] = running = cells.sum(1)
    active = 0
    for step in range(1, len(masks)):
        switched = (step & -step).bit_length() - 1
        active ^= 1 << switched
        fails = masks >> switched & 1 == 1
        if active >> switched & 1:
            running = running - cells[:, fails & (failures == 0)].sum(1)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            running = running + cells[:, fails & (failures == 0)].sum(1)
        survivors[:, active] = running
    return survivors


def _steps(survivors: np.ndarray, names: str) -> Iterator[tuple[str, int, list[np.ndarray]]]:
    """The counts of every step of every order, each an array over the parts."""
    filters = len(names)
    full = (1 << filters) - 1
    shapley = []
    for f in range(filters):
        without = [s for s in range(full + 1) if not s >> f & 1]
        shapley.append(sum(factorial(s.bit_count()) * factorial(filters - 1 - s.bit_count())
                           * (survivors[:, s, 0] - survivors[:, s | 1 << f, 0]) for s in without))
    for order in permutations(range(filters)):
        active = 0
        for step, f in enumerate(order, 1):
            before, active = active, active | 1 << f
            lost = survivors[:, before] - survivors[:, active]
            failing = survivors[:, 0, 0] - survivors[:, 1 << f, 0]
            only = survivors[:, full ^ 1 << f, 0] - survivors[:, full, 0]
            yield ("".join(names[i] for i in order), step,
                   [survivors[:, active, 0], lost[:, 0], failing - lost[:, 0], only, lost[:, 1], lost[:, 2], shapley[f]])


def audit_cells(cells: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters `names`, from `part`, `mask` and the MEASURES."""
    filters = len(names)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, 1 << filters, len(MEASURES)), np.int64)
            for i, own in enumerate(batch.column(1).to_pylist()):
                for cell in own:
                    counts[i, cell["mask"]] = [cell[m] for m in MEASURES]
            for order, step, columns in _steps(surviving(counts, filters), names):
                yield pa.record_batch([batch.column(0), pa.array([order] * batch.num_rows),
                                       pa.array([step] * batch.num_rows, pa.int32()), *map(pa.array, columns)],
                                      ["part", "filter_order", "step", *COUNTS])

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return parts.mapInArrow(walk, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")


def filter_audit(texts: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                 copies: str = "E", key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each filter removes at each place in each order, by `part` of the documents.

    `filters` names by one letter each the condition, on a column `text`, under which a text
    fails; by default `text_filters()`. One more, `copies`, fails texts that a smaller key has
    too, in any part. `labels` says by `key` which documents have `quality` 1 or are `toxic`;
    of repeated labels one that says so is enough.

    Returns `part`, `filter_order`, `step` (from 1) and long counts of documents: `kept` after
    the step, `removed` by it, `redundant` (failing its filter but removed earlier),
    `unique_fails` (failing its filter only), `good_lost`, `toxic_lost` and `shapley` (removed
    by its filter, summed over all orders). A null text counts as empty, a null part as the
    empty string, a null key as larger than all others. Repeated rows all count; none of them
    is the other's copy. Texts count whole; an empty table gives no rows. Other columns are ignored.
    """
    filters = text_filters() if filters is None else filters
    rows = texts.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    judged = rows.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                                       F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    alike = ["digest", "part", "mask", "good", "toxic"]
    judged = (judged.join(marks, "id", "left").fillna(0, ["good", "toxic"])
              .groupBy(*alike, "id").agg(F.count("*").alias("n")))
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "n")
    groups = judged.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    original = F.struct("first.unnamed", "first.id")
    groups = groups.withColumn("original", F.min(original).over(Window.partitionBy("digest"))).withColumn(
        "fresh", F.when(original.eqNullSafe(F.col("original")), F.col("first.n")).otherwise(0))
    split = F.array(F.struct("mask", F.col("fresh").alias("n")),
                    F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("fresh")).alias("n")))
    cells = (groups.select("part", "good", "toxic", F.inline(split)).groupBy("part", "mask")
             .agg(F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"),
                  F.sum(F.col("toxic") * F.col("n")).alias("toxic")))
    return audit_cells(cells, "".join(filters) + copies)
