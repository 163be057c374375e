"""Equi-join plus time-range join, bucketed so that no key becomes one hot task.

A plain equi-join on a device or MAC address sends every row of a hot key to
one task and compares all pairs of that key.  Here each interval is exploded
into the fixed-width time buckets it overlaps and each point is tagged with
its own bucket; the equi-join key becomes ``(keys, bucket)``, so a hot key is
spread over as many tasks as it has buckets and only pairs within one bucket
are compared.  Every (interval, point) pair is produced exactly once because
a point has exactly one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "__time_bucket"


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds))


def bucketed_interval_join(intervals: DataFrame, points: DataFrame, keys: Sequence[str],
                           start: str, end: str, point_time: str, condition: Column,
                           bucket_seconds: int) -> DataFrame:
    """Inner join of ``intervals`` and ``points`` on ``keys`` where ``condition`` holds.

    ``condition`` must imply ``start <= point_time <= end`` (open or closed ends
    are fine).  Intervals with a null bound or ending before they start can
    never satisfy it and are dropped before the explode.
    """
    spans = (intervals
             .where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
             .withColumn(BUCKET, F.explode(F.sequence(_bucket(F.col(start), bucket_seconds),
                                                      _bucket(F.col(end), bucket_seconds)))))
    tagged = points.where(F.col(point_time).isNotNull()).withColumn(
        BUCKET, _bucket(F.col(point_time), bucket_seconds))
    return spans.join(tagged, [*keys, BUCKET], "inner").where(condition).drop(BUCKET)
