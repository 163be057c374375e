"""Stream operators usable on any streaming DataFrame: late-row drop, dedup, final aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def drop_late(df: DataFrame, time: str, delay: str = "30 seconds") -> DataFrame:
    """Event-time watermark: stateful steps after it drop rows older than the watermark."""
    return df.withWatermark(time, delay)


def dedup_stream(df: DataFrame, keys: Sequence[str], time: str | None = None) -> DataFrame:
    """Keep the first row per key across micro-batches.

    With ``time`` (already watermarked) not in the key, state is kept only
    within the watermark; otherwise state lives as long as the key.
    """
    if time is not None and time not in keys:
        return df.dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))


def finalized_aggregate(df: DataFrame, keys: Sequence[str], time: str, aggs: Sequence[Column],
                        delay: str = "30 seconds") -> DataFrame:
    """Aggregate per key and event time; each group is emitted once, in append mode, when
    the watermark passes its time, so downstream sees final values only."""
    return df.withWatermark(time, delay).groupBy(*keys, time).agg(*aggs)


def dropped_rows(query: StreamingQuery) -> int:
    """Rows dropped by the watermark so far, from the query's progress reports."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                      else op.numRowsDroppedByWatermark)
    return total
