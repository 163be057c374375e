"""Broadcast only what is proven small."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Configuration tables (rules, edges, paths) above this many rows are joined
# with a shuffle instead of being broadcast.
MAX_BROADCAST_ROWS = 200_000


# Broadcast limit on the optimizer's size estimate of a side.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (an upper bound for scans and filters)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:  # estimate unavailable (e.g. a remote session)
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
                      max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    The optimizer's size estimate decides without running a job; only when no
    estimate exists is the side counted.  Fact tables are never passed here.
    """
    size = estimated_bytes(df)
    if size is not None:
        if size <= max_bytes:
            return F.broadcast(df)
        log.warning("not broadcasting a side estimated at %d bytes (limit %d)", size, max_bytes)
        return df
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("not broadcasting a %d-row side (limit %d)", n, max_rows)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan has fewer splits than cores.

    Used before CPU-heavy per-row work (JSON decoding) on small inputs stored
    as a few large row groups; a large input already has more splits than
    cores and is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
