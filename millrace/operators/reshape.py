"""Reshaping helpers: strict pivots, unpivot with split names, float rounding, day slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import round_half_even


def pivot_metrics(df: DataFrame, keys: Sequence[str], on: str, value: str,
                  values: Sequence[str]) -> DataFrame:
    """Long to wide with one column per listed value; a cell fed by two different values fails.

    Exact repeats collapse; two different values for one cell raise an error at
    run time instead of being silently merged.
    """
    aggs = []
    for v in values:
        cell = F.when(F.col(on) == F.lit(v), F.col(value))
        aggs.append(F.when(F.count_distinct(cell) > 1,
                           F.raise_error(F.lit(f"two different values for one cell of {v}")))
                    .otherwise(F.max(cell)).alias(v))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_split(df: DataFrame, keys: Sequence[str], sep: str = "#",
                  names: tuple[str, str] = ("attribute", "node_id"), value: str = "value") -> DataFrame:
    """Wide to long, splitting each column name once on ``sep`` into two name parts."""
    cols = [c for c in df.columns if c not in keys]
    pairs = []
    for c in cols:
        first, _, second = c.partition(sep)
        pairs.append(F.struct(F.lit(first).alias(names[0]), F.lit(second or None).alias(names[1]),
                              F.col(c).alias(value)))
    return df.select(*keys, F.explode(F.array(*pairs)).alias("__kv")).select(
        *keys, f"__kv.{names[0]}", f"__kv.{names[1]}", f"__kv.{value}")


def round_float_columns(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every float and double column half to even; other columns are unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append(round_half_even(F.col(f.name), decimals).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def day_slice(df: DataFrame, day: str, ts: str = "timestamp") -> DataFrame:
    """Rows of one UTC calendar day, as a half-open timestamp range that reaches the scan."""
    start = F.timestamp_seconds(F.unix_date(F.to_date(F.lit(day))) * 86400)
    end = F.timestamp_seconds((F.unix_date(F.to_date(F.lit(day))) + 1) * 86400)
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def series_ends(df: DataFrame, keys: Sequence[str], order: str, n: int, last: bool = True) -> DataFrame:
    """The last (or first) ``n`` rows of each series by ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc() if last else F.col(order).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
