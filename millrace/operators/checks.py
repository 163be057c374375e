"""Data-quality checks: row-count expectations, table presence and table diffs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Bag difference of two tables with the same columns, nulls equal to nulls.

    For every distinct row whose count differs: side 'extra' with the surplus
    in ``actual``, or side 'missing' with the surplus in ``expected``.  One
    aggregation over the signed union - no sort, no row order dependence.
    """
    cols = actual.columns
    signed = (actual.select(*cols, F.lit(1).alias("__sign"))
              .unionByName(expected.select(*cols, F.lit(-1).alias("__sign"))))
    net = signed.groupBy(*cols).agg(F.sum("__sign").alias("__net")).where(F.col("__net") != 0)
    return net.select(*cols,
                      F.when(F.col("__net") > 0, F.lit("extra")).otherwise(F.lit("missing"))
                      .alias("side"),
                      F.abs(F.col("__net")).cast("long").alias("excess"))


def check_counts(df: DataFrame, expectations: Mapping[str, tuple[str | None, int]]) -> DataFrame:
    """Compare filtered row counts with expected values in one pass.

    ``expectations`` maps a check name to ``(sql_filter_or_None, expected_count)``.
    Returns one row per check with actual, expected and ``ok``.
    """
    aggs = [F.count_if(F.expr(flt) if flt else F.lit(True)).alias(name)
            for name, (flt, _) in expectations.items()]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("check"), F.col(name).alias("actual"),
                     F.lit(exp).cast("long").alias("expected"))
            for name, (_, exp) in expectations.items()]
    out = counts.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
    return out.withColumn("ok", F.col("actual") == F.col("expected"))


def check_tables(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """Expected tables that are missing from ``database`` (empty when all exist)."""
    expected = spark.createDataFrame([(n,) for n in names], "tableName string")
    if not spark.catalog.databaseExists(database):
        return expected
    present = spark.sql(f"SHOW TABLES IN {database}").select("tableName")
    return expected.join(present, "tableName", "left_anti")
