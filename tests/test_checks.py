"""Data-quality helpers on small hand-made rows."""

from __future__ import annotations

from millrace.operators.checks import check_counts, check_tables, diff_tables


def test_check_counts(spark):
    df = spark.createDataFrame([("bpm", 1), ("bpm", 2), ("workout", 3)], "topic string, n int")
    got = {r.check: (r.actual, r.expected, r.ok) for r in check_counts(df, {
        "all": (None, 3), "bpm": ("topic = 'bpm'", 2), "wrong": ("n > 1", 5)}).collect()}
    assert got == {"all": (3, 3, True), "bpm": (2, 2, True), "wrong": (2, 5, False)}


def test_check_tables(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS millrace_check_db")
    spark.sql("CREATE OR REPLACE VIEW millrace_check_db.present AS SELECT 1 AS x")
    missing = [r.tableName for r in check_tables(spark, "millrace_check_db", ["present", "absent"]).collect()]
    assert missing == ["absent"]
    assert check_tables(spark, "no_such_db_here", ["a"]).count() == 1
    spark.sql("DROP DATABASE millrace_check_db CASCADE")


def test_diff_tables_counts_both_sides(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    got = sorted(tuple(r) for r in diff_tables(a, b).collect())
    assert got == [(1, None, "extra", 1), (2, "x", "extra", 1), (3, "y", "missing", 1)]
