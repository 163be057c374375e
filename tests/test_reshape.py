"""Reshaping helpers on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.operators import reshape as rs


def test_pivot_metrics_collapses_repeats_and_rejects_conflicts(spark):
    df = spark.createDataFrame([("n", 1, "a", 1.0), ("n", 1, "a", 1.0), ("n", 1, "b", 2.0)],
                               "node string, t int, m string, v double")
    row = rs.pivot_metrics(df, ["node", "t"], "m", "v", ["a", "b", "c"]).collect()[0]
    assert (row.a, row.b, row.c) == (1.0, 2.0, None)
    bad = spark.createDataFrame([("n", 1, "a", 1.0), ("n", 1, "a", 3.0)], "node string, t int, m string, v double")
    with pytest.raises(Exception):
        rs.pivot_metrics(bad, ["node", "t"], "m", "v", ["a"]).collect()


def test_unpivot_split(spark):
    df = spark.createDataFrame([(1, True, False)], "t int, `is_blocked#pit` boolean, `is_starved#port` boolean")
    got = sorted(tuple(r) for r in rs.unpivot_split(df, ["t"], names=("flag", "node_id")).collect())
    assert got == [(1, "is_blocked", "pit", True), (1, "is_starved", "port", False)]


def test_round_float_columns_half_even(spark):
    df = spark.createDataFrame([(1.005, 2.5, 7, "x"), (0.125, -0.125, 8, "y")], "a double, b float, c int, d string")
    rows = rs.round_float_columns(df, 2).collect()
    assert rows[1].a == 0.12 and abs(rows[1].b - (-0.12)) < 1e-6 and rows[0].c == 7 and rows[0].d == "x"


def test_day_slice_is_half_open(spark):
    ts = [dt.datetime(2024, 10, 1, 0, 0), dt.datetime(2024, 10, 1, 23, 59), dt.datetime(2024, 10, 2, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "timestamp timestamp")
    assert rs.day_slice(df, "2024-10-01").count() == 2


def test_series_ends(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "k string, p int")
    got = sorted(tuple(r) for r in rs.series_ends(df, ["k"], "p", 3).collect())
    assert got == [("a", 7), ("a", 8), ("a", 9), ("b", 1)]
