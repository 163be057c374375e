"""Scenario overrides and array-to-long reshaping on small hand-made rows."""

from __future__ import annotations

import math

from millrace.operators import flow as fl
from millrace.operators import series as se


def test_overrides_apply_in_order(spark):
    # Parameter rows and overrides invented for the test.
    params = spark.createDataFrame(
        [("a_pit", True, "hist_max_prod", 100.0), ("a_pit", True, "ratio_mean", -0.5),
         ("a_yard", False, "sp_size", 50.0), ("a_yard", False, "live_size", None)],
        "node_id string, is_stage boolean, parameter string, value double")
    overrides = spark.createDataFrame(
        [("s1", "a_pit", "hist_max_prod", False, 0.1, 2), ("s1", "a_pit", "hist_max_prod", True, 80.0, 1),
         ("s1", "a_pit", "ratio_mean", False, 0.5, 1), ("s1", "a_yard", "sp_size", True, 0.2, 1),
         ("s1", "a_yard", "live_size", True, 5.0, 1), ("s2", "a_yard", "sp_size", False, -0.5, 1)],
        "scenario string, node_id string, parameter string, is_absolute boolean, v double, seq long")
    got = {(r.scenario, r.node_id, r.parameter): r.value
           for r in se.apply_overrides(params, overrides, ["s1", "s2", "s3"]).collect()}
    assert len(got) == 12
    assert math.isclose(got[("s1", "a_pit", "hist_max_prod")], 88.0)   # set to 80, then +10 %
    assert math.isclose(got[("s1", "a_pit", "ratio_mean")], -0.25)     # -0.5 + 0.5 * 0.5
    assert math.isclose(got[("s1", "a_yard", "sp_size")], 60.0)        # stockpiles are proportional
    assert got[("s1", "a_yard", "live_size")] is None                  # null stays null
    assert math.isclose(got[("s2", "a_yard", "sp_size")], 25.0)
    assert math.isclose(got[("s3", "a_pit", "hist_max_prod")], 100.0)  # untouched scenario


def test_arrays_to_long(spark):
    runs = spark.createDataFrame(
        [("u_pit", True, [10.0, 20.0], [5.0, 20.0], [0.5, 1.0], None),
         ("u_yard", False, None, None, None, [7.0, 8.0])],
        "node_id string, is_stage boolean, unconstrained array<double>, constrained array<double>, "
        "ratio array<double>, stp_size array<double>")
    rows = fl.flow_arrays_to_long(runs, "2024-02-28").collect()
    got = {(r["node_id"], r["attr_name"], r["index"]): (r["attr_value"], r["timestamp"].isoformat())
           for r in rows}
    assert len(got) == 8
    assert got[("u_pit", "unconstrained", 0)][0] == 5.0
    assert got[("u_pit", "constrained", 1)][0] == 20.0
    assert got[("u_yard", "stp_size", 1)] == (8.0, "2024-02-29T00:00:00")
