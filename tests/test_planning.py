"""Year plans against a plain loop over the days, on profiles made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from millrace.operators import planning as pl
from millrace.operators.series import profile_long, apply_overrides

PROFILE = ("node_id string, is_stage boolean, hist_max_prod double, smoothed_trend double, mean_trend_mean_ratio double, "
           "mean_max_trend_ratio double, residual_mean double, residual_std double, seasonal_pattern array<double>, "
           "ratio_mean double, ratio_std double, live_size double, sp_size double")


@pytest.fixture(scope="module")
def chains(spark):
    """Two whole chains, one of them with a satellite pit and a yield of 0, and one that lacks a yard's size."""
    rng = random.Random(2)
    profile, nodes, stops = [], [], []
    for chain in ("a", "b", "c"):
        for stage in ("pit", "plant", "port", "satpit"):
            ratio = 0.0 if (chain, stage) == ("b", "pit") else rng.uniform(0.4, 1.2)
            pattern = [rng.uniform(-40, 40) for _ in range(365)]
            profile.append((f"{chain}_{stage}", True, 120.0, 100.0, 1.0, 1.0, 1.0, 0.0, pattern, ratio, 0.0, None, None))
            stops.append((f"{chain}_{stage}", [None if i % 50 == 0 else rng.choice([0.0, 0.3, 1.0]) for i in range(365)]))
        for stock in ("rom_pad", "yard"):
            size = None if (chain, stock) == ("c", "yard") else rng.uniform(50, 300)
            profile.append((f"{chain}_{stock}", False, *[None] * 9, size, rng.uniform(10, 400)))
        nodes += [(p[0], chain) for p in profile[-6:]]
    return (spark.createDataFrame(nodes, "node_id string, use_case_id string"), spark.createDataFrame(profile, PROFILE),
            spark.createDataFrame(stops, "node_id string, probabilities array<double>"), {p[0]: p for p in profile}, dict(stops))


def plain_year(chain, profile, stops):
    """(p1, p2, p3, close1, close2) of every day, one day after the other."""
    def capacity(stage, day):
        p = profile[f"{chain}_{stage}"]
        return min(max(p[3] + p[8][day] + p[6], 0.0), p[2]) * (1 - (stops[f"{chain}_{stage}"][day] or 0.0))

    r1, r2 = (min(max(profile[f"{chain}_{s}"][9], 0.0), 1.0) for s in ("pit", "plant"))
    lim1, lim2 = (profile[f"{chain}_{s}"][11] for s in ("rom_pad", "yard"))
    s1, s2 = (min(profile[f"{chain}_{s}"][11:]) for s in ("rom_pad", "yard"))
    for day in range(365):
        c1, c2, c3 = (capacity(s, day) for s in ("pit", "plant", "port"))
        p2 = min(c2, s1 + r1 * c1, (lim2 - s2 + c3) / r2 if r2 else math.inf)
        p1 = min(c1, (lim1 - s1 + p2) / r1 if r1 else math.inf)
        p3 = min(c3, s2 + r2 * p2)
        s1, s2 = s1 + r1 * p1 - p2, s2 + r2 * p2 - p3
        yield p1, p2, p3, s1, s2


def test_plan_equals_a_loop_over_the_days(chains):
    nodes, profile, stops, profiles, chances = chains
    rows = pl.constrained_projection(pl.planned_years(nodes, profile, stops)).collect()
    assert {(r.use_case_id, r.step) for r in rows} == {(c, s) for c in "ab" for s in range(1, 366)}
    expected = {c: list(plain_year(c, profiles, chances)) for c in "ab"}
    for r in rows:
        assert r[2:] == pytest.approx(expected[r.use_case_id][r.step - 1], abs=6e-4)
        assert min(r[2:]) >= 0 and r.close1 <= profiles[f"{r.use_case_id}_rom_pad"][11] + 1e-3


def test_scenarios_change_only_the_chains_they_name(chains, spark):
    nodes, profile, stops, profiles, chances = chains
    overrides = spark.createDataFrame([("fast", "a_pit", "smoothed_trend", False, 0.5, 1), ("fast", "a_pit", "hist_max_prod", True, 200.0, 2)],
                                      "scenario string, node_id string, parameter string, is_absolute boolean, v double, seq long")
    rows = pl.scenario_impact(nodes, profile, stops, apply_overrides(profile_long(profile), overrides, ["fast", "same"])).collect()
    assert len(rows) == 2 * 2 * 3
    faster = profiles | {"a_pit": (*profiles["a_pit"][:2], 200.0, 150.0, *profiles["a_pit"][4:])}
    for r in rows:
        at = ("pit", "plant", "port").index(r.node_id.split("_")[1])
        base, new = (sum(day[at] for day in plain_year(r.use_case_id, p, chances)) for p in (
            profiles, faster if (r.scenario, r.use_case_id) == ("fast", "a") else profiles))
        assert (r.base_tons, r.scenario_tons, r.change_tons) == pytest.approx((base, new, new - base), abs=0.051)
        assert r.change_share == (pytest.approx((new - base) / base, abs=1e-6) if base else None)


def test_possible_years_without_chance_are_the_plan(chains, spark):
    nodes, profile, _, profiles, chances = chains
    never = {n: [float((p or 0) == 1.0) for p in own] for n, own in chances.items()}
    stops = spark.createDataFrame(list(never.items()), "node_id string, probabilities array<double>")
    rows = pl.capacity_risk(nodes, profile, stops, runs=25, runs_per_task=10).collect()
    assert len(rows) == 6
    for r in rows:
        at = ("pit", "plant", "port").index(r.node_id.split("_")[1])
        total = sum(day[at] for day in plain_year(r.use_case_id, profiles, never))
        assert list(r[2:]) == pytest.approx([total] * 4, rel=1e-6)


def test_backtest_compares_days_that_have_both(spark):
    projection = spark.createDataFrame([("x", 1, 10.0), ("x", 2, 10.0), ("x", 3, 10.0), ("y", 1, 5.0)], "node_id string, step int, projected_tons double")
    stops = spark.createDataFrame([("x", 1, 0.5), ("x", 2, None)], "node_id string, step int, probability double")
    actual = spark.createDataFrame([("x", dt.datetime(2024, 7, 1), 4.0), ("x", dt.datetime(2024, 7, 2), 0.0), ("x", dt.datetime(2024, 6, 30), 9.0),
                                    ("y", dt.datetime(2024, 7, 1), 0.0)], "node_id string, timestamp timestamp, input_tons double")
    rows = {r.node_id: tuple(r[1:]) for r in pl.backtest(projection, stops, actual, "2024-07-01").collect()}
    assert rows == {"x": (2, 4.0, 15.0, 5.5, 2.75), "y": (1, 0.0, 5.0, 5.0, None)}
