"""Downtime model, node profile and projections against brute-force NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from millrace.plans import flow as fp


def _indicator_series(spark, root) -> dict[str, np.ndarray]:
    clean = fp.clean_throughput(spark, root).toPandas().sort_values(["node_id", "timestamp"])
    return {k: (g.input_tons.to_numpy() == 0).astype(float) for k, g in clean.groupby("node_id")}


def _full_regression(y: np.ndarray, period: int = 365):
    t = np.arange(2, len(y))
    x = np.zeros((len(t), 2 + period))
    x[:, 0], x[:, 1] = y[t - 1], y[t - 2]
    x[np.arange(len(t)), 2 + t % period] = 1.0
    beta, *_ = np.linalg.lstsq(x, y[t], rcond=None)
    return beta, np.linalg.matrix_rank(x) == x.shape[1] - (period - len(set(t % period)))


def test_fit_downtime_matches_full_regression(spark, sf01):
    model = {r.node_id: r for r in fp.fit_downtime(spark, sf01).collect()}
    series = _indicator_series(spark, sf01)
    assert set(model) == set(series)
    for node, y in series.items():
        m = model[node]
        assert m.n_rows == len(y)
        beta, full_rank = _full_regression(y)
        if full_rank:
            assert abs(m.phi1 - beta[0]) < 1e-8 and abs(m.phi2 - beta[1]) < 1e-8
            fitted = [c for c in m.slot_constants]
            assert np.allclose(np.array(fitted, dtype=float), beta[2:], atol=1e-8)
        else:
            assert m.phi1 == 0.0 and m.phi2 == 0.0


def test_forecast_follows_recursion(spark, sf01):
    model = {r.node_id: r for r in fp.fit_downtime(spark, sf01).collect()}
    fc = fp.forecast_downtime(spark, sf01, horizon=40).toPandas()
    series = _indicator_series(spark, sf01)
    for node, y in series.items():
        m = model[node]
        v = list(y)
        for k in range(1, 41):
            t = len(y) - 1 + k
            v.append(m.phi1 * v[t - 1] + m.phi2 * v[t - 2] + m.slot_constants[t % 365])
        want = np.clip(np.array(v[len(y):]), 0, 1)
        got = fc[fc.node_id == node].sort_values("step").probability.to_numpy()
        assert np.allclose(got, want, atol=1e-12)


def test_profile_and_projection(spark, sf01):
    prof = fp.node_profile(spark, sf01).toPandas().set_index("node_id")
    trend = fp.centered_trend(spark, sf01).toPandas()
    comp = fp.seasonal_components(spark, sf01).toPandas()
    nodes = spark.read.parquet(f"{sf01}/flow_nodes.parquet").toPandas()
    assert set(prof.index) == set(nodes.node_id)
    for node, g in trend.groupby("node_id"):
        g = g.sort_values("position")
        assert abs(prof.loc[node, "smoothed_trend"] - g.trend.tail(60).median()) < 1e-9
        c = comp[comp.node_id == node].sort_values("position")
        assert np.allclose(prof.loc[node, "seasonal_pattern"], c.seasonal.head(365), atol=1e-9)
        assert abs(prof.loc[node, "residual_std"] - c.residual.std(ddof=1)) < 1e-6
    stock = prof[~prof.is_stage]
    assert stock.smoothed_trend.isna().all() and stock.live_size.notna().any()
    proj = fp.baseline_projection(spark, sf01, horizon=400).toPandas()
    for node, g in proj.groupby("node_id"):
        p = prof.loc[node]
        k = g.sort_values("step").step.to_numpy()
        want = p.smoothed_trend + np.asarray(p.seasonal_pattern)[(k - 1) % 365] + p.residual_mean
        want = np.minimum(np.maximum(want, 0), p.hist_max_prod)
        assert np.allclose(g.sort_values("step").projected_tons.to_numpy(), want)


def test_profile_long_round_trip(spark, sf01):
    from millrace.operators import series as se
    prof = fp.node_profile(spark, sf01)
    long = se.profile_long(prof).toPandas()
    wide = prof.toPandas().set_index("node_id")
    assert len(long) == len(wide) * len(se.PROFILE_SCALARS)
    for r in long.itertuples():
        x = wide.loc[r.node_id, r.parameter]
        assert (pd.isna(x) and pd.isna(r.value)) or abs(x - r.value) < 1e-12


@pytest.mark.parametrize("job", [fp.seasonal_components, fp.fit_downtime])
def test_history_is_read_once_per_series(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
