"""Value-chain jobs against their reference SQL, and the laws they must satisfy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.plans import flow as fp
from millrace.plans import flow_sql as sql
from tests.compare import assert_same

CASES = [
    ("period_stats", sql.PERIOD_STATS_SQL),
    ("annual_bands", sql.ANNUAL_BANDS_SQL),
    ("seasonal_bands", sql.SEASONAL_BANDS_SQL),
    ("flow_histogram", sql.FLOW_HISTOGRAM_SQL),
    ("collapse_empty_bins", sql.COLLAPSE_EMPTY_BINS_SQL),
    ("constraint_impact", sql.CONSTRAINT_IMPACT_SQL),
    ("blocked_starved_days", sql.BLOCKED_STARVED_DAYS_SQL),
    ("inventory_cover", sql.INVENTORY_COVER_SQL),
    ("feasible_throughput", sql.FEASIBLE_THROUGHPUT_SQL),
    ("flow_history_wide", sql.FLOW_HISTORY_WIDE_SQL),
    ("clean_throughput", sql.CLEAN_THROUGHPUT_SQL),
    ("yield_stats", sql.YIELD_STATS_SQL),
    ("buffer_profile", sql.BUFFER_PROFILE_SQL),
    ("rolling_throughput", sql.ROLLING_THROUGHPUT_SQL),
    ("centered_trend", sql.CENTERED_TREND_SQL),
    ("seasonal_components", sql.SEASONAL_COMPONENTS_SQL),
    ("trend_ratios", sql.TREND_RATIOS_SQL),
    ("flow_report", sql.FLOW_REPORT_SQL),
    ("node_profile", sql.NODE_PROFILE_SQL),
    ("baseline_projection", sql.BASELINE_PROJECTION_SQL),
    ("fit_downtime", sql.FIT_DOWNTIME_SQL),
    ("forecast_downtime", sql.FORECAST_DOWNTIME_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, reference):
    n = assert_same(getattr(fp, name)(spark, sf01), sf01, reference)
    assert n > 0


def test_components_sum_to_series(spark, sf01):
    comp = fp.seasonal_components(spark, sf01)
    trend = fp.centered_trend(spark, sf01)
    j = comp.join(trend.select("node_id", "position", "input_tons"), ["node_id", "position"])
    worst = j.select(F.max(F.abs(F.col("trend") + F.col("seasonal") + F.col("residual")
                                 - F.col("input_tons")))).first()[0]
    assert worst < 1e-6


def test_quartiles_within_rank_error(spark, sf01):
    approx = fp.period_quartiles_approx(spark, sf01).toPandas()
    exact = fp.period_stats(spark, sf01).toPandas()
    m = approx.merge(exact, on=["node_id", "attr_name", "period"], suffixes=("", "_x"))
    assert len(m) == len(approx) == len(exact)
    from tests.compare import duck
    values = duck(sf01, "SELECT node_id, attr_name, attr_value, "
                        "CASE WHEN month(timestamp AT TIME ZONE 'UTC') IN (10,11,12,1,2,3,4) "
                        "THEN 'Wet season' ELSE 'Dry season' END AS season FROM daily_flow")
    for row in m.head(12).itertuples():
        g = values[(values.node_id == row.node_id) & (values.attr_name == row.attr_name)]
        if row.period != "Whole year":
            g = g[g.season == row.period]
        xs = sorted(g.attr_value)
        n = len(xs)
        for q, v in ((0.25, row.first_quartile), (0.5, row.median), (0.75, row.third_quartile)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (row, q)
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_flow_of_day_is_the_newest_day_in_one_row_per_node(spark, sf001):
    rows = fp.flow_of_day(spark, sf001).collect()
    daily = spark.read.parquet(f"{sf001}/daily_flow.parquet").toPandas()
    newest = daily[daily.timestamp == daily.timestamp.max()]
    assert {r.node_id for r in rows} == set(newest.node_id)
    for r in newest.itertuples():
        found = next(x for x in rows if x.node_id == r.node_id)
        assert abs(found[r.attr_name] - r.attr_value) <= 0.00500001
