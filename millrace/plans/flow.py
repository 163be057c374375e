"""Value-chain jobs over a folder of tables: flow reports and node profiles.

Each job takes ``(spark, root)`` where ``root`` holds ``daily_flow``,
``flow_history``, ``flow_nodes``, ``node_links``, ``capacity_runs`` and
``scenario_overrides`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import utc_date
from millrace.operators import flow as fl
from millrace.operators import planning as pl
from millrace.operators import reshape as rs
from millrace.operators import series as se
from millrace.sources.tables import read_table, table_path

FIRST_RUN_DAY = "2022-01-01"
"""Day of the first value in the arrays of a capacity run."""


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_flow")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_history")


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_nodes")


def period_stats(spark: SparkSession, root: str) -> DataFrame:
    return fl.period_stats(_daily(spark, root))


def period_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return fl.period_quartiles_approx(_daily(spark, root))


def annual_bands(spark: SparkSession, root: str) -> DataFrame:
    return fl.annual_bands(_daily(spark, root))


def seasonal_bands(spark: SparkSession, root: str) -> DataFrame:
    return fl.seasonal_bands(_daily(spark, root))


def flow_histogram(spark: SparkSession, root: str) -> DataFrame:
    return fl.flow_histogram(_daily(spark, root))


def collapse_empty_bins(spark: SparkSession, root: str) -> DataFrame:
    return fl.collapse_empty_bins(flow_histogram(spark, root))


def constraint_impact(spark: SparkSession, root: str) -> DataFrame:
    return fl.constraint_impact(period_stats(spark, root))


def blocked_starved_days(spark: SparkSession, root: str) -> DataFrame:
    return fl.blocked_starved_days(_daily(spark, root), read_table(spark, root, "node_links"),
                                   read_table(spark, root, "flow_nodes"))


def inventory_cover(spark: SparkSession, root: str) -> DataFrame:
    return fl.inventory_cover(_daily(spark, root), read_table(spark, root, "node_links"),
                              buffer_profile(spark, root))


def flow_report(spark: SparkSession, root: str) -> DataFrame:
    stats = period_stats(spark, root)
    return fl.flow_report(stats, fl.constraint_impact(stats), annual_bands(spark, root),
                          seasonal_bands(spark, root), blocked_starved_days(spark, root),
                          inventory_cover(spark, root))


def feasible_throughput(spark: SparkSession, root: str) -> DataFrame:
    return fl.feasible_throughput(_daily(spark, root), read_table(spark, root, "flow_nodes"))


def flow_of_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """What every node did on one day, the newest unless named: a column per attribute, rounded for display."""
    daily = _daily(spark, root)
    day = day or str(daily.agg(F.max(utc_date("timestamp"))).first()[0] or FIRST_RUN_DAY)
    wide = rs.pivot_metrics(rs.day_slice(daily, day), ["timestamp", "node_id"], "attr_name", "attr_value",
                            (fl.UNCONSTRAINED, fl.CONSTRAINED, fl.RATIO, fl.STOCK))
    return rs.round_float_columns(wide, 2)


def flow_arrays_to_long(spark: SparkSession, root: str, start_date: str = FIRST_RUN_DAY) -> DataFrame:
    """The daily arrays of the stored capacity run as dated long rows."""
    runs = spark.read.parquet(table_path(root, "capacity_runs"))
    return fl.flow_arrays_to_long(runs.withColumn("is_stage", F.col("ratio").isNotNull()), start_date)


def flow_history_wide(spark: SparkSession, root: str) -> DataFrame:
    return se.history_wide(_history(spark, root))


def clean_throughput(spark: SparkSession, root: str) -> DataFrame:
    return se.clean_throughput(_history(spark, root))


def yield_stats(spark: SparkSession, root: str) -> DataFrame:
    return se.yield_stats(clean_throughput(spark, root))


def buffer_profile(spark: SparkSession, root: str) -> DataFrame:
    return se.buffer_profile(_history(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    """Positive series with rolling statistics and trend, computed in one partitioning."""
    return se.with_trend(se.rolling_stats(se.positive_series(clean_throughput(spark, root))))


def centered_trend(spark: SparkSession, root: str) -> DataFrame:
    t = se.with_trend(se.positive_series(clean_throughput(spark, root)))
    return t.where("trend IS NOT NULL").select("node_id", "timestamp", "position", se.INPUT, "trend")


def seasonal_components(spark: SparkSession, root: str) -> DataFrame:
    t = se.with_trend(se.positive_series(clean_throughput(spark, root)))
    return se.with_seasonal(t).select("node_id", "timestamp", "position", "trend", "seasonal",
                                      "residual")


def rolling_throughput(spark: SparkSession, root: str) -> DataFrame:
    r = se.rolling_stats(se.positive_series(clean_throughput(spark, root)))
    return r.select("node_id", "timestamp", "position", se.INPUT, "rolling_mean", "rolling_max")


def trend_ratios(spark: SparkSession, root: str, as_of: str = se.DEFAULT_AS_OF) -> DataFrame:
    return se.trend_ratios(_features(spark, root), as_of)


def fit_downtime(spark: SparkSession, root: str) -> DataFrame:
    return se.fit_downtime(se.downtime_series(clean_throughput(spark, root)))


def forecast_downtime(spark: SparkSession, root: str, horizon: int = 365) -> DataFrame:
    series = se.downtime_series(clean_throughput(spark, root))
    return se.forecast_downtime(se.fit_downtime(series), series, horizon)


def _profile(nodes: DataFrame, history: DataFrame, as_of: str = se.DEFAULT_AS_OF) -> DataFrame:
    clean = se.clean_throughput(history)
    features = se.with_trend(se.rolling_stats(se.positive_series(clean)))
    return se.node_profile(nodes, se.yield_stats(clean), se.with_seasonal(features),
                           se.trend_ratios(features, as_of), se.buffer_profile(history))


def node_profile(spark: SparkSession, root: str, as_of: str = se.DEFAULT_AS_OF) -> DataFrame:
    return _profile(_nodes(spark, root), _history(spark, root), as_of)


def baseline_projection(spark: SparkSession, root: str, horizon: int = 365) -> DataFrame:
    return se.baseline_projection(node_profile(spark, root), horizon)


def _overridden(spark: SparkSession, root: str, profile: DataFrame) -> DataFrame:
    overrides = spark.read.parquet(table_path(root, "scenario_overrides"))
    scenarios = sorted(r[0] for r in overrides.select("scenario").where("scenario IS NOT NULL").distinct().collect())
    return se.apply_overrides(se.profile_long(profile), overrides, scenarios)


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    """The profile parameters of every node under each stored scenario."""
    return _overridden(spark, root, node_profile(spark, root))


def _stops(history: DataFrame) -> DataFrame:
    series = se.downtime_series(se.clean_throughput(history))
    return se.stop_probabilities(se.fit_downtime(series), series)


def constrained_projection(spark: SparkSession, root: str) -> DataFrame:
    """What every chain can process on each day of the coming year, and the stocks it ends with."""
    return pl.constrained_projection(pl.planned_years(_nodes(spark, root), node_profile(spark, root),
                                                      _stops(_history(spark, root))))


def scenario_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many tons more or less each stage would process in a year under every stored scenario.

    The plans with and without changes share profiles and stops. Both are checkpointed, so that no
    task holds the windows over the history several times and those of the plans besides.
    """
    profile, stops = node_profile(spark, root).checkpoint(), _stops(_history(spark, root)).checkpoint()
    return pl.scenario_impact(_nodes(spark, root), profile, stops, _overridden(spark, root, profile))


def capacity_risk(spark: SparkSession, root: str, runs: int = 1000, seed: int = 1) -> DataFrame:
    """The range of tons each stage will likely process in the coming year."""
    return pl.capacity_risk(_nodes(spark, root), node_profile(spark, root), _stops(_history(spark, root)), runs, seed)


def projection_backtest(spark: SparkSession, root: str, cutoff: str = "2024-07-01") -> DataFrame:
    """How well forecasts from the history before ``cutoff`` met what each stage took in from then on."""
    history = _history(spark, root)
    older = history.where(F.col("timestamp") < F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00")))
    series = se.downtime_series(se.clean_throughput(older))
    return pl.backtest(se.baseline_projection(_profile(_nodes(spark, root), older)),
                       se.forecast_downtime(se.fit_downtime(series), series), se.clean_throughput(history), cutoff)
