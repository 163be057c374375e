"""A year's plan for chains of three stages with a stockpile after each of the first two.

Stock is carried from day to day, so a chain's year is one ordered fold over its days. It runs
inside a Spark expression, on one row per chain: plans scale with the number of chains and
scenarios.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import utc_date
from millrace.operators.flow import feasible_flows
from millrace.operators.series import PERIOD, PROFILE_SCALARS, projected_tons

HORIZON = 365
STAGES = ("pit", "plant", "port")
STOCKS = ("rom_pad", "yard")
FLOWS = ("p1", "p2", "p3", "close1", "close2")


def _chains(nodes: DataFrame, profile: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per chain, with the profile of each of its five main nodes in a column named like it."""
    whole = F.concat("use_case_id", F.lit("_"), "part")
    parts = nodes.withColumn("part", F.explode(F.array(*map(F.lit, (*STAGES, *STOCKS))))).where(F.col("node_id") == whole)
    own = profile.join(parts.select("use_case_id", "node_id", "part"), "node_id")
    return own.groupBy("use_case_id", *keys).agg(*[
        F.first(F.when(F.col("part") == p, F.struct(*columns)), ignorenulls=True).alias(p) for p in (*STAGES, *STOCKS)])


def planned_years(nodes: DataFrame, profile: DataFrame, stops: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The coming year of every chain: ``use_case_id``, ``keys`` and ``days`` with FLOWS, unrounded.

    ``profile`` has one row per node, and per value of ``keys`` if these are given; ``stops`` holds
    each node's daily stop probabilities, of which a null counts as 0. A stage's capacity is its
    projection times the chance to run. Chains that lack a node or a needed value give no rows.
    """
    capacity = F.transform(F.sequence(F.lit(1), F.lit(HORIZON)), lambda k: projected_tons(k) * (
        F.lit(1.0) - F.coalesce(F.get("probabilities", k - 1), F.lit(0.0))))
    chains = _chains(nodes, profile.join(stops, "node_id", "left").withColumn("capacity", capacity),
                     ["capacity", "ratio_mean", "live_size", "sp_size"], keys)
    by_day = F.arrays_zip(*[F.col(f"{p}.capacity").alias(p) for p in STAGES])
    needed = [F.col(f"{p}.ratio_mean") for p in STAGES[:2]] + [F.col(f"{s}.{c}") for s in STOCKS for c in ("live_size", "sp_size")]
    complete = F.forall(by_day, lambda day: day["pit"].isNotNull() & day["plant"].isNotNull() & day["port"].isNotNull())
    for value in needed:
        complete = complete & value.isNotNull()

    constants = {f"r{i}": F.least(F.greatest(F.col(f"{p}.ratio_mean"), F.lit(0.0)), F.lit(1.0))
                 for i, p in enumerate(STAGES[:2], 1)}
    constants |= {f"lim{i}": F.col(f"{s}.live_size") for i, s in enumerate(STOCKS, 1)}

    def next_day(state: Column, capacities: Column) -> Column:
        flows = feasible_flows({"s1": state["s1"], "s2": state["s2"], **constants,
                                **{f"cap{i}": capacities[p] for i, p in enumerate(STAGES, 1)}})
        row = F.struct(*[f.alias(n) for n, f in zip(FLOWS, flows)])
        return F.struct(flows[3].alias("s1"), flows[4].alias("s2"), F.concat(state["days"], F.array(row)).alias("days"))

    nothing = F.array().cast(f"array<struct<{', '.join(f'{n}: double' for n in FLOWS)}>>")
    opening = F.struct(*[F.least(f"{s}.sp_size", f"{s}.live_size").alias(f"s{i}") for i, s in enumerate(STOCKS, 1)],
                       nothing.alias("days"))
    return chains.where(complete).select("use_case_id", *keys, F.aggregate(by_day, opening, next_day)["days"].alias("days"))


def constrained_projection(years: DataFrame) -> DataFrame:
    """Planned years as one row per chain and day, rounded to 3 decimals."""
    days = years.select("use_case_id", F.posexplode("days").alias("i", "day"))
    return days.select("use_case_id", (F.col("i") + 1).alias("step"),
                       *[(F.round(F.col(f"day.{n}"), 3) + F.lit(0.0)).alias(n) for n in FLOWS])


def _totals(years: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Tons that each main stage processes in its planned year."""
    sums = [F.struct(F.concat("use_case_id", F.lit(f"_{stage}")).alias("node_id"), F.aggregate(
        F.col(f"days.{p}"), F.lit(0.0), lambda total, tons: total + tons).alias(name)) for stage, p in zip(STAGES, FLOWS)]
    return years.select("use_case_id", *keys, F.inline(F.array(*sums)))


def scenario_impact(nodes: DataFrame, profile: DataFrame, stops: DataFrame, parameters: DataFrame) -> DataFrame:
    """What each scenario changes in the tons that every main stage processes in a year.

    ``parameters`` are the profile values under each scenario, as rows (see ``apply_overrides``).
    A scenario that takes away a needed value has null tons.
    """
    changed = parameters.groupBy("scenario", "node_id").agg(*[
        F.first(F.when(F.col("parameter") == c, F.col("value")), ignorenulls=True).alias(c) for c in PROFILE_SCALARS])
    profiles = changed.join(profile.select("node_id", "seasonal_pattern"), "node_id")
    base = _totals(planned_years(nodes, profile, stops), [], "base_tons")
    planned = _totals(planned_years(nodes, profiles, stops, ["scenario"]), ["scenario"], "scenario_tons")
    rows = (base.join(parameters.select("scenario").distinct().hint("broadcast"))
            .join(planned, ["scenario", "use_case_id", "node_id"], "left"))
    change = F.col("scenario_tons") - F.col("base_tons")
    return rows.select("scenario", "use_case_id", "node_id", F.round("base_tons", 1).alias("base_tons"),
                       F.round("scenario_tons", 1).alias("scenario_tons"), (F.round(change, 1) + 0.0).alias("change_tons"),
                       (F.round(F.try_divide(change, F.col("base_tons")), 6) + 0.0).alias("change_share"))


def backtest(projection: DataFrame, stops: DataFrame, actual: DataFrame, cutoff: str) -> DataFrame:
    """How far forecasts made at ``cutoff`` (UTC, the first day forecast) were from what ran afterwards.

    ``projection`` and ``stops`` are daily forecasts from older history alone, ``actual`` the
    stages' input by date. Only days that have both count; a null stop probability counts as 0.
    """
    step = (F.datediff(utc_date("timestamp"), F.lit(cutoff).cast("date")) + 1).alias("step")
    forecast = F.col("projected_tons") * (F.lit(1.0) - F.coalesce("probability", F.lit(0.0)))
    days = (projection.join(stops, ["node_id", "step"], "left").select("node_id", "step", forecast.alias("forecast"))
            .join(actual.select("node_id", step, F.col("input_tons").alias("actual")), ["node_id", "step"]))
    sums = days.groupBy("node_id").agg(
        F.count("*").alias("days"), F.sum("actual").alias("actual_tons"), F.sum("forecast").alias("forecast_tons"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_abs_error"))
    return sums.withColumn("bias_share", F.try_divide(F.col("forecast_tons") - F.col("actual_tons"), F.col("actual_tons")))


def _possible_years(chain: pd.Series, runs: np.ndarray, seed: int) -> np.ndarray:
    """Tons that each stage of a chain processes in as many possible years as there are ``runs``."""
    rng = np.random.default_rng([seed, zlib.crc32(chain.use_case_id.encode()), runs[0]])
    shape = (len(runs), HORIZON)
    caps, yields = [], []
    for stage in (chain.pit, chain.plant, chain.port):
        level = stage["smoothed_trend"] + np.asarray(stage["seasonal_pattern"])[np.arange(HORIZON) % PERIOD]
        tons = level + rng.normal(stage["residual_mean"], stage["residual_std"], shape)
        stopped = rng.random(shape) < np.asarray(stage["stops"])
        caps.append(np.where(stopped, 0.0, np.clip(tons, 0.0, stage["hist_max_prod"])))
    for stage in (chain.pit, chain.plant):
        yields.append(_truncated_normal(rng, stage["ratio_mean"], stage["ratio_std"], shape))
    limit1, limit2 = chain.rom_pad["live_size"], chain.yard["live_size"]
    stock1, stock2 = (np.full(len(runs), min(s["sp_size"], s["live_size"])) for s in (chain.rom_pad, chain.yard))
    total = np.zeros((3, len(runs)))
    for day in range(HORIZON):
        cap1, cap2, cap3 = (c[:, day] for c in caps)
        r1, r2 = (np.maximum(r[:, day], 1e-12) for r in yields)
        p2 = np.minimum(np.minimum(cap2, stock1 + r1 * cap1), (limit2 - stock2 + cap3) / r2)
        p1 = np.minimum(cap1, (limit1 - stock1 + p2) / r1)
        p3 = np.minimum(cap3, stock2 + r2 * p2)
        stock1, stock2 = stock1 + r1 * p1 - p2, stock2 + r2 * p2 - p3
        total += (p1, p2, p3)
    return total


def _truncated_normal(rng: np.random.Generator, mean: float, std: float, shape: tuple[int, int]) -> np.ndarray:
    """Normal draws within 0 and 1, by the inverse of the distribution's table between them."""
    if std <= 0 or np.isnan(std):
        return np.full(shape, min(max(mean, 0.0), 1.0))
    grid = np.linspace(0.0, 1.0, 4097)
    density = np.exp(-0.5 * (((grid - mean) / std) ** 2 - ((min(max(mean, 0.0), 1.0) - mean) / std) ** 2))
    share = np.concatenate([[0.0], np.cumsum((density[1:] + density[:-1]) / 2)])
    return np.interp(rng.random(shape), share / share[-1], grid)


def capacity_risk(nodes: DataFrame, profile: DataFrame, stops: DataFrame, runs: int = 1000, seed: int = 1,
                  runs_per_task: int = 100) -> DataFrame:
    """Mean and percentiles of the tons each main stage processes in ``runs`` possible years.

    Every run, day and stage draws its own capacity (normal around the projection, 0 on stopped
    days) and yield (normal, truncated to 0 and 1), and each run carries its own stocks. The runs
    of a chain are spread over tasks. The same seed gives the same rows.
    """
    columns = ["smoothed_trend", "seasonal_pattern", "residual_mean", "residual_std", "hist_max_prod", "ratio_mean",
               "ratio_std", "live_size", "sp_size", "stops"]
    chance = F.transform(F.sequence(F.lit(0), F.lit(HORIZON - 1)), lambda k: F.coalesce(F.get("probabilities", k), F.lit(0.0)))
    chains = _chains(nodes, profile.join(stops, "node_id", "left").withColumn("stops", chance), columns)
    needed = [f"{p}.{c} IS NOT NULL" for p in STAGES for c in columns[:5]]
    needed += [f"{p}.{c} IS NOT NULL" for p in STAGES[:2] for c in ("ratio_mean", "ratio_std")]
    needed += [f"{s}.{c} IS NOT NULL" for s in STOCKS for c in ("live_size", "sp_size")]
    blocks = (chains.where(" AND ".join(needed))
              .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(runs - 1), F.lit(runs_per_task)))).repartition("use_case_id", "first"))

    def simulate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chain in frame.itertuples():
                block = np.arange(chain.first, min(chain.first + runs_per_task, runs))
                for stage, tons in zip(STAGES, _possible_years(chain, block, seed)):
                    yield pd.DataFrame({"node_id": f"{chain.use_case_id}_{stage}", "use_case_id": chain.use_case_id, "tons": tons})

    years = blocks.mapInPandas(simulate, "node_id string, use_case_id string, tons double")
    return years.groupBy("use_case_id", "node_id").agg(
        F.avg("tons").alias("mean_tons"), *[F.percentile("tons", q / 100).alias(f"p{q}_tons") for q in (10, 50, 90)])
