"""Flow analytics over the daily flow table of value chains.

Input rows are long: ``(index, node_id, attr_name, timestamp, attr_value)``
with attributes ``unconstrained`` (capacity), ``constrained`` (what ran) and
``ratio`` (yield) for stages, ``stp_size`` (closing stock) for stockpiles.
Each day belongs to its season and to the whole year; statistics per period
come from one exploded aggregation rather than one pass per period.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import WHOLE_YEAR, is_stage, periods, season_label, use_case_of

UNCONSTRAINED = "unconstrained"
CONSTRAINED = "constrained"
RATIO = "ratio"
STOCK = "stp_size"
STAGE_FLOWS = (CONSTRAINED, UNCONSTRAINED)
YEAR_DAYS = 365

STAT_COLUMNS = ("mean", "std", "first_quartile", "median", "third_quartile", "max", "sem")
BAND_COLUMNS = ("annual_mean_constrained", "annual_mean_unconstrained",
                "annual_mean_upper_constrained", "annual_mean_upper_unconstrained",
                "annual_mean_lower_constrained", "annual_mean_lower_unconstrained")
DAY_COLUMNS = ("days_fully_blocked", "days_partially_blocked", "days_fully_starved",
               "days_partially_starved", "total_num_days")


def with_period(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """One row per (row, period): the row's season and 'Whole year'."""
    return df.withColumn("period", F.explode(periods(ts)))


def period_stats(daily: DataFrame) -> DataFrame:
    """Mean, sample deviation, exact quartiles, max and standard error per node, attribute, period."""
    v = F.col("attr_value")
    rows = with_period(daily.select("node_id", "attr_name", "timestamp", "attr_value"))
    agg = rows.groupBy("node_id", "attr_name", "period").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"), F.max(v).alias("max"),
        F.count(v).alias("n"))
    return agg.select(
        "node_id", "attr_name", "period", "mean", "std",
        F.col("q")[0].alias("first_quartile"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("third_quartile"), "max",
        (F.col("std") / F.sqrt(F.col("n"))).alias("sem"))


def period_quartiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch: rank error at most n / ``accuracy``.

    Unlike exact percentiles this never buffers a group's values, so it stays
    cheap for arbitrarily long histories.
    """
    rows = with_period(daily.select("node_id", "attr_name", "timestamp", "attr_value"))
    agg = rows.groupBy("node_id", "attr_name", "period").agg(
        F.percentile_approx("attr_value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("node_id", "attr_name", "period",
                      F.col("q")[0].alias("first_quartile"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("third_quartile"))


def _bands(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and +-2 population deviations of block totals, one column per stage flow."""
    stats = totals.groupBy(*keys, "attr_name").agg(
        F.avg("total").alias("m"), F.stddev_pop("total").alias("s"))
    aggs = []
    for prefix, expr in (("annual_mean", F.col("m")),
                         ("annual_mean_upper", F.col("m") + 2 * F.col("s")),
                         ("annual_mean_lower", F.col("m") - 2 * F.col("s"))):
        for attr in STAGE_FLOWS:
            aggs.append(F.max(F.when(F.col("attr_name") == attr, expr)).alias(f"{prefix}_{attr}"))
    return stats.groupBy(*keys).agg(*aggs)


def _block_totals(daily: DataFrame, extra: list[Column]) -> DataFrame:
    block = F.ceil((F.col("index") + 1) / F.lit(YEAR_DAYS))
    flows = daily.where(F.col("attr_name").isin(*STAGE_FLOWS))
    return flows.groupBy("node_id", "attr_name", *extra, block.alias("block")).agg(
        F.sum("attr_value").alias("total"), F.count(F.lit(1)).alias("days"))


def annual_bands(daily: DataFrame) -> DataFrame:
    """Mean of complete 365-day block totals per stage flow with a 2-sigma population band."""
    totals = _block_totals(daily, []).where(F.col("days") == YEAR_DAYS)
    bands = _bands(totals, ["node_id"])
    return bands.select("node_id", F.lit(WHOLE_YEAR).alias("period"), *BAND_COLUMNS)


def seasonal_bands(daily: DataFrame, share: float = 0.95) -> DataFrame:
    """Annual bands per season, keeping blocks whose season has at least ``share`` of the
    median day count of that season's blocks in the same use case."""
    totals = _block_totals(daily, [season_label("timestamp").alias("period")])
    totals = totals.withColumn("use_case_id", use_case_of("node_id"))
    medians = totals.groupBy("use_case_id", "period").agg(
        F.percentile("days", 0.5).alias("median_days"))
    kept = (totals.join(medians, ["use_case_id", "period"])
            .where(F.col("days") >= F.lit(share) * F.col("median_days")))
    return _bands(kept, ["node_id", "period"]).select("node_id", "period", *BAND_COLUMNS)


def flow_histogram(daily: DataFrame, flow_width: float = 10000.0,
                   stock_width: float = 20000.0) -> DataFrame:
    """Counts per node, period, attribute and bin on edges shared across a use case.

    Edges are 0, w, 2w, ... strictly below the use case's largest value of the
    limit attribute (``unconstrained`` for flows, ``stp_size`` for stock).
    Bins are half-open except the last, which also holds its end.  Empty bins
    appear with count 0; fewer than two edges give no rows.
    """
    d = (daily.where(F.col("attr_name").isin(CONSTRAINED, UNCONSTRAINED, STOCK))
         .select("node_id", "attr_name", "timestamp", "attr_value",
                 use_case_of("node_id").alias("use_case_id")))
    limits = d.groupBy("use_case_id").agg(
        F.max(F.when(F.col("attr_name") == UNCONSTRAINED, F.col("attr_value"))).alias("flow_max"),
        F.max(F.when(F.col("attr_name") == STOCK, F.col("attr_value"))).alias("stock_max"))
    is_stock = F.col("attr_name") == STOCK
    width = F.when(is_stock, F.lit(stock_width)).otherwise(F.lit(flow_width))
    limit = F.when(is_stock, F.col("stock_max")).otherwise(F.col("flow_max"))
    n_edges = F.when(limit > 0, F.ceil(limit / width)).otherwise(F.lit(0))
    rows = (with_period(d.join(limits, "use_case_id"))
            .withColumn("w", width).withColumn("nbins", n_edges - 1)
            .where(F.col("nbins") >= 1))
    last_edge = F.col("nbins") * F.col("w")
    v = F.col("attr_value")
    bin_of = (F.when((v >= 0) & (v < last_edge), F.floor(v / F.col("w")))
              .when(v == last_edge, F.col("nbins") - 1))
    counts = (rows.withColumn("bin", bin_of).where(F.col("bin").isNotNull())
              .groupBy("node_id", "period", "attr_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (rows.groupBy("node_id", "period", "attr_name")
            .agg(F.first("nbins").alias("nbins"), F.first("w").alias("w"))
            .withColumn("bin", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nbins") - 1))))
    full = grid.join(counts, ["node_id", "period", "attr_name", "bin"], "left")
    return full.select(
        "node_id", "period", F.col("attr_name").alias("type"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.col("bin") * F.col("w")).cast("double").alias("bins_start"),
        ((F.col("bin") + 1) * F.col("w")).cast("double").alias("bins_end"))


def collapse_empty_bins(hist: DataFrame) -> DataFrame:
    """Drop each empty bin that directly follows another empty bin."""
    w = Window.partitionBy("node_id", "period", "type").orderBy("bins_start")
    prev = F.lag("count").over(w)
    keep = ~((F.col("count") == 0) & F.coalesce(prev == 0, F.lit(False)))
    return hist.withColumn("__keep", keep).where("__keep").drop("__keep")


def constraint_impact(stats: DataFrame) -> DataFrame:
    """Tons lost to constraints per stage and period, with a two-standard-error band."""
    def pick(attr: str, c: str) -> Column:
        return F.max(F.when(F.col("attr_name") == attr, F.col(c)))

    both = stats.where(F.col("attr_name").isin(*STAGE_FLOWS)).groupBy("node_id", "period").agg(
        pick(CONSTRAINED, "mean").alias("mc"), pick(CONSTRAINED, "sem").alias("sc"),
        pick(UNCONSTRAINED, "mean").alias("mu"), pick(UNCONSTRAINED, "sem").alias("su"),
        F.count_if(F.col("attr_name") == CONSTRAINED).alias("nc"),
        F.count_if(F.col("attr_name") == UNCONSTRAINED).alias("nu"))
    both = both.where((F.col("nc") > 0) & (F.col("nu") > 0))
    tons = F.col("mc") - F.col("mu")
    band = 2 * F.sqrt(F.col("sc") * F.col("sc") + F.col("su") * F.col("su"))
    out = both.select("node_id", "period", tons.alias("impact_tons"),
                      (tons + band).alias("impact_tons_upper"), (tons - band).alias("impact_tons_lower"),
                      "mu")

    def rel(c: str) -> Column:
        return F.try_divide(F.col(c), F.col("mu"))

    return out.select("node_id", "period", "impact_tons", "impact_tons_upper", "impact_tons_lower",
                      rel("impact_tons").alias("impact"), rel("impact_tons_upper").alias("impact_upper"),
                      rel("impact_tons_lower").alias("impact_lower"))


def stock_openings(daily: DataFrame) -> DataFrame:
    """Opening stock per stockpile and day: the previous day's closing stock, 0 on the first day."""
    w = Window.partitionBy("node_id").orderBy("index")
    stock = daily.where(F.col("attr_name") == STOCK).select("node_id", "index", "timestamp",
                                                            "attr_value")
    return stock.withColumn("opening", F.coalesce(F.lag("attr_value").over(w), F.lit(0.0)))


def _distinct_edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("parent_node_id").alias("parent"),
                        F.col("child_node_id").alias("child")).distinct()


def _stage_days(daily: DataFrame, nodes: DataFrame) -> DataFrame:
    stages = nodes.where(is_stage("node_type")).select("node_id")
    flows = daily.where(F.col("attr_name").isin(*STAGE_FLOWS)).join(stages, "node_id", "left_semi")
    return flows.groupBy("node_id", "index", "timestamp").agg(
        F.max(F.when(F.col("attr_name") == CONSTRAINED, F.col("attr_value"))).alias("c"),
        F.max(F.when(F.col("attr_name") == UNCONSTRAINED, F.col("attr_value"))).alias("u"))


def blocked_starved_days(daily: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Days each stage was fully or partially blocked or starved, per period.

    Blocked: a downstream stockpile opened at its largest opening of the period.
    Starved: an upstream stockpile opened empty.  Fully: constrained <= 1;
    partially: constrained > 1 and different from unconstrained.
    """
    edges = _distinct_edges(links)
    openings = stock_openings(daily)
    open_p = with_period(openings)
    peak = open_p.groupBy("node_id", "period").agg(F.max("opening").alias("peak"))
    full = open_p.join(peak, ["node_id", "period"]).select(
        F.col("node_id").alias("child"), "index", "period",
        (F.col("opening") == F.col("peak")).alias("full"))
    blocked = edges.join(full, "child").groupBy(F.col("parent").alias("node_id"), "index", "period") \
        .agg(F.max("full").alias("blocked"))
    empty = openings.select(F.col("node_id").alias("parent"), "index",
                            (F.col("opening") == 0).alias("empty"))
    starved = edges.join(empty, "parent").groupBy(F.col("child").alias("node_id"), "index") \
        .agg(F.max("empty").alias("starved"))
    days = with_period(_stage_days(daily, nodes))
    flagged = (days.join(blocked, ["node_id", "index", "period"], "left")
               .join(starved, ["node_id", "index"], "left"))
    c, u = F.col("c"), F.col("u")
    fully = c <= 1
    partly = (c > 1) & (c != u)
    b = F.coalesce(F.col("blocked"), F.lit(False))
    s = F.coalesce(F.col("starved"), F.lit(False))
    return flagged.groupBy("node_id", "period").agg(
        F.count_if(b & fully).alias("days_fully_blocked"),
        F.count_if(b & partly).alias("days_partially_blocked"),
        F.count_if(s & fully).alias("days_fully_starved"),
        F.count_if(s & partly).alias("days_partially_starved"),
        F.count(F.lit(1)).alias("total_num_days"))


def inventory_cover(daily: DataFrame, links: DataFrame, live_sizes: DataFrame) -> DataFrame:
    """Mean days until a stockpile empties at its draw rate, and until it fills at its feed rate."""
    edges = _distinct_edges(links)
    rows = with_period(daily.where(F.col("attr_name").isin(STOCK, CONSTRAINED))
                       .select("node_id", "attr_name", "timestamp", "attr_value"))
    means = rows.groupBy("node_id", "period").agg(
        F.avg(F.when(F.col("attr_name") == STOCK, F.col("attr_value"))).alias("m"),
        F.avg(F.when(F.col("attr_name") == CONSTRAINED, F.col("attr_value"))).alias("flow"),
        F.count_if(F.col("attr_name") == STOCK).alias("n_stock"))
    stock = means.where(F.col("n_stock") > 0).select("node_id", "period", "m")
    stage_flow = means.where(F.col("flow").isNotNull()).select("node_id", "period", "flow")
    down = (edges.join(stage_flow.withColumnRenamed("node_id", "child"), "child")
            .groupBy(F.col("parent").alias("node_id"), "period").agg(F.sum("flow").alias("down")))
    up = (edges.join(stage_flow.withColumnRenamed("node_id", "parent"), "parent")
          .groupBy(F.col("child").alias("node_id"), "period").agg(F.sum("flow").alias("up")))
    out = (stock.join(down, ["node_id", "period"], "left").join(up, ["node_id", "period"], "left")
           .join(live_sizes.select("node_id", "live_size"), "node_id", "left"))
    return out.select("node_id", "period",
                      F.try_divide(F.col("m"), F.col("down")).alias("mean_days_to_empty"),
                      F.try_divide(F.col("live_size") - F.col("m"), F.col("up"))
                      .alias("mean_days_to_full"))


REPORT_STAT_ATTRS = (CONSTRAINED, RATIO, UNCONSTRAINED)


def flow_report(stats: DataFrame, impact: DataFrame, annual: DataFrame, seasonal: DataFrame,
                days: DataFrame, cover: DataFrame) -> DataFrame:
    """Stage rows (statistics, impact, bands, blocked/starved days) followed by cover rows."""
    wide_aggs = []
    for stat in ("mean", "first_quartile", "median", "third_quartile", "max", "std", "sem"):
        for attr in REPORT_STAT_ATTRS:
            wide_aggs.append(F.max(F.when(F.col("attr_name") == attr, F.col(stat)))
                             .alias(f"{stat}_{attr}"))
    wide = stats.where(F.col("attr_name").isin(*REPORT_STAT_ATTRS)) \
        .groupBy("node_id", "period").agg(*wide_aggs)
    bands = annual.unionByName(seasonal)
    stage_rows = (impact.join(wide, ["node_id", "period"], "left")
                  .join(bands, ["node_id", "period"], "left")
                  .join(days, ["node_id", "period"], "left"))
    columns = (["node_id", "period"]
               + [f"{s}_{a}" for s in ("mean", "first_quartile", "median", "third_quartile",
                                       "max", "std", "sem") for a in REPORT_STAT_ATTRS]
               + ["impact_tons", "impact_tons_upper", "impact_tons_lower", "impact",
                  "impact_upper", "impact_lower"] + list(BAND_COLUMNS) + list(DAY_COLUMNS))
    stage_rows = stage_rows.select(*columns)
    return stage_rows.unionByName(cover, allowMissingColumns=True)


ROLES = ("pit", "plant", "port", "rom_pad", "yard")


def feasible_flows(day: Column | Mapping[str, Column]) -> list[Column]:
    """The most that three stages in a row can process in a day, and what their stockpiles end with.

    ``day`` has the capacities ``cap1`` to ``cap3``, the yields ``r1`` and ``r2``, and opening
    stocks ``s1`` and ``s2`` with limits ``lim1`` and ``lim2``. Returns p1, p2, p3, close1 and
    close2. A division by a zero yield drops that bound.
    """
    p2 = F.least(day["cap2"], day["s1"] + day["r1"] * day["cap1"],
                 F.try_divide(day["lim2"] - day["s2"] + day["cap3"], day["r2"]))
    p1 = F.least(day["cap1"], F.try_divide(day["lim1"] - day["s1"] + p2, day["r1"]))
    p3 = F.least(day["cap3"], day["s2"] + day["r2"] * p2)
    return [p1, p2, p3, day["s1"] + day["r1"] * p1 - p2, day["s2"] + day["r2"] * p2 - p3]


def feasible_throughput(daily: DataFrame, nodes: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Most each of the three main stages could process per use case and day.

    Capacities, yields and opening stocks come from the day's records; the
    closed form maximises total throughput under stock limits.  A division by a
    zero yield drops that bound.  Rows outside the domain (stock outside
    [0, limit] or yield outside (0, 1]) get null results.
    """
    role = F.expr("substr(node_id, instr(node_id, '_') + 1)")
    d = daily.where(F.col("attr_name").isin(UNCONSTRAINED, RATIO, STOCK)).select(
        use_case_of("node_id").alias("use_case_id"), "index", role.alias("role"),
        "attr_name", "attr_value")

    def pick(r: str, attr: str) -> Column:
        return F.max(F.when((F.col("role") == r) & (F.col("attr_name") == attr),
                            F.col("attr_value")))

    days = d.groupBy("use_case_id", "index").agg(
        pick("pit", UNCONSTRAINED).alias("cap1"), pick("plant", UNCONSTRAINED).alias("cap2"),
        pick("port", UNCONSTRAINED).alias("cap3"), pick("pit", RATIO).alias("r1"),
        pick("plant", RATIO).alias("r2"), pick("rom_pad", STOCK).alias("c1"),
        pick("yard", STOCK).alias("c2"))
    w = Window.partitionBy("use_case_id").orderBy("index")

    def opening(c: str) -> Column:
        return F.when(F.col("index") == 0, F.lit(0.0)).otherwise(F.lag(c).over(w))

    days = days.withColumn("s1", opening("c1")).withColumn("s2", opening("c2"))
    limits = nodes.select("use_case_id", F.expr("substr(node_id, instr(node_id, '_') + 1)")
                          .alias("role"), "capacity_tons").groupBy("use_case_id").agg(
        F.max(F.when(F.col("role") == "rom_pad", F.col("capacity_tons"))).alias("lim1"),
        F.max(F.when(F.col("role") == "yard", F.col("capacity_tons"))).alias("lim2"))
    x = days.join(limits, "use_case_id", "left")
    c = F.col
    in_domain = F.coalesce(
        (c("s1") >= 0) & (c("s1") <= c("lim1")) & (c("s2") >= 0) & (c("s2") <= c("lim2"))
        & (c("r1") > 0) & (c("r1") <= 1) & (c("r2") > 0) & (c("r2") <= 1)
        & c("cap1").isNotNull() & c("cap2").isNotNull() & c("cap3").isNotNull(), F.lit(False))
    names = ("cap1", "cap2", "cap3", "r1", "r2", "s1", "s2", "lim1", "lim2")
    flows = zip(("p1", "p2", "p3", "close1", "close2"), feasible_flows({n: c(n) for n in names}))
    x = x.withColumn("in_domain", in_domain).select("*", *[F.when(c("in_domain"), f).alias(n) for n, f in flows])

    def short(p: str, cap: str) -> Column:
        return ~(F.abs(c(p) - c(cap)) <= F.lit(tolerance) * F.abs(c(cap)))

    return x.select(
        "use_case_id", "index", "p1", "p2", "p3", "close1", "close2",
        short("p1", "cap1").alias("p1_short"), short("p2", "cap2").alias("p2_short"),
        short("p3", "cap3").alias("p3_short"), "in_domain")


def flow_arrays_to_long(runs: DataFrame, start_date: str) -> DataFrame:
    """Per-node daily result arrays to dated long rows.

    ``runs`` has ``node_id``, ``is_stage`` and arrays ``unconstrained``,
    ``constrained``, ``ratio`` (stages) or ``stp_size`` (stockpiles).  Stage
    flows are scaled by the day's yield; day ``i`` is ``start_date + i``.
    """
    def arr(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast("array<double>")).alias(name)

    zipped = runs.select("node_id", "is_stage", F.posexplode(F.arrays_zip(
        arr(UNCONSTRAINED), arr(CONSTRAINED), arr(RATIO), arr(STOCK))).alias("index", "z"))
    r = F.col(f"z.{RATIO}")
    values = F.when(F.col("is_stage"), F.array(
        F.struct(F.lit(RATIO).alias("attr_name"), r.alias("attr_value")),
        F.struct(F.lit(UNCONSTRAINED).alias("attr_name"), (F.col(f"z.{UNCONSTRAINED}") * r).alias("attr_value")),
        F.struct(F.lit(CONSTRAINED).alias("attr_name"), (F.col(f"z.{CONSTRAINED}") * r).alias("attr_value")),
    )).otherwise(F.array(F.struct(F.lit(STOCK).alias("attr_name"), F.col(f"z.{STOCK}").alias("attr_value"))))
    rows = zipped.select("index", "node_id", F.explode(values).alias("a"))
    day = F.unix_date(F.to_date(F.lit(start_date))) + F.col("index")
    return rows.select(F.col("index").cast("long").alias("index"), "node_id", "a.attr_name",
                       F.timestamp_seconds(day * 86400).alias("timestamp"), "a.attr_value") \
        .where(F.col("attr_value").isNotNull())
