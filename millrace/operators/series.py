"""Per-node time-series profiling of recorded daily history.

History rows are long: ``(node_id, timestamp, metric, value)``.  All series
work runs as window functions partitioned by node, so one shuffle places each
series in one task and the windows that follow reuse that partitioning. Windows
along a series order it by timestamp, as its positions do, so that it is sorted once.
Scale comes from the number of series; a series itself is at most a few tens
of thousands of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import is_stage, utc_date

INPUT = "input_tons"
OUTPUT = "output_tons"
WIDE_METRICS = ("input_tons", "output_tons", "max_capacity", "min_capacity", "inventory")
PERIOD = 365
ROLLING_ROWS = 360
TAIL_POSITIONS = 60
FIT_POINTS = 91
DEFAULT_AS_OF = "2025-01-01"

PROFILE_SCALARS = ("hist_max_prod", "smoothed_trend", "mean_trend_mean_ratio",
                   "mean_max_trend_ratio", "residual_mean", "residual_std", "ratio_mean",
                   "ratio_std", "live_size", "sp_size")


def _pivot_metrics(history: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per node and timestamp, one column per metric (exact repeats collapse)."""
    rows = history.where(F.col("metric").isin(*metrics))
    return rows.groupBy("node_id", "timestamp").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])


def history_wide(history: DataFrame) -> DataFrame:
    """The long history as one row per node and day with a column per known metric."""
    return _pivot_metrics(history, WIDE_METRICS)


def clean_throughput(history: DataFrame) -> DataFrame:
    """Paired input and output per stage-day; impossible days dropped, zero output repaired."""
    pairs = _pivot_metrics(history, (INPUT, OUTPUT))
    ok = pairs.where(F.col(INPUT).isNotNull() & F.col(OUTPUT).isNotNull()
                     & (F.col(OUTPUT) <= F.col(INPUT)))
    repaired = F.when((F.col(OUTPUT) == 0) & (F.col(INPUT) > 0), F.col(INPUT)).otherwise(F.col(OUTPUT))
    return ok.select("node_id", "timestamp", INPUT, repaired.alias(OUTPUT))


def yield_stats(clean: DataFrame) -> DataFrame:
    """Mean and sample deviation of output / input, and the largest input, on running days."""
    running = clean.where(F.col(INPUT) > 0)
    ratio = F.col(OUTPUT) / F.col(INPUT)
    return running.groupBy("node_id").agg(
        F.avg(ratio).alias("ratio_mean"), F.stddev_samp(ratio).alias("ratio_std"),
        F.max(INPUT).alias("hist_max_prod"))


def buffer_profile(history: DataFrame) -> DataFrame:
    """Median live size (max - min capacity) and median stock level per stockpile."""
    days = _pivot_metrics(history, ("max_capacity", "min_capacity", "inventory"))
    live = F.col("max_capacity") - F.col("min_capacity")
    return days.groupBy("node_id").agg(
        F.median(live).alias("live_size"), F.median("inventory").alias("sp_size"))


def positive_series(clean: DataFrame) -> DataFrame:
    """Running days (input > 0) of each node numbered from position 0, with the series length."""
    running = clean.where(F.col(INPUT) > 0).select("node_id", "timestamp", INPUT)
    w = Window.partitionBy("node_id").orderBy("timestamp")
    return (running.withColumn("position", (F.row_number().over(w) - 1).cast("long"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("node_id"))))


def rolling_stats(series: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Trailing mean and max of input over ``rows`` positions (fewer at the start)."""
    w = Window.partitionBy("node_id").orderBy("timestamp").rowsBetween(-(rows - 1), 0)
    return (series.withColumn("rolling_mean", F.avg(INPUT).over(w))
            .withColumn("rolling_max", F.max(INPUT).over(w)))


def with_trend(series: DataFrame, period: int = PERIOD, fit_points: int = FIT_POINTS) -> DataFrame:
    """Centred moving-average trend, extended by least-squares lines at both ends.

    Series shorter than two periods get a null trend.  With f = period // 2 and
    b = n - f - 1, positions in [f, b] hold the centred mean; the head line is
    fitted on [f, f + fit_points) and the tail line on [b - fit_points, b).
    """
    half = period // 2
    ordered = Window.partitionBy("node_id").orderBy("timestamp")
    whole = Window.partitionBy("node_id")
    p, n = F.col("position"), F.col("n")
    f, b = F.lit(half), n - half - 1
    centred = (p >= f) & (p <= b)
    s = series.withColumn(
        "__ma", F.when(centred & (n >= 2 * period),
                       F.avg(INPUT).over(ordered.rowsBetween(-half, half))))
    head = (p >= f) & (p < f + fit_points)
    tail = (p >= b - fit_points) & (p < b)
    pf = p.cast("double")

    def fit(mask: Column, fn) -> Column:
        return fn(F.when(mask, F.col("__ma")), F.when(mask, pf)).over(whole)

    s = s.select("*", fit(head, F.regr_slope).alias("__hs"), fit(head, F.regr_intercept).alias("__hi"),
                 fit(tail, F.regr_slope).alias("__ts"), fit(tail, F.regr_intercept).alias("__ti"))
    trend = (F.when(n < 2 * period, F.lit(None).cast("double"))
             .when(centred, F.col("__ma"))
             .when(p < f, F.col("__hi") + F.col("__hs") * pf)
             .otherwise(F.col("__ti") + F.col("__ts") * pf))
    return s.withColumn("trend", trend).drop("__ma", "__hs", "__hi", "__ts", "__ti")


def with_seasonal(trended: DataFrame, period: int = PERIOD) -> DataFrame:
    """Seasonal = mean detrended value of the position's slot, centred on the mean of slot means.

    Both means are taken over windows, so that the trend of a series is worked out only once.
    """
    rows = trended.where("trend IS NOT NULL AND node_id IS NOT NULL").withColumn("slot", F.col("position") % period)
    in_slot = Window.partitionBy("node_id", "slot").orderBy("position")
    whole_slot = in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    means = rows.select("*", F.avg(F.col(INPUT) - F.col("trend")).over(whole_slot).alias("slot_mean"),
                        (F.row_number().over(in_slot) == 1).alias("is_first"))
    centre = F.avg(F.when(F.col("is_first"), F.col("slot_mean"))).over(Window.partitionBy("node_id"))
    out = means.withColumn("seasonal", F.col("slot_mean") - centre).drop("slot", "slot_mean", "is_first")
    return out.withColumn("residual", F.col(INPUT) - F.col("trend") - F.col("seasonal"))


def trend_ratios(features: DataFrame, as_of: str = DEFAULT_AS_OF,
                 rows: int = ROLLING_ROWS) -> DataFrame:
    """Recent trend over trailing mean, and trailing peak over trailing trend, per node.

    ``features`` carries trend, rolling_mean and rolling_max per position.  The
    trailing trend is taken over all positions before the date filter.
    """
    trended = features.where(F.col("trend").isNotNull())
    w = Window.partitionBy("node_id").orderBy("timestamp").rowsBetween(-(rows - 1), 0)
    t = trended.withColumn("rolling_trend", F.avg("trend").over(w))
    recent = F.year(utc_date("timestamp")) >= F.year(F.to_date(F.lit(as_of))) - 1
    return t.groupBy("node_id").agg(
        F.avg(F.when(recent, F.try_divide(F.col("trend"), F.col("rolling_mean"))))
        .alias("mean_trend_mean_ratio"),
        F.avg(F.when(recent, F.try_divide(F.col("rolling_max"), F.col("rolling_trend"))))
        .alias("mean_max_trend_ratio"))


def downtime_series(clean: DataFrame) -> DataFrame:
    """All clean days per node at positions t = 0.. with y = 1 on a stopped day and two lags."""
    w = Window.partitionBy("node_id").orderBy("timestamp")
    y = F.when(F.col(INPUT) == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return (clean.select("node_id", "timestamp", y.alias("y"))
            .withColumn("t", (F.row_number().over(w) - 1).cast("long"))
            .withColumn("y1", F.lag("y", 1).over(w))
            .withColumn("y2", F.lag("y", 2).over(w))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("node_id"))))


def fit_downtime(series: DataFrame, period: int = PERIOD) -> DataFrame:
    """AR(2) fit of the stop indicator with a constant per slot of the cycle, no intercept.

    Solved exactly from per-slot sufficient statistics: demeaning y, lag1 and
    lag2 within each slot removes the slot constants, leaving 2x2 normal
    equations for phi; then c_slot = mean(y) - phi1 mean(lag1) - phi2 mean(lag2).
    A singular system (phi not unique) gives phi = 0 and c = the slot mean of y.
    The statistics, a few hundred rows per node, are all that is taken from the series.
    """
    y, a, b = (F.when(F.col("y2").isNotNull(), F.col(c)) for c in ("y", "y1", "y2"))
    slot = series.withColumn("slot", F.col("t") % period).groupBy("node_id", "slot").agg(
        F.nullif(F.count(b), F.lit(0)).alias("k"), F.sum(y).alias("sy"), F.sum(a).alias("sa"),
        F.sum(b).alias("sb"), F.sum(a * a).alias("saa"), F.sum(b * b).alias("sbb"),
        F.sum(a * b).alias("sab"), F.sum(a * y).alias("say"), F.sum(b * y).alias("sby"), F.max("n").alias("n_rows"))
    k = F.col("k")

    def moment(xy: str, x: str, yy: str) -> Column:
        return F.sum(F.col(xy) - F.col(x) * F.col(yy) / k).over(Window.partitionBy("node_id"))

    slot = slot.select("*", moment("saa", "sa", "sa").alias("maa"), moment("sbb", "sb", "sb").alias("mbb"),
                       moment("sab", "sa", "sb").alias("mab"), moment("say", "sa", "sy").alias("may"),
                       moment("sby", "sb", "sy").alias("mby"))
    det = F.col("maa") * F.col("mbb") - F.col("mab") * F.col("mab")
    unique = (F.col("maa") > 0) & (F.col("mbb") > 0) & (det > F.lit(1e-12) * F.col("maa") * F.col("mbb"))
    slot = slot.select(
        "node_id", "slot", "k", "sy", "sa", "sb", "n_rows",
        F.when(unique, (F.col("may") * F.col("mbb") - F.col("mby") * F.col("mab")) / det)
        .otherwise(F.lit(0.0)).alias("phi1"),
        F.when(unique, (F.col("mby") * F.col("maa") - F.col("may") * F.col("mab")) / det)
        .otherwise(F.lit(0.0)).alias("phi2"))
    constant = (F.col("sy") - F.col("phi1") * F.col("sa") - F.col("phi2") * F.col("sb")) / k
    model = slot.groupBy("node_id").agg(
        F.first("phi1").alias("phi1"), F.first("phi2").alias("phi2"), F.max("n_rows").alias("n_rows"),
        F.map_from_entries(F.collect_list(F.when(k.isNotNull(), F.struct("slot", constant.alias("c"))))).alias("cm"))
    slots = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(period - 1).cast("long")),
                        lambda i: F.element_at(F.col("cm"), i))
    return model.select("node_id", "phi1", "phi2", slots.alias("slot_constants"), "n_rows")


def stop_probabilities(model: DataFrame, series: DataFrame, horizon: int = 365,
                       period: int = PERIOD) -> DataFrame:
    """Stop probability of each coming day as an array, clipped to [0, 1] only after the recursion."""
    last = series.where(F.col("t") >= F.col("n") - 2).groupBy("node_id").agg(
        F.max(F.when(F.col("t") == F.col("n") - 1, F.col("y"))).alias("v1"),
        F.max(F.when(F.col("t") == F.col("n") - 2, F.col("y"))).alias("v2"))
    m = model.join(last, "node_id")
    start = F.struct(F.col("v1").alias("p1"), F.col("v2").alias("p2"),
                     F.array().cast("array<double>").alias("out"))

    def step(acc: Column, k: Column) -> Column:
        slot = F.pmod(F.col("n_rows") - 1 + k, F.lit(period)).cast("int") + 1
        f = (F.col("phi1") * acc["p1"] + F.col("phi2") * acc["p2"]
             + F.element_at(F.col("slot_constants"), slot))
        return F.struct(f.alias("p1"), acc["p1"].alias("p2"),
                        F.concat(acc["out"], F.array(f)).alias("out"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)["out"]
    return m.select("node_id", F.transform(path, lambda f: F.when(
        f.isNotNull(), F.least(F.greatest(f, F.lit(0.0)), F.lit(1.0)))).alias("probabilities"))


def forecast_downtime(model: DataFrame, series: DataFrame, horizon: int = 365,
                      period: int = PERIOD) -> DataFrame:
    """Day-by-day stop probability, one row per node and coming day."""
    days = stop_probabilities(model, series, horizon, period)
    return days.select("node_id", F.posexplode("probabilities").alias("i", "probability")).select(
        "node_id", (F.col("i") + 1).cast("int").alias("step"), "probability")


def node_profile(nodes: DataFrame, yields: DataFrame, seasonal: DataFrame, ratios: DataFrame,
                 buffers: DataFrame, tail: int = TAIL_POSITIONS, period: int = PERIOD) -> DataFrame:
    """One profile row per node: stage throughput, trend and pattern, or stockpile buffers."""
    p = F.col("position")
    series = seasonal.groupBy("node_id").agg(
        F.percentile(F.when(p >= F.col("n") - tail, F.col("trend")), 0.5).alias("smoothed_trend"),
        F.avg("residual").alias("residual_mean"), F.stddev_samp("residual").alias("residual_std"),
        F.array_sort(F.collect_list(F.when(p < period, F.struct(p.alias("p"), F.col("seasonal")))))
        .alias("__pattern"))
    series = series.withColumn("seasonal_pattern", F.transform("__pattern", lambda s: s["seasonal"])) \
        .drop("__pattern")
    base = nodes.select("node_id", is_stage("node_type").alias("is_stage"))
    j = (base.join(yields, "node_id", "left").join(series, "node_id", "left")
         .join(ratios, "node_id", "left").join(buffers, "node_id", "left"))
    st = F.col("is_stage")

    def stage(c: str) -> Column:
        return F.when(st, F.col(c)).alias(c)

    def stock(c: str) -> Column:
        return F.when(~st, F.col(c)).alias(c)

    return j.select("node_id", "is_stage", stage("hist_max_prod"), stage("smoothed_trend"),
                    stage("mean_trend_mean_ratio"), stage("mean_max_trend_ratio"),
                    stage("residual_mean"), stage("residual_std"), stage("seasonal_pattern"),
                    stage("ratio_mean"), stage("ratio_std"), stock("live_size"), stock("sp_size"))


def projected_tons(step: Column, period: int = PERIOD) -> Column:
    """What a stage's profile row says of the coming day ``step`` (from 1): trend level, seasonal
    pattern and mean residual, kept in [0, historical max]."""
    pattern = F.element_at(F.col("seasonal_pattern"), F.pmod(step - 1, F.lit(period)) + 1)
    level = F.col("smoothed_trend") + pattern + F.col("residual_mean")
    return F.when(level.isNotNull(), F.least(F.greatest(level, F.lit(0.0)), F.col("hist_max_prod")))


def baseline_projection(profile: DataFrame, horizon: int = 365, period: int = PERIOD) -> DataFrame:
    """Projected tons of every stage with a trend, one row per coming day."""
    stages = profile.where(F.col("is_stage") & F.col("smoothed_trend").isNotNull())
    steps = stages.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select("node_id", F.col("step").cast("int").alias("step"),
                        projected_tons(F.col("step"), period).alias("projected_tons"))


def profile_long(profile: DataFrame) -> DataFrame:
    """The scalar profile columns as (node_id, parameter, value) rows."""
    return profile.select("node_id", "is_stage", F.explode(F.array(*[
        F.struct(F.lit(c).alias("parameter"), F.col(c).cast("double").alias("value"))
        for c in PROFILE_SCALARS])).alias("kv")).select("node_id", "is_stage", "kv.parameter",
                                                        "kv.value")


def apply_overrides(params: DataFrame, overrides: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """What-if parameter tables, one per scenario, with overrides applied in ``seq`` order.

    Stage values become ``v`` (absolute) or ``x + |x| v`` (relative); any other
    node's value becomes ``x (1 + v)``.  A null value stays null.  ``scenarios``
    is the (small) list of scenario names, so each parameter row is repeated
    per scenario by an explode, not a join.
    """
    edits = overrides.groupBy("scenario", "node_id", "parameter").agg(
        F.array_sort(F.collect_list(F.struct("seq", "is_absolute", "v"))).alias("edits"))
    rows = params.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
    j = rows.join(edits, ["scenario", "node_id", "parameter"], "left")

    def apply(acc: Column, e: Column) -> Column:
        stage_value = F.when(e["is_absolute"], e["v"]).otherwise(acc + F.abs(acc) * e["v"])
        new = F.when(F.col("is_stage"), stage_value).otherwise(acc * (F.lit(1.0) + e["v"]))
        return F.when(acc.isNull(), F.lit(None).cast("double")).otherwise(new)

    value = F.when(F.col("edits").isNull(), F.col("value")).otherwise(
        F.aggregate(F.col("edits"), F.col("value"), apply))
    return j.select("scenario", "node_id", "parameter", value.alias("value"))
