"""Reference SQL (DuckDB dialect) for the value-chain jobs, used to test them.

Each constant computes, over views named after the input tables, the same
table as the job of the same name in ``millrace.plans.flow``.  Times are
converted to naive UTC timestamps.
"""

_SEASON = ("CASE WHEN month(timestamp AT TIME ZONE 'UTC') IN (10, 11, 12, 1, 2, 3, 4) "
           "THEN 'Wet season' ELSE 'Dry season' END")

_DAILY_PERIODS = f"""
SELECT node_id, attr_name, index, attr_value, {_SEASON} AS period FROM daily_flow
UNION ALL
SELECT node_id, attr_name, index, attr_value, 'Whole year' AS period FROM daily_flow
"""

PERIOD_STATS_SQL = f"""
SELECT node_id, attr_name, period, avg(attr_value) AS mean, stddev_samp(attr_value) AS std,
       quantile_cont(attr_value, 0.25) AS first_quartile, quantile_cont(attr_value, 0.5) AS median,
       quantile_cont(attr_value, 0.75) AS third_quartile, max(attr_value) AS max,
       stddev_samp(attr_value) / sqrt(count(attr_value)) AS sem
FROM ({_DAILY_PERIODS}) p
GROUP BY node_id, attr_name, period
"""


def _bands(source: str, keys: str) -> str:
    cols = []
    for prefix, expr in (("annual_mean", "m"), ("annual_mean_upper", "m + 2 * sd"),
                         ("annual_mean_lower", "m - 2 * sd")):
        for attr in ("constrained", "unconstrained"):
            cols.append(f"max({expr}) FILTER (WHERE attr_name = '{attr}') AS {prefix}_{attr}")
    return f"""
SELECT {keys}, {', '.join(cols)}
FROM (SELECT {keys}, attr_name, avg(total) AS m, stddev_pop(total) AS sd
      FROM ({source}) k GROUP BY {keys}, attr_name) s
GROUP BY {keys}
"""


_ANNUAL_TOTALS = """
SELECT node_id, attr_name, ceil((index + 1) / 365.0) AS block, sum(attr_value) AS total,
       count(*) AS days
FROM daily_flow WHERE attr_name IN ('constrained', 'unconstrained')
GROUP BY node_id, attr_name, block
"""

ANNUAL_BANDS_SQL = f"""
SELECT node_id, 'Whole year' AS period, annual_mean_constrained, annual_mean_unconstrained,
       annual_mean_upper_constrained, annual_mean_upper_unconstrained,
       annual_mean_lower_constrained, annual_mean_lower_unconstrained
FROM ({_bands(f"SELECT * FROM ({_ANNUAL_TOTALS}) t WHERE days = 365", "node_id")}) b
"""

_SEASON_TOTALS = f"""
SELECT node_id, attr_name, {_SEASON} AS period, ceil((index + 1) / 365.0) AS block,
       sum(attr_value) AS total, count(*) AS days, split_part(node_id, '_', 1) AS uc
FROM daily_flow WHERE attr_name IN ('constrained', 'unconstrained')
GROUP BY node_id, attr_name, period, block
"""

_SEASON_KEPT = f"""
SELECT t.* FROM ({_SEASON_TOTALS}) t
JOIN (SELECT uc, period, quantile_cont(days, 0.5) AS md FROM ({_SEASON_TOTALS}) x
      GROUP BY uc, period) m USING (uc, period)
WHERE t.days >= 0.95 * m.md
"""

SEASONAL_BANDS_SQL = f"""
SELECT node_id, period, annual_mean_constrained, annual_mean_unconstrained,
       annual_mean_upper_constrained, annual_mean_upper_unconstrained,
       annual_mean_lower_constrained, annual_mean_lower_unconstrained
FROM ({_bands(_SEASON_KEPT, "node_id, period")}) b
"""

FLOW_HISTOGRAM_SQL = f"""
WITH d AS (
  SELECT node_id, attr_name, attr_value AS v, split_part(node_id, '_', 1) AS uc, {_SEASON} AS season
  FROM daily_flow WHERE attr_name IN ('constrained', 'unconstrained', 'stp_size')),
lim AS (
  SELECT uc, max(v) FILTER (WHERE attr_name = 'unconstrained') AS fm,
         max(v) FILTER (WHERE attr_name = 'stp_size') AS sm
  FROM d GROUP BY uc),
r AS (
  SELECT d.*, CASE WHEN attr_name = 'stp_size' THEN 20000.0 ELSE 10000.0 END AS w,
         CASE WHEN attr_name = 'stp_size' THEN sm ELSE fm END AS lv
  FROM d JOIN lim USING (uc)),
b AS (
  SELECT *, CAST(CASE WHEN lv > 0 THEN ceil(lv / w) ELSE 0 END AS BIGINT) - 1 AS nbins FROM r),
p AS (
  SELECT node_id, attr_name, v, w, nbins, season AS period FROM b WHERE nbins >= 1
  UNION ALL
  SELECT node_id, attr_name, v, w, nbins, 'Whole year' FROM b WHERE nbins >= 1),
grid AS (
  SELECT node_id, period, attr_name, any_value(w) AS w, unnest(range(0, any_value(nbins))) AS bin
  FROM p GROUP BY node_id, period, attr_name),
counts AS (
  SELECT node_id, period, attr_name,
         CASE WHEN v >= 0 AND v < nbins * w THEN CAST(floor(v / w) AS BIGINT)
              WHEN v = nbins * w THEN nbins - 1 END AS bin,
         count(*) AS n
  FROM p GROUP BY ALL)
SELECT g.node_id, g.period, g.attr_name AS type, coalesce(c.n, 0) AS count,
       CAST(g.bin * g.w AS DOUBLE) AS bins_start, CAST((g.bin + 1) * g.w AS DOUBLE) AS bins_end
FROM grid g LEFT JOIN counts c USING (node_id, period, attr_name, bin)
"""

COLLAPSE_EMPTY_BINS_SQL = f"""
SELECT node_id, period, type, count, bins_start, bins_end
FROM (SELECT *, lag(count) OVER (PARTITION BY node_id, period, type ORDER BY bins_start) AS prev
      FROM ({FLOW_HISTOGRAM_SQL}) h) x
WHERE NOT (count = 0 AND coalesce(prev = 0, false))
"""

CONSTRAINT_IMPACT_SQL = f"""
WITH s AS (
  SELECT node_id, period,
         max(mean) FILTER (WHERE attr_name = 'constrained') AS mc,
         max(sem) FILTER (WHERE attr_name = 'constrained') AS sc,
         max(mean) FILTER (WHERE attr_name = 'unconstrained') AS mu,
         max(sem) FILTER (WHERE attr_name = 'unconstrained') AS su,
         count(*) FILTER (WHERE attr_name = 'constrained') AS nc,
         count(*) FILTER (WHERE attr_name = 'unconstrained') AS nu
  FROM ({PERIOD_STATS_SQL}) p GROUP BY node_id, period),
i AS (
  SELECT node_id, period, mc - mu AS t, 2 * sqrt(sc * sc + su * su) AS band, mu
  FROM s WHERE nc > 0 AND nu > 0)
SELECT node_id, period, t AS impact_tons, t + band AS impact_tons_upper, t - band AS impact_tons_lower,
       CASE WHEN mu <> 0 THEN t / mu END AS impact,
       CASE WHEN mu <> 0 THEN (t + band) / mu END AS impact_upper,
       CASE WHEN mu <> 0 THEN (t - band) / mu END AS impact_lower
FROM i
"""

_EDGES = "SELECT DISTINCT parent_node_id AS parent, child_node_id AS child FROM node_links"

_OPENINGS = f"""
SELECT node_id, index, {_SEASON} AS season,
       coalesce(lag(attr_value) OVER (PARTITION BY node_id ORDER BY index), 0.0) AS opening
FROM daily_flow WHERE attr_name = 'stp_size'
"""

BLOCKED_STARVED_DAYS_SQL = f"""
WITH stock AS ({_OPENINGS}),
sp AS (SELECT node_id, index, opening, season AS period FROM stock
       UNION ALL SELECT node_id, index, opening, 'Whole year' FROM stock),
fullness AS (SELECT node_id, index, period,
                    opening = max(opening) OVER (PARTITION BY node_id, period) AS is_full FROM sp),
blocked AS (SELECT e.parent AS node_id, f.index, f.period, bool_or(f.is_full) AS blocked
            FROM ({_EDGES}) e JOIN fullness f ON f.node_id = e.child GROUP BY ALL),
starved AS (SELECT e.child AS node_id, s.index, bool_or(s.opening = 0) AS starved
            FROM ({_EDGES}) e JOIN stock s ON s.node_id = e.parent GROUP BY ALL),
days AS (SELECT node_id, index, any_value({_SEASON}) AS season,
                max(attr_value) FILTER (WHERE attr_name = 'constrained') AS c,
                max(attr_value) FILTER (WHERE attr_name = 'unconstrained') AS u
         FROM daily_flow
         WHERE attr_name IN ('constrained', 'unconstrained')
           AND node_id IN (SELECT node_id FROM flow_nodes WHERE lower(node_type) = 'transformation')
         GROUP BY node_id, index),
dp AS (SELECT node_id, index, c, u, season AS period FROM days
       UNION ALL SELECT node_id, index, c, u, 'Whole year' FROM days)
SELECT d.node_id, d.period,
       count(*) FILTER (WHERE coalesce(b.blocked, false) AND c <= 1) AS days_fully_blocked,
       count(*) FILTER (WHERE coalesce(b.blocked, false) AND c > 1 AND c <> u) AS days_partially_blocked,
       count(*) FILTER (WHERE coalesce(s.starved, false) AND c <= 1) AS days_fully_starved,
       count(*) FILTER (WHERE coalesce(s.starved, false) AND c > 1 AND c <> u) AS days_partially_starved,
       count(*) AS total_num_days
FROM dp d LEFT JOIN blocked b USING (node_id, index, period) LEFT JOIN starved s USING (node_id, index)
GROUP BY d.node_id, d.period
"""

_WIDE = """
SELECT node_id, timestamp AT TIME ZONE 'UTC' AS timestamp,
       max(value) FILTER (WHERE metric = 'input_tons') AS input_tons,
       max(value) FILTER (WHERE metric = 'output_tons') AS output_tons,
       max(value) FILTER (WHERE metric = 'max_capacity') AS max_capacity,
       max(value) FILTER (WHERE metric = 'min_capacity') AS min_capacity,
       max(value) FILTER (WHERE metric = 'inventory') AS inventory
FROM flow_history
WHERE metric IN ('input_tons', 'output_tons', 'max_capacity', 'min_capacity', 'inventory')
GROUP BY node_id, timestamp
"""

FLOW_HISTORY_WIDE_SQL = _WIDE

BUFFER_PROFILE_SQL = """
SELECT node_id, median(mx - mn) AS live_size, median(inv) AS sp_size
FROM (SELECT node_id, timestamp,
             max(value) FILTER (WHERE metric = 'max_capacity') AS mx,
             max(value) FILTER (WHERE metric = 'min_capacity') AS mn,
             max(value) FILTER (WHERE metric = 'inventory') AS inv
      FROM flow_history WHERE metric IN ('max_capacity', 'min_capacity', 'inventory')
      GROUP BY node_id, timestamp) w
GROUP BY node_id
"""

INVENTORY_COVER_SQL = f"""
WITH p AS (SELECT node_id, attr_name, attr_value, {_SEASON} AS period FROM daily_flow
           WHERE attr_name IN ('stp_size', 'constrained')
           UNION ALL SELECT node_id, attr_name, attr_value, 'Whole year' FROM daily_flow
           WHERE attr_name IN ('stp_size', 'constrained')),
m AS (SELECT node_id, period, avg(attr_value) FILTER (WHERE attr_name = 'stp_size') AS m,
             avg(attr_value) FILTER (WHERE attr_name = 'constrained') AS flow,
             count(*) FILTER (WHERE attr_name = 'stp_size') AS ns
      FROM p GROUP BY node_id, period),
down AS (SELECT e.parent AS node_id, m.period, sum(m.flow) AS down
         FROM ({_EDGES}) e JOIN m ON m.node_id = e.child WHERE m.flow IS NOT NULL GROUP BY ALL),
up AS (SELECT e.child AS node_id, m.period, sum(m.flow) AS up
       FROM ({_EDGES}) e JOIN m ON m.node_id = e.parent WHERE m.flow IS NOT NULL GROUP BY ALL),
live AS ({BUFFER_PROFILE_SQL})
SELECT s.node_id, s.period,
       CASE WHEN down <> 0 THEN s.m / down END AS mean_days_to_empty,
       CASE WHEN up <> 0 THEN (live.live_size - s.m) / up END AS mean_days_to_full
FROM m s LEFT JOIN down USING (node_id, period) LEFT JOIN up USING (node_id, period)
LEFT JOIN live USING (node_id)
WHERE s.ns > 0
"""

FEASIBLE_THROUGHPUT_SQL = """
WITH d AS (SELECT split_part(node_id, '_', 1) AS uc, index,
                  substr(node_id, instr(node_id, '_') + 1) AS role, attr_name, attr_value AS v
           FROM daily_flow),
days AS (SELECT uc, index,
                max(v) FILTER (WHERE role = 'pit' AND attr_name = 'unconstrained') AS cap1,
                max(v) FILTER (WHERE role = 'plant' AND attr_name = 'unconstrained') AS cap2,
                max(v) FILTER (WHERE role = 'port' AND attr_name = 'unconstrained') AS cap3,
                max(v) FILTER (WHERE role = 'pit' AND attr_name = 'ratio') AS r1,
                max(v) FILTER (WHERE role = 'plant' AND attr_name = 'ratio') AS r2,
                max(v) FILTER (WHERE role = 'rom_pad' AND attr_name = 'stp_size') AS c1,
                max(v) FILTER (WHERE role = 'yard' AND attr_name = 'stp_size') AS c2
         FROM d GROUP BY uc, index),
o AS (SELECT *,
             CASE WHEN index = 0 THEN 0.0 ELSE lag(c1) OVER (PARTITION BY uc ORDER BY index) END AS s1,
             CASE WHEN index = 0 THEN 0.0 ELSE lag(c2) OVER (PARTITION BY uc ORDER BY index) END AS s2
      FROM days),
lim AS (SELECT use_case_id AS uc,
               max(capacity_tons) FILTER (WHERE substr(node_id, instr(node_id, '_') + 1) = 'rom_pad') AS lim1,
               max(capacity_tons) FILTER (WHERE substr(node_id, instr(node_id, '_') + 1) = 'yard') AS lim2
        FROM flow_nodes GROUP BY use_case_id),
x AS (SELECT o.*, lim1, lim2,
             coalesce(s1 >= 0 AND s1 <= lim1 AND s2 >= 0 AND s2 <= lim2 AND r1 > 0 AND r1 <= 1
                      AND r2 > 0 AND r2 <= 1 AND cap1 IS NOT NULL AND cap2 IS NOT NULL
                      AND cap3 IS NOT NULL, false) AS in_domain
      FROM o LEFT JOIN lim USING (uc)),
y2 AS (SELECT *, CASE WHEN in_domain THEN least(cap2, s1 + r1 * cap1,
                      CASE WHEN r2 <> 0 THEN (lim2 - s2 + cap3) / r2 END) END AS p2 FROM x),
y1 AS (SELECT *, CASE WHEN in_domain THEN least(cap1, (lim1 - s1 + p2) / r1) END AS p1,
              CASE WHEN in_domain THEN least(cap3, s2 + r2 * p2) END AS p3 FROM y2)
SELECT uc AS use_case_id, index, p1, p2, p3, s1 + r1 * p1 - p2 AS close1, s2 + r2 * p2 - p3 AS close2,
       NOT (abs(p1 - cap1) <= 1e-9 * abs(cap1)) AS p1_short,
       NOT (abs(p2 - cap2) <= 1e-9 * abs(cap2)) AS p2_short,
       NOT (abs(p3 - cap3) <= 1e-9 * abs(cap3)) AS p3_short, in_domain
FROM y1
"""

CLEAN_THROUGHPUT_SQL = """
SELECT node_id, timestamp, input_tons,
       CASE WHEN output_tons = 0 AND input_tons > 0 THEN input_tons ELSE output_tons END AS output_tons
FROM (SELECT node_id, timestamp AT TIME ZONE 'UTC' AS timestamp,
             max(value) FILTER (WHERE metric = 'input_tons') AS input_tons,
             max(value) FILTER (WHERE metric = 'output_tons') AS output_tons
      FROM flow_history WHERE metric IN ('input_tons', 'output_tons')
      GROUP BY node_id, timestamp) p
WHERE input_tons IS NOT NULL AND output_tons IS NOT NULL AND output_tons <= input_tons
"""

YIELD_STATS_SQL = f"""
SELECT node_id, avg(output_tons / input_tons) AS ratio_mean,
       stddev_samp(output_tons / input_tons) AS ratio_std, max(input_tons) AS hist_max_prod
FROM ({CLEAN_THROUGHPUT_SQL}) c WHERE input_tons > 0 GROUP BY node_id
"""

_POSITIVE = f"""
SELECT node_id, timestamp, input_tons,
       row_number() OVER (PARTITION BY node_id ORDER BY timestamp) - 1 AS position,
       count(*) OVER (PARTITION BY node_id) AS n
FROM ({CLEAN_THROUGHPUT_SQL}) c WHERE input_tons > 0
"""

ROLLING_THROUGHPUT_SQL = f"""
SELECT node_id, timestamp, position, input_tons,
       avg(input_tons) OVER w AS rolling_mean, max(input_tons) OVER w AS rolling_max
FROM ({_POSITIVE}) s
WINDOW w AS (PARTITION BY node_id ORDER BY position ROWS BETWEEN 359 PRECEDING AND CURRENT ROW)
"""

_CENTRED = f"""
SELECT *, CASE WHEN position BETWEEN 182 AND n - 183
               THEN avg(input_tons) OVER (PARTITION BY node_id ORDER BY position
                                          ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING) END AS ma
FROM ({_POSITIVE}) s WHERE n >= 730
"""

CENTERED_TREND_SQL = f"""
WITH c AS ({_CENTRED}),
f AS (SELECT node_id,
             regr_slope(ma, position) FILTER (WHERE position >= 182 AND position < 273) AS hs,
             regr_intercept(ma, position) FILTER (WHERE position >= 182 AND position < 273) AS hi,
             regr_slope(ma, position) FILTER (WHERE position >= n - 274 AND position < n - 183) AS ts,
             regr_intercept(ma, position) FILTER (WHERE position >= n - 274 AND position < n - 183) AS ti
      FROM c GROUP BY node_id)
SELECT node_id, timestamp, position, input_tons,
       CASE WHEN position < 182 THEN hi + hs * position
            WHEN position > n - 183 THEN ti + ts * position ELSE ma END AS trend
FROM c JOIN f USING (node_id)
"""

SEASONAL_COMPONENTS_SQL = f"""
WITH t AS ({CENTERED_TREND_SQL}),
s AS (SELECT node_id, position % 365 AS slot, avg(input_tons - trend) AS sm FROM t GROUP BY ALL),
c AS (SELECT node_id, avg(sm) AS centre FROM s GROUP BY node_id)
SELECT t.node_id, t.timestamp, t.position, t.trend, s.sm - c.centre AS seasonal,
       t.input_tons - t.trend - (s.sm - c.centre) AS residual
FROM t JOIN s ON s.node_id = t.node_id AND s.slot = t.position % 365 JOIN c ON c.node_id = t.node_id
"""

TREND_RATIOS_SQL = f"""
WITH t AS ({CENTERED_TREND_SQL}),
r AS ({ROLLING_THROUGHPUT_SQL}),
j AS (SELECT t.node_id, t.timestamp, t.position, t.trend, r.rolling_mean, r.rolling_max,
             avg(t.trend) OVER (PARTITION BY t.node_id ORDER BY t.position
                                ROWS BETWEEN 359 PRECEDING AND CURRENT ROW) AS rolling_trend
      FROM t JOIN r USING (node_id, position))
SELECT node_id,
       avg(trend / rolling_mean) FILTER (WHERE year(timestamp) >= 2024) AS mean_trend_mean_ratio,
       avg(rolling_max / rolling_trend) FILTER (WHERE year(timestamp) >= 2024) AS mean_max_trend_ratio
FROM j GROUP BY node_id
"""


def _wide_stats() -> str:
    cols = []
    for stat in ("mean", "first_quartile", "median", "third_quartile", "max", "std", "sem"):
        for attr in ("constrained", "ratio", "unconstrained"):
            cols.append(f"max({stat}) FILTER (WHERE attr_name = '{attr}') AS {stat}_{attr}")
    return f"""
SELECT node_id, period, {', '.join(cols)}
FROM ({PERIOD_STATS_SQL}) s WHERE attr_name IN ('constrained', 'ratio', 'unconstrained')
GROUP BY node_id, period
"""


_REPORT_STAT_COLUMNS = ", ".join(
    f"{stat}_{attr}" for stat in ("mean", "first_quartile", "median", "third_quartile", "max",
                                  "std", "sem")
    for attr in ("constrained", "ratio", "unconstrained"))

_REPORT_TAIL = ("impact_tons, impact_tons_upper, impact_tons_lower, impact, impact_upper, "
                "impact_lower, annual_mean_constrained, annual_mean_unconstrained, "
                "annual_mean_upper_constrained, annual_mean_upper_unconstrained, "
                "annual_mean_lower_constrained, annual_mean_lower_unconstrained, "
                "days_fully_blocked, days_partially_blocked, days_fully_starved, "
                "days_partially_starved, total_num_days")

FLOW_REPORT_SQL = f"""
SELECT i.node_id, i.period, {_REPORT_STAT_COLUMNS}, {_REPORT_TAIL},
       CAST(NULL AS DOUBLE) AS mean_days_to_empty, CAST(NULL AS DOUBLE) AS mean_days_to_full
FROM ({CONSTRAINT_IMPACT_SQL}) i
LEFT JOIN ({_wide_stats()}) w USING (node_id, period)
LEFT JOIN (SELECT * FROM ({ANNUAL_BANDS_SQL}) a UNION ALL SELECT * FROM ({SEASONAL_BANDS_SQL}) b) bands
  USING (node_id, period)
LEFT JOIN ({BLOCKED_STARVED_DAYS_SQL}) d USING (node_id, period)
UNION ALL
SELECT node_id, period, {', '.join('NULL' for _ in range(21))}, {', '.join('NULL' for _ in range(17))},
       mean_days_to_empty, mean_days_to_full
FROM ({INVENTORY_COVER_SQL}) c
"""

NODE_PROFILE_SQL = f"""
WITH s AS ({SEASONAL_COMPONENTS_SQL}),
n AS (SELECT node_id, count(*) AS n FROM s GROUP BY node_id),
sp AS (SELECT s.node_id,
              quantile_cont(s.trend, 0.5) FILTER (WHERE s.position >= n.n - 60) AS smoothed_trend,
              avg(s.residual) AS residual_mean, stddev_samp(s.residual) AS residual_std,
              list(s.seasonal ORDER BY s.position) FILTER (WHERE s.position < 365) AS seasonal_pattern
       FROM s JOIN n USING (node_id) GROUP BY s.node_id),
f AS (SELECT node_id, lower(node_type) = 'transformation' AS is_stage FROM flow_nodes)
SELECT f.node_id, f.is_stage,
       CASE WHEN f.is_stage THEN y.hist_max_prod END AS hist_max_prod,
       CASE WHEN f.is_stage THEN sp.smoothed_trend END AS smoothed_trend,
       CASE WHEN f.is_stage THEN r.mean_trend_mean_ratio END AS mean_trend_mean_ratio,
       CASE WHEN f.is_stage THEN r.mean_max_trend_ratio END AS mean_max_trend_ratio,
       CASE WHEN f.is_stage THEN sp.residual_mean END AS residual_mean,
       CASE WHEN f.is_stage THEN sp.residual_std END AS residual_std,
       CASE WHEN f.is_stage THEN sp.seasonal_pattern END AS seasonal_pattern,
       CASE WHEN f.is_stage THEN y.ratio_mean END AS ratio_mean,
       CASE WHEN f.is_stage THEN y.ratio_std END AS ratio_std,
       CASE WHEN NOT f.is_stage THEN b.live_size END AS live_size,
       CASE WHEN NOT f.is_stage THEN b.sp_size END AS sp_size
FROM f LEFT JOIN ({YIELD_STATS_SQL}) y USING (node_id)
LEFT JOIN sp USING (node_id)
LEFT JOIN ({TREND_RATIOS_SQL}) r USING (node_id)
LEFT JOIN ({BUFFER_PROFILE_SQL}) b USING (node_id)
"""

BASELINE_PROJECTION_SQL = f"""
SELECT p.node_id, CAST(t.k AS INTEGER) AS step,
       least(greatest(p.smoothed_trend + p.seasonal_pattern[((t.k - 1) % 365) + 1] + p.residual_mean,
                      0.0), p.hist_max_prod) AS projected_tons
FROM ({NODE_PROFILE_SQL}) p, generate_series(1, 365) t(k)
WHERE p.is_stage AND p.smoothed_trend IS NOT NULL
"""

_DOWNTIME_SERIES = f"""
SELECT node_id, y, t, n,
       lag(y, 1) OVER (PARTITION BY node_id ORDER BY t) AS y1,
       lag(y, 2) OVER (PARTITION BY node_id ORDER BY t) AS y2
FROM (SELECT node_id, CAST(CASE WHEN input_tons = 0 THEN 1 ELSE 0 END AS DOUBLE) AS y,
             row_number() OVER (PARTITION BY node_id ORDER BY timestamp) - 1 AS t,
             count(*) OVER (PARTITION BY node_id) AS n
      FROM ({CLEAN_THROUGHPUT_SQL}) c) s
"""

FIT_DOWNTIME_SQL = f"""
WITH slot AS (
  SELECT node_id, t % 365 AS slot, count(*) AS k, sum(y) AS sy, sum(y1) AS sa, sum(y2) AS sb,
         sum(y1 * y1) AS saa, sum(y2 * y2) AS sbb, sum(y1 * y2) AS sab, sum(y1 * y) AS say,
         sum(y2 * y) AS sby
  FROM ({_DOWNTIME_SERIES}) d WHERE y2 IS NOT NULL GROUP BY node_id, slot),
m AS (
  SELECT node_id, sum(saa - sa * sa / k) AS maa, sum(sbb - sb * sb / k) AS mbb,
         sum(sab - sa * sb / k) AS mab, sum(say - sa * sy / k) AS may, sum(sby - sb * sy / k) AS mby
  FROM slot GROUP BY node_id),
p AS (
  SELECT node_id,
         CASE WHEN maa > 0 AND mbb > 0 AND maa * mbb - mab * mab > 1e-12 * maa * mbb
              THEN (may * mbb - mby * mab) / (maa * mbb - mab * mab) ELSE 0.0 END AS phi1,
         CASE WHEN maa > 0 AND mbb > 0 AND maa * mbb - mab * mab > 1e-12 * maa * mbb
              THEN (mby * maa - may * mab) / (maa * mbb - mab * mab) ELSE 0.0 END AS phi2
  FROM m),
c AS (SELECT slot.node_id, slot.slot, (sy - p.phi1 * sa - p.phi2 * sb) / k AS c
      FROM slot JOIN p USING (node_id)),
lens AS (SELECT node_id, max(n) AS n_rows FROM ({_DOWNTIME_SERIES}) d GROUP BY node_id),
grid AS (SELECT lens.node_id, g.s FROM lens, generate_series(0, 364) g(s))
SELECT lens.node_id, coalesce(p.phi1, 0.0) AS phi1, coalesce(p.phi2, 0.0) AS phi2,
       (SELECT list(c.c ORDER BY grid.s) FROM grid LEFT JOIN c ON c.node_id = grid.node_id
          AND c.slot = grid.s WHERE grid.node_id = lens.node_id) AS slot_constants,
       lens.n_rows
FROM lens LEFT JOIN p USING (node_id)
"""

FORECAST_DOWNTIME_SQL = f"""
WITH RECURSIVE model AS ({FIT_DOWNTIME_SQL}),
last AS (SELECT node_id, max(y) FILTER (WHERE t = n - 1) AS v1, max(y) FILTER (WHERE t = n - 2) AS v2
         FROM ({_DOWNTIME_SERIES}) d GROUP BY node_id),
f(node_id, k, cur, prev) AS (
  SELECT node_id, 0, CAST(v1 AS DOUBLE), CAST(v2 AS DOUBLE) FROM last
  UNION ALL
  SELECT f.node_id, f.k + 1,
         m.phi1 * f.cur + m.phi2 * f.prev + m.slot_constants[((m.n_rows + f.k) % 365) + 1], f.cur
  FROM f JOIN model m ON m.node_id = f.node_id WHERE f.k < 365)
SELECT node_id, CAST(k AS INTEGER) AS step,
       CASE WHEN cur IS NOT NULL THEN least(greatest(cur, 0.0), 1.0) END AS probability
FROM f WHERE k >= 1
"""
