"""Reference SQL (DuckDB dialect) for the rule and neighbour jobs, used to test them.

Each constant computes, over views named after the input tables, the same
table as the job of the same name in ``millrace.plans.bottlenecks``.
"""

_ORDER_OPS = "'RANGE', 'GTE', 'LTE', 'GT', 'LT', 'EQUAL', 'NOT EQUAL'"
_TEXT_OPS = ("'STARTS_WITH', 'NOT STARTS_WITH', 'ENDS_WITH', 'NOT ENDS_WITH', 'CONTAINS', "
             "'NOT CONTAINS'")
_ALL_OPS = f"{_ORDER_OPS}, {_TEXT_OPS}, 'IN', 'NOT IN'"

VALIDATE_RULES_SQL = f"""
WITH r AS (
  SELECT rule_id, data_type, operator,
         coalesce(data_type NOT IN ('NUMERIC', 'SET', 'TEXT'), true) AS bad_type,
         coalesce(operator NOT IN ({_ALL_OPS}), true) AS bad_op,
         TRY_CAST(trim(min_value) AS DOUBLE) AS lo, TRY_CAST(trim(max_value) AS DOUBLE) AS hi
  FROM node_rules)
SELECT rule_id, 'unknown data_type' AS problem FROM r WHERE bad_type
UNION ALL SELECT rule_id, 'unknown operator' FROM r WHERE NOT bad_type AND bad_op
UNION ALL SELECT rule_id, 'operator not allowed for type' FROM r
  WHERE NOT bad_type AND NOT bad_op AND ((data_type = 'NUMERIC' AND operator NOT IN ({_ORDER_OPS}))
                                         OR (data_type = 'SET' AND operator NOT IN ('IN', 'NOT IN')))
UNION ALL SELECT rule_id, 'non-numeric bound' FROM r
  WHERE NOT bad_type AND data_type = 'NUMERIC'
    AND (lo IS NULL OR (coalesce(operator = 'RANGE', false) AND hi IS NULL))
"""

ACTIVE_RULES_SQL = """
WITH i AS (SELECT DISTINCT split_part(node_id, '_', 1) AS use_case_id,
                  timestamp AT TIME ZONE 'UTC' AS timestamp FROM metric_readings)
SELECT i.use_case_id, i.timestamp, r.rule_id
FROM i JOIN node_rules r ON split_part(r.node, '_', 1) = i.use_case_id
WHERE (r.active_window_start AT TIME ZONE 'UTC') <= i.timestamp
  AND i.timestamp < (r.active_window_end AT TIME ZONE 'UTC')
"""

RULE_TRUTHS_SQL = f"""
WITH a AS ({ACTIVE_RULES_SQL}),
good AS (SELECT * FROM node_rules WHERE rule_id NOT IN (SELECT rule_id FROM ({VALIDATE_RULES_SQL}) v)),
firsts AS (SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, node_id, metric_id,
                  arg_min_null(metric_value, seq) AS value
           FROM metric_readings GROUP BY ALL),
j AS (SELECT a.timestamp, g.rule_id, g.data_type AS dt, g.operator AS op, g.min_value AS lo,
             g.max_value AS hi, f.value AS v, TRY_CAST(trim(f.value) AS DOUBLE) AS vn,
             TRY_CAST(trim(g.min_value) AS DOUBLE) AS lon, TRY_CAST(trim(g.max_value) AS DOUBLE) AS hin
      FROM a JOIN good g USING (rule_id)
      LEFT JOIN firsts f ON f.timestamp = a.timestamp AND f.node_id = g.evaluation_node
                        AND f.metric_id = g.metric_id),
e AS (SELECT *, dt = 'NUMERIC' AND v IS NOT NULL AND vn IS NULL AS bad,
             CASE WHEN dt = 'NUMERIC' THEN CASE op
                    WHEN 'RANGE' THEN vn >= lon AND vn <= hin WHEN 'GTE' THEN vn >= lon
                    WHEN 'LTE' THEN vn <= lon WHEN 'GT' THEN vn > lon WHEN 'LT' THEN vn < lon
                    WHEN 'EQUAL' THEN vn = lon WHEN 'NOT EQUAL' THEN vn <> lon END
                  WHEN dt = 'TEXT' THEN CASE op
                    WHEN 'RANGE' THEN v >= lo AND v <= hi WHEN 'GTE' THEN v >= lo
                    WHEN 'LTE' THEN v <= lo WHEN 'GT' THEN v > lo WHEN 'LT' THEN v < lo
                    WHEN 'EQUAL' THEN v = lo WHEN 'NOT EQUAL' THEN v <> lo
                    WHEN 'STARTS_WITH' THEN starts_with(v, lo)
                    WHEN 'NOT STARTS_WITH' THEN NOT starts_with(v, lo)
                    WHEN 'ENDS_WITH' THEN ends_with(v, lo) WHEN 'NOT ENDS_WITH' THEN NOT ends_with(v, lo)
                    WHEN 'CONTAINS' THEN contains(v, lo) WHEN 'NOT CONTAINS' THEN NOT contains(v, lo)
                    WHEN 'IN' THEN contains(lo, v) WHEN 'NOT IN' THEN NOT contains(lo, v) END
                  WHEN dt = 'SET' THEN CASE op
                    WHEN 'IN' THEN list_contains(string_split(trim(lo), ';'), v)
                    WHEN 'NOT IN' THEN NOT list_contains(string_split(trim(lo), ';'), v) END
             END AS res
      FROM j)
SELECT timestamp, rule_id, v AS value,
       CASE WHEN v IS NULL OR bad THEN false ELSE coalesce(res, false) END AS truth,
       bad AS bad_reading
FROM e
"""

GRAPH_NODES_SQL = """
SELECT DISTINCT use_case_id, parent_node_id AS node_id FROM node_links
UNION SELECT DISTINCT use_case_id, child_node_id FROM node_links
"""

CHAIN_EDGES_SQL = """
WITH u AS (SELECT min(use_case_id) AS u FROM node_links)
SELECT CASE WHEN starts_with(parent_node_id, u || '_') THEN substr(parent_node_id, length(u) + 2)
            ELSE parent_node_id END AS parent_node_id,
       CASE WHEN starts_with(child_node_id, u || '_') THEN substr(child_node_id, length(u) + 2)
            ELSE child_node_id END AS child_node_id,
       is_parent_active, is_child_active, edge_seq
FROM node_links, u WHERE use_case_id = u.u
"""

_NEIGHBOURS = """
WITH e AS (SELECT DISTINCT parent_node_id AS parent, child_node_id AS child FROM node_links),
s AS (SELECT node_id, timestamp AT TIME ZONE 'UTC' AS timestamp, is_blocked, is_starved,
             is_deferred_bottleneck FROM node_status),
pc AS (SELECT e.child AS node_id, p.timestamp,
              count(*) FILTER (WHERE p.is_blocked) AS t, count(*) FILTER (WHERE NOT p.is_blocked) AS f
       FROM e JOIN s p ON p.node_id = e.parent GROUP BY ALL),
cc AS (SELECT e.parent AS node_id, c.timestamp,
              count(*) FILTER (WHERE c.is_starved) AS t, count(*) FILTER (WHERE NOT c.is_starved) AS f
       FROM e JOIN s c ON c.node_id = e.child GROUP BY ALL),
np AS (SELECT child AS node_id, count(*) AS n FROM e GROUP BY child),
nc AS (SELECT parent AS node_id, count(*) AS n FROM e GROUP BY parent),
x AS (SELECT s.node_id, s.timestamp, s.is_deferred_bottleneck,
             coalesce(np.n, 0) AS n_parents, coalesce(pc.t, 0) AS pt, coalesce(pc.f, 0) AS pf,
             coalesce(nc.n, 0) AS n_children, coalesce(cc.t, 0) AS ct, coalesce(cc.f, 0) AS cf
      FROM s LEFT JOIN pc USING (node_id, timestamp) LEFT JOIN cc USING (node_id, timestamp)
      LEFT JOIN np USING (node_id) LEFT JOIN nc USING (node_id))
SELECT node_id, timestamp, is_deferred_bottleneck, n_parents,
       CASE WHEN n_parents > 0 AND pt = n_parents THEN 'all'
            WHEN n_parents > 0 AND pf = n_parents THEN 'none'
            WHEN pt >= 1 AND pf >= 1 THEN 'some' END AS parents_blocked,
       n_children,
       CASE WHEN n_children > 0 AND ct = n_children THEN 'all'
            WHEN n_children > 0 AND cf = n_children THEN 'none'
            WHEN ct >= 1 AND cf >= 1 THEN 'some' END AS children_starved
FROM x
"""

NEIGHBOUR_STATES_SQL = f"""
SELECT node_id, timestamp, n_parents, parents_blocked, n_children, children_starved
FROM ({_NEIGHBOURS}) n
"""

_CLASSES = f"""
SELECT *,
  CAST(coalesce(n_parents > 0 AND n_children > 0 AND parents_blocked = 'none'
                AND children_starved = 'none', false) AS INTEGER) AS notblocked_notstarved,
  CAST(coalesce((n_parents = 0 AND n_children > 0) OR parents_blocked = 'some'
                OR (parents_blocked = 'all' AND children_starved = 'none'), false) AS INTEGER) AS blocked,
  CAST(coalesce((n_children = 0 AND n_parents > 0) OR children_starved = 'some'
                OR (children_starved = 'all' AND parents_blocked = 'none'), false) AS INTEGER) AS starved,
  CAST(coalesce(n_parents > 0 AND n_children > 0 AND parents_blocked = 'all'
                AND children_starved = 'all', false) AS INTEGER) AS blocked_starved
FROM ({_NEIGHBOURS}) n
"""

CLASSIFY_BOTTLENECKS_SQL = f"""
SELECT node_id, timestamp, notblocked_notstarved, blocked, starved, blocked_starved
FROM ({_CLASSES}) c WHERE is_deferred_bottleneck = 1
"""

DAILY_BOTTLENECK_COUNTS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, node_id, sum(is_deferred_bottleneck) AS deferred,
       sum(CASE WHEN is_deferred_bottleneck = 1 THEN notblocked_notstarved ELSE 0 END)
           AS notblocked_notstarved,
       sum(CASE WHEN is_deferred_bottleneck = 1 THEN blocked ELSE 0 END) AS blocked,
       sum(CASE WHEN is_deferred_bottleneck = 1 THEN starved ELSE 0 END) AS starved,
       sum(CASE WHEN is_deferred_bottleneck = 1 THEN blocked_starved ELSE 0 END) AS blocked_starved
FROM ({_CLASSES}) c GROUP BY ALL
"""
