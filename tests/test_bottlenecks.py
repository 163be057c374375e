"""Rule, neighbour and path jobs: reference SQL and a brute-force per-instant model."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from millrace.operators.graph import classify_bottlenecks, daily_path_bottlenecks
from millrace.operators import graph as gr
from millrace.plans import bottlenecks as bp
from millrace.plans import bottlenecks_sql as sql
from millrace.sources.tables import METRIC_READINGS, NODE_RULES
from tests.compare import assert_same

CASES = [
    ("validate_rules", sql.VALIDATE_RULES_SQL),
    ("active_rules", sql.ACTIVE_RULES_SQL),
    ("rule_truths", sql.RULE_TRUTHS_SQL),
    ("graph_nodes", sql.GRAPH_NODES_SQL),
    ("chain_edges", sql.CHAIN_EDGES_SQL),
    ("neighbour_states", sql.NEIGHBOUR_STATES_SQL),
    ("classify_bottlenecks", sql.CLASSIFY_BOTTLENECKS_SQL),
    ("daily_bottleneck_counts", sql.DAILY_BOTTLENECK_COUNTS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, reference):
    root = os.path.join(data_dir, "sf0.1")
    n = assert_same(getattr(bp, name)(spark, root), root, reference)
    assert n > 0


ORDER = ("RANGE", "GTE", "LTE", "GT", "LT", "EQUAL", "NOT EQUAL")
TEXT = ORDER + ("STARTS_WITH", "NOT STARTS_WITH", "ENDS_WITH", "NOT ENDS_WITH", "CONTAINS",
                "NOT CONTAINS", "IN", "NOT IN")


def _num(x):
    try:
        return float(str(x).strip())
    except (TypeError, ValueError):
        return None


def _valid(r) -> bool:
    if r.data_type not in ("NUMERIC", "SET", "TEXT") or r.operator not in TEXT:
        return False
    if r.data_type == "NUMERIC":
        if r.operator not in ORDER or _num(r.min_value) is None:
            return False
        if r.operator == "RANGE" and _num(r.max_value) is None:
            return False
    return not (r.data_type == "SET" and r.operator not in ("IN", "NOT IN"))


def _truth(r, v):
    if v is None:
        return False
    op, lo, hi = r.operator, r.min_value, r.max_value
    if r.data_type == "NUMERIC":
        v, lo, hi = _num(v), _num(lo), _num(hi)
        if v is None:
            return False
    if r.data_type == "SET":
        hit = v in lo.strip().split(";")
        return hit if op == "IN" else not hit
    base = op.replace("NOT ", "")
    res = {"RANGE": lambda: lo <= v <= hi, "GTE": lambda: v >= lo, "LTE": lambda: v <= lo,
           "GT": lambda: v > lo, "LT": lambda: v < lo, "EQUAL": lambda: v == lo,
           "STARTS_WITH": lambda: v.startswith(lo), "ENDS_WITH": lambda: v.endswith(lo),
           "CONTAINS": lambda: lo in v, "IN": lambda: v in lo}[base if base != "EQUAL" or op == "EQUAL" else "EQUAL"]()
    if op == "NOT EQUAL":
        return v != lo
    return (not res) if op.startswith("NOT ") else res


def _formula(text, truths):
    out = []
    for tok in re.findall(r"\(|\)|[A-Za-z0-9_.\-]+", text):
        out.append(tok if tok in ("(", ")", "and", "or", "not", "True", "False")
                   else str(bool(truths.get(tok, False))))
    return eval(" ".join(out), {"__builtins__": {}}, {})


def _model(root: str, instants: list[pd.Timestamp]):
    rules = pd.read_parquet(f"{root}/node_rules.parquet")
    readings = pd.read_parquet(f"{root}/metric_readings.parquet")
    links = pd.read_parquet(f"{root}/node_links.parquet")
    paths = pd.read_parquet(f"{root}/graph_paths.parquet")
    rules["uc"] = rules.node.str.split("_").str[0]
    readings["uc"] = readings.node_id.str.split("_").str[0]
    out = {}
    for t in instants:
        at = readings[readings.timestamp == t]
        for uc in sorted(at.uc.unique()):
            act = rules[(rules.uc == uc) & (rules.active_window_start <= t) & (t < rules.active_window_end)]
            act = act[[_valid(r) for r in act.itertuples()]].sort_values("rule_seq")
            truths, held = {}, {}
            for r in act.itertuples():
                m = at[(at.node_id == r.evaluation_node) & (at.metric_id == r.metric_id)]
                v = None if m.empty else m.sort_values("seq").metric_value.iloc[0]
                truths[r.rule_id] = _truth(r, v)
                if truths[r.rule_id]:
                    held.setdefault((r.node, r.rule_type), []).append(
                        (r.rule_id, r.rule_explanation, r.short_rule_desc))
            e = links[links.use_case_id == uc].sort_values("edge_seq")
            nodes = sorted(set(e.parent_node_id) | set(e.child_node_id))
            st = {}
            for n in nodes:
                verdict = {}
                for typ in ("BLOCKED", "STARVED"):
                    mine = act[(act.node == n) & (act.rule_type == typ)]
                    verdict[typ] = bool(mine.size) and _formula(mine.truth_value.iloc[0], truths)
                st[n] = {"b": verdict["BLOCKED"] and not verdict["STARVED"], "s": verdict["STARVED"]}
            for r in e.itertuples():
                if r.is_parent_active == 0:
                    st[r.parent_node_id]["s"] = False
                    st[r.parent_node_id]["b"] = not st[r.child_node_id]["s"]
            for r in e.itertuples():
                if r.is_child_active == 0:
                    st[r.child_node_id]["b"] = False
                    st[r.child_node_id]["s"] = not st[r.parent_node_id]["b"]
            on_path = set()
            for p in paths[paths.path_id.str.split("_").str[0] == uc].itertuples():
                arr = list(p.path_array)
                if len(arr) < 2:
                    continue
                on_path |= set(arr)
                s = [st[n]["s"] for n in arr]
                b = [st[n]["b"] and not (i + 1 < len(arr) and s[i + 1]) for i, n in enumerate(arr)]
                sd = [i + 1 < len(arr) and s[i + 1] for i in range(len(arr))]
                bu = [i > 0 and b[i - 1] for i in range(len(arr))]
                cand = [(sd[i] and not s[i]) or (bu[i] and not b[i]) for i in range(len(arr))]
                win = max([i for i, c in enumerate(cand) if c], default=None)
                for i, n in enumerate(arr):
                    desc = []
                    if sd[i]:
                        desc += held.get((arr[i + 1], "STARVED"), [])
                    if bu[i]:
                        desc += held.get((arr[i - 1], "BLOCKED"), [])
                    out[(t, p.path_id, i, n)] = (b[i], s[i], sd[i], bu[i], i == win, desc)
            for n in nodes:
                if n not in on_path:
                    out[(t, None, None, n)] = (st[n]["b"], st[n]["s"], False, False, False, [])
    return out


def test_detect_bottlenecks_matches_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    readings = pd.read_parquet(f"{root}/metric_readings.parquet")
    stamps = sorted(readings.timestamp.unique())
    sample = [pd.Timestamp(x) for x in stamps[:: max(1, len(stamps) // 40)]]
    want = _model(root, sample)
    got_df = bp.detect_bottlenecks(spark, root).where(
        "timestamp in (" + ",".join(f"timestamp'{s.strftime('%Y-%m-%d %H:%M:%S')}'" for s in sample) + ")")
    got = {}
    for r in got_df.collect():
        key = (pd.Timestamp(r.timestamp, tz="UTC"), r.path_id, r.position, r.node_id)
        got[key] = (r.is_blocked, r.is_starved, r.starving_downstream, r.blocking_upstream,
                    r.is_bottleneck, [tuple(d) for d in r.bottleneck_desc])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k


def test_rule_evidence_matches_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rules = pd.read_parquet(f"{root}/node_rules.parquet")
    readings = pd.read_parquet(f"{root}/metric_readings.parquet")
    rules["uc"] = rules.node.str.split("_").str[0]
    readings["uc"] = readings.node_id.str.split("_").str[0]
    stamps = sorted(readings.timestamp.unique())
    sample = [pd.Timestamp(x) for x in stamps[:: max(1, len(stamps) // 25)]]
    want = {}
    for t in sample:
        at = readings[readings.timestamp == t]
        for uc in sorted(at.uc.unique()):
            act = rules[(rules.uc == uc) & (rules.active_window_start <= t) & (t < rules.active_window_end)]
            act = act[[_valid(r) for r in act.itertuples()]].sort_values("rule_seq")
            for (node, typ), g in act.groupby(["node", "rule_type"]):
                truths, ops, vals, bounds, held = {}, {}, {}, {}, []
                for r in g.sort_values("rule_seq").itertuples():
                    m = at[(at.node_id == r.evaluation_node) & (at.metric_id == r.metric_id)]
                    v = None if m.empty else m.sort_values("seq").metric_value.iloc[0]
                    truths[r.rule_id] = _truth(r, v)
                    ops[r.rule_id] = r.operator
                    vals[r.rule_id] = v
                    bounds[r.rule_id] = f"{r.min_value};{'' if r.max_value is None else r.max_value}"
                    if truths[r.rule_id]:
                        held.append((r.rule_id, r.rule_explanation, r.short_rule_desc))
                formula = g.sort_values("rule_seq").truth_value.iloc[0]
                want[(t, node, typ)] = (formula, truths, ops, vals, bounds, held)
    df = bp.rule_evidence(spark, root).where(
        "timestamp in (" + ",".join(f"timestamp'{s.strftime('%Y-%m-%d %H:%M:%S')}'" for s in sample) + ")")
    got = {}
    for r in df.collect():
        key = (pd.Timestamp(r.timestamp, tz="UTC"), r.node_id, r.rule_type)
        got[key] = (r.formula, dict(r.truths), dict(r.operators), dict(r["values"]), dict(r.bounds),
                    [tuple(h) for h in r.held])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k


def test_neighbour_classes_with_unknown_neighbours(spark):
    """A 'some' side decides alone; an unknown side decides nothing; a node without edges has no class."""
    rows = [(2, "some", 2, None), (2, None, 2, "some"), (2, None, 2, None), (0, None, 0, None), (0, None, 2, "some"),
            (2, "some", 0, None), (1, "all", 1, "none"), (1, "none", 1, "all"), (1, "all", 1, "all"), (1, "none", 1, "none")]
    frame = spark.createDataFrame(
        [(str(i), None, 1, *r) for i, r in enumerate(rows)],
        "node_id string, timestamp timestamp, is_deferred_bottleneck int, n_parents long, parents_blocked string, "
        "n_children long, children_starved string")
    got = [tuple(r)[2:] for r in sorted(classify_bottlenecks(frame).collect(), key=lambda r: int(r.node_id))]
    assert got == [(0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 1, 1, 0),
                   (0, 1, 1, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 0, 0, 0)]


def test_stored_days_are_replaced_one_by_one_and_summed_up(spark, tmp_path):
    desc = "bottleneck_desc array<struct<short_rule_desc:string>>"
    schema = f"timestamp timestamp, path_id string, position int, node_id string, is_bottleneck boolean, {desc}"

    def rows(day: int, hits: list) -> list:
        return [(dt.datetime(2024, 1, day, h), "u_p", 0, "u_a", hit is not None, [(r,) for r in hit or []])
                for h, hit in enumerate(hits)]

    first = spark.createDataFrame(rows(1, [["x"], None]) + rows(2, [["x"], ["x"], ["x"]]), schema)
    again = spark.createDataFrame(rows(2, [["b", "b", "a"], ["b"], ["a"], [None], None]), schema)
    folder = str(tmp_path / "stored")
    for found in (first, again, again):
        bp.write_bottlenecks(found, folder)
    got = daily_path_bottlenecks(bp.read_bottlenecks(spark, folder, first.schema)).collect()
    assert sorted((r.date.day, r.instants, r.bottleneck_instants, r.main_reason) for r in got) == [
        (1, 2, 1, "x"), (2, 5, 4, "a")]


def test_path_nodes_without_a_state_keep_their_place(spark):
    # Made-up states: the path names a node ("u_gap") that the graph lacks.
    states = spark.createDataFrame([(1, "u_a", True, False), (1, "u_c", False, True), (1, "u_off", True, False)],
                                   "timestamp int, node_id string, is_blocked boolean, is_starved boolean")
    nodes = states.selectExpr("'u' AS use_case_id", "node_id")
    paths = spark.createDataFrame([("u_1", 1.0, ["u_a", "u_gap", "u_c"]), ("v_1", 1.0, ["v_a", "v_b"])],
                                  "path_id string, path_weight double, path_array array<string>")
    rows = gr.path_states(states, paths, nodes)
    assert {(r.path_id, r.position, r.node_id, r.is_blocked, r.is_starved) for r in rows.collect()} == {
        ("u_1", 0, "u_a", True, False), ("u_1", 1, "u_gap", False, False), ("u_1", 2, "u_c", False, True),
        (None, None, "u_off", True, False)}
    pressure = {r.node_id: (r.is_blocked, r.starving_downstream, r.blocking_upstream) for r in gr.path_pressure(rows).collect()}
    assert pressure == {"u_a": (True, False, False), "u_gap": (False, True, True), "u_c": (False, False, False)}


def test_agreement_counts_only_what_both_sides_know(spark):
    schema = "node_id string, timestamp int, is_blocked boolean, is_starved boolean"
    verdicts = spark.createDataFrame([("a", 1, True, False), ("a", 2, True, False), ("a", 3, False, True)], schema)
    record = spark.createDataFrame([("a", 1, True, None), ("a", 2, False, False), ("b", 1, True, True)], schema)
    assert sorted(map(tuple, gr.state_agreement(verdicts, record).collect())) == [
        ("a", "BLOCKED", 2, 1, 1, 0, 0), ("a", "STARVED", 1, 0, 0, 0, 1)]


def test_rule_texts_are_not_shuffled_per_instant(spark, capsys):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rules = spark.createDataFrame([(r, "v_a", kind, "v_a", "m", "NUMERIC", "GT", "1", None, formula, "long", "short", "d", start, end, i)
                                   for i, (r, kind, formula) in enumerate([("r1", "BLOCKED", "r1 and not r2"), ("r2", "BLOCKED", "r2"),
                                                                           ("r3", "STARVED", "r2 and r3")])], NODE_RULES)
    readings = spark.createDataFrame([(start, "v_a", "m", "5", 1), (dt.datetime(2024, 1, 2), "v_a", "m", "0", 2)], METRIC_READINGS)
    links = spark.createDataFrame([("v", "v_a", "v_b", 1, 1, 1)],
                                  "use_case_id string, parent_node_id string, child_node_id string, is_parent_active int, "
                                  "is_child_active int, edge_seq long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        states = bp._Rules(rules, readings, links).states()
        states.explain("formatted")
        found = sorted((r.timestamp.day, r.node_id, r.is_blocked, r.is_starved) for r in states.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [(1, "v_a", False, True), (1, "v_b", False, False), (2, "v_a", False, False), (2, "v_b", False, False)]
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*timestamp", capsys.readouterr().out)
    assert moved and not any(text in columns for columns in moved for text in ("truth_value", "min_value", "operator"))


def test_formulas_may_name_more_rules_than_a_word_has_bits(spark):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    names = [f"r{i}" for i in range(150)]
    # The first rule is inactive by the second day; then the formula of the next one counts.
    formulas = [" or ".join(names[1:100]), " or ".join(names[100:])] + names[2:]
    rules = spark.createDataFrame([(r, "v_a", "STARVED", "v_a", f"m{i}", "NUMERIC", "GT", "1", None, formula, "long", "short", "d", start,
                                    end if i else dt.datetime(2024, 1, 2), i) for i, (r, formula) in enumerate(zip(names, formulas))], NODE_RULES)
    days = [(1, "m99"), (1, "m149"), (2, "m99"), (3, "m149"), (4, "m100"), (5, "m0")]
    readings = spark.createDataFrame([(dt.datetime(2024, 1, day), "v_a", m, "5", i) for i, (day, m) in enumerate(days)], METRIC_READINGS)
    links = spark.createDataFrame([("v", "v_a", "v_b", 1, 1, 1)],
                                  "use_case_id string, parent_node_id string, child_node_id string, is_parent_active int, "
                                  "is_child_active int, edge_seq long")
    states = bp._Rules(rules, readings, links).states().where("node_id = 'v_a'").collect()
    assert {r.timestamp.day: r.is_starved for r in states} == {1: True, 2: False, 3: True, 4: True, 5: False}


def test_instants_are_dealt_over_all_cores(spark, sf01):
    dealt = bp._load(spark, sf01).moments.rdd.getNumPartitions()
    assert dealt >= spark.sparkContext.defaultParallelism
