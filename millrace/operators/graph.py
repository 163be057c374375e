"""Graph analytics over node states: neighbour conditions, inactive nodes and paths.

Edges and paths are configuration-sized and broadcast (after a size check);
node states are fact-sized and never leave their partitions except through
joins and aggregations keyed by instant.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import use_case_of, utc_date
from millrace.functions.sizing import bounded_broadcast
from millrace.operators.rules import HELD_TYPE

CLASSES = ("notblocked_notstarved", "blocked", "starved", "blocked_starved")


def chain_edges(links: DataFrame, use_case_id: str) -> DataFrame:
    """One use case's edges with the leading ``<use case>_`` removed from both ends."""
    prefix = f"{use_case_id}_"

    def strip(c: str) -> Column:
        return F.when(F.col(c).startswith(prefix),
                      F.substring(F.col(c), len(prefix) + 1, 1 << 30)).otherwise(F.col(c)).alias(c)

    return links.where(F.col("use_case_id") == F.lit(use_case_id)).select(
        strip("parent_node_id"), strip("child_node_id"), "is_parent_active", "is_child_active",
        "edge_seq")


def _edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("parent_node_id").alias("parent"),
                        F.col("child_node_id").alias("child")).distinct()


def _condition(n: Column, yes: Column, no: Column) -> Column:
    return (F.when((n > 0) & (yes == n), F.lit("all"))
            .when((n > 0) & (no == n), F.lit("none"))
            .when((yes >= 1) & (no >= 1), F.lit("some")))


def neighbour_frame(status: DataFrame, links: DataFrame) -> DataFrame:
    """Status rows with the counts and conditions of their parents and children.

    Each status row sends its ``is_blocked`` to its children and its
    ``is_starved`` to its parents (a broadcast join with the edges); one
    aggregation per (node, instant) then counts true and false messages.
    """
    edges = bounded_broadcast(_edges(links))
    s = status.select("node_id", "timestamp", "is_blocked", "is_starved")
    down = s.join(edges, s.node_id == edges.parent).select(
        F.col("child").alias("node_id"), "timestamp", F.lit(True).alias("from_parent"),
        F.col("is_blocked").alias("flag"))
    up = s.join(edges, s.node_id == edges.child).select(
        F.col("parent").alias("node_id"), "timestamp", F.lit(False).alias("from_parent"),
        F.col("is_starved").alias("flag"))
    fp, flag = F.col("from_parent"), F.col("flag")
    counts = down.unionByName(up).groupBy("node_id", "timestamp").agg(
        F.count_if(fp & flag.eqNullSafe(True)).alias("pt"),
        F.count_if(fp & flag.eqNullSafe(False)).alias("pf"),
        F.count_if(~fp & flag.eqNullSafe(True)).alias("ct"),
        F.count_if(~fp & flag.eqNullSafe(False)).alias("cf"))
    e = _edges(links)
    degree = (e.groupBy(F.col("child").alias("node_id")).agg(F.count(F.lit(1)).alias("n_parents"))
              .join(e.groupBy(F.col("parent").alias("node_id")).agg(F.count(F.lit(1)).alias("n_children")),
                    "node_id", "full"))
    j = status.join(counts, ["node_id", "timestamp"], "left").join(
        bounded_broadcast(degree), "node_id", "left")
    npar = F.coalesce(F.col("n_parents"), F.lit(0)).cast("long")
    nchi = F.coalesce(F.col("n_children"), F.lit(0)).cast("long")
    z = F.lit(0)
    return j.select(
        "node_id", "timestamp", "is_deferred_bottleneck", npar.alias("n_parents"),
        _condition(npar, F.coalesce("pt", z), F.coalesce("pf", z)).alias("parents_blocked"),
        nchi.alias("n_children"),
        _condition(nchi, F.coalesce("ct", z), F.coalesce("cf", z)).alias("children_starved"))


def neighbour_states(status: DataFrame, links: DataFrame) -> DataFrame:
    return neighbour_frame(status, links).drop("is_deferred_bottleneck")


def _class_flags(frame: DataFrame) -> list[Column]:
    p, c = F.col("parents_blocked"), F.col("children_starved")
    source = F.col("n_parents") == 0
    sink = F.col("n_children") == 0
    inner = ~source & ~sink

    nbns = inner & (p == "none") & (c == "none")
    blocked = (source & ~sink) | (p == "some") | (inner & (p == "all") & (c == "none"))
    starved = (sink & ~source) | (c == "some") | (inner & (c == "all") & (p == "none"))
    bs = inner & (p == "all") & (c == "all")
    return [F.coalesce(x, F.lit(False)).cast("int").alias(n)
            for x, n in zip((nbns, blocked, starved, bs), CLASSES)]


def classify_bottlenecks(frame: DataFrame) -> DataFrame:
    """Neighbour class flags of each flagged deferred bottleneck."""
    flagged = frame.where(F.col("is_deferred_bottleneck") == 1)
    return flagged.select("node_id", "timestamp", *_class_flags(flagged))


def daily_bottleneck_counts(frame: DataFrame) -> DataFrame:
    """Per UTC day and node: hours flagged deferred and hours in each neighbour class."""
    flagged = F.col("is_deferred_bottleneck") == 1
    flags = _class_flags(frame)
    cols = [F.when(flagged, f).otherwise(F.lit(0)).alias(n) for f, n in zip(flags, CLASSES)]
    rows = frame.select(utc_date("timestamp").alias("date"), "node_id", "is_deferred_bottleneck", *cols)
    return rows.groupBy("date", "node_id").agg(
        F.sum("is_deferred_bottleneck").cast("long").alias("deferred"),
        *[F.sum(n).cast("long").alias(n) for n in CLASSES])


def inactive_mapping(edge_rows: list) -> list[tuple]:
    """Where each overwritten flag of an inactive node comes from, derived once from the edges.

    Edges apply in ``edge_seq`` order, first those with an inactive parent,
    then those with an inactive child; each write is a constant or the
    negation of a neighbour's current flag, so every final flag is a constant
    or one input flag, possibly negated.  Returns rows
    ``(node, flag, source_node, source_flag, negate, constant)``.
    """
    state: dict[tuple[str, str], tuple] = {}

    def current(node: str, flag: str) -> tuple:
        return state.get((node, flag), ("var", node, flag, False))

    def negate(v: tuple) -> tuple:
        return ("const", not v[1]) if v[0] == "const" else ("var", v[1], v[2], not v[3])

    ordered = sorted(edge_rows, key=lambda r: r["edge_seq"])
    for r in ordered:
        if r["is_parent_active"] == 0:
            state[(r["parent_node_id"], "is_starved")] = ("const", False)
            state[(r["parent_node_id"], "is_blocked")] = negate(current(r["child_node_id"], "is_starved"))
    for r in ordered:
        if r["is_child_active"] == 0:
            state[(r["child_node_id"], "is_blocked")] = ("const", False)
            state[(r["child_node_id"], "is_starved")] = negate(current(r["parent_node_id"], "is_blocked"))
    out = []
    for (node, flag), v in sorted(state.items()):
        if v[0] == "const":
            out.append((node, flag, None, None, False, v[1]))
        else:
            out.append((node, flag, v[1], v[2], v[3], None))
    return out


EMIT_SCHEMA = ("source string, node_id string, flag string, source_flag string, "
               "negate boolean, constant boolean")


def emit_table(edge_rows: list) -> list[tuple]:
    """For every graph node and flag, which node's row supplies its resolved value.

    Rows ``(source, node_id, flag, source_flag, negate, constant)``: a flag
    untouched by the edges comes from the node itself, a constant is emitted
    by the node itself, and a derived flag by the neighbour it copies.
    """
    mapping = {(n, f): (src, sf, neg, const) for n, f, src, sf, neg, const in inactive_mapping(edge_rows)}
    nodes = sorted({r["parent_node_id"] for r in edge_rows} | {r["child_node_id"] for r in edge_rows})
    out = []
    for n in nodes:
        for f in ("is_blocked", "is_starved"):
            src, sf, neg, const = mapping.get((n, f), (n, f, False, None))
            if const is not None:
                out.append((n, n, f, None, False, const))
            else:
                out.append((src, n, f, sf, neg, None))
    return out


def resolve_inactive(states: DataFrame, links: DataFrame) -> DataFrame:
    """Overwrite the states of inactive nodes from their neighbours, edges in listed order.

    What each node takes from where is worked out once per use case. One join sends each
    state row's flags to the nodes that take them (itself included), and one aggregation
    per (instant, node) collects the two resolved flags: a single shuffle of the states.
    """
    def emit_rows(edges: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(emit_table(edges.to_dict("records")), columns=[f.split()[0] for f in EMIT_SCHEMA.split(", ")])

    edges = links.select("use_case_id", "parent_node_id", "child_node_id", "is_parent_active", "is_child_active", "edge_seq")
    emit = bounded_broadcast(edges.groupBy("use_case_id").applyInPandas(emit_rows, EMIT_SCHEMA))
    sent = states.withColumnRenamed("node_id", "source").join(emit, "source")
    picked = F.when(F.col("source_flag") == "is_blocked", F.col("is_blocked")).otherwise(F.col("is_starved"))
    value = F.coalesce(F.col("constant"), F.when(F.col("negate"), ~picked).otherwise(picked))
    return sent.groupBy("timestamp", "node_id").agg(
        F.max(F.when(F.col("flag") == "is_blocked", value)).alias("is_blocked"),
        F.max(F.when(F.col("flag") == "is_starved", value)).alias("is_starved"))


def path_positions(paths: DataFrame) -> DataFrame:
    """(path_id, path_weight, position, node_id) for every path of two or more nodes."""
    multi = paths.where(F.size("path_array") >= 2)
    return multi.select("path_id", "path_weight",
                        F.posexplode("path_array").alias("position", "node_id"))


def path_states(resolved: DataFrame, paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolved states laid out along each path; nodes on no path keep one row without path.

    ``nodes`` are the graph's nodes (``use_case_id``, ``node_id``), which all have a state at every
    instant. A path may name others: their positions are filled at the instants of the path's use
    case, as neither blocked nor starved. So that this takes no further shuffle of the states, each
    place is sent by one node: its own, or for an unknown one the first node of the use case.
    """
    places = path_positions(paths).withColumn("use_case_id", use_case_of("path_id"))
    known = nodes.select("use_case_id", "node_id", F.lit(True).alias("known"))
    senders = nodes.groupBy("use_case_id").agg(F.min("node_id").alias("first_node"))
    places = places.join(known, ["use_case_id", "node_id"], "full").join(senders, "use_case_id")
    places = places.select("path_id", "path_weight", "position", "node_id", F.coalesce("known", F.lit(False)).alias("known"),
                           F.when(F.col("known"), F.col("node_id")).otherwise(F.col("first_node")).alias("sender"))
    states = resolved.withColumnRenamed("node_id", "sender").join(bounded_broadcast(places), "sender")
    return states.select("timestamp", "path_id", "path_weight", F.col("position").cast("int"), "node_id",
                         (F.col("known") & F.col("is_blocked")).alias("is_blocked"),
                         (F.col("known") & F.col("is_starved")).alias("is_starved"))


def _path_window() -> Window:
    return Window.partitionBy("timestamp", "path_id").orderBy("position")


def path_pressure(states_on_paths: DataFrame) -> DataFrame:
    """Clear blocking explained by a starved next node; mark starving / blocking neighbours."""
    w = _path_window()
    rows = states_on_paths.where(F.col("path_id").isNotNull())
    next_starved = F.coalesce(F.lead("is_starved").over(w), F.lit(False))
    x = rows.withColumn("starving_downstream", next_starved) \
        .withColumn("is_blocked", F.coalesce(F.col("is_blocked"), F.lit(False))
                    & ~F.col("starving_downstream"))
    return x.withColumn("blocking_upstream", F.coalesce(F.lag("is_blocked").over(w), F.lit(False)))


def with_bottleneck(pressure: DataFrame) -> DataFrame:
    """is_bottleneck: the most downstream candidate per instant and path."""
    cand = ((F.col("starving_downstream") & ~F.coalesce(F.col("is_starved"), F.lit(False)))
            | (F.col("blocking_upstream") & ~F.col("is_blocked")))
    last = F.max(F.when(cand, F.col("position"))).over(
        Window.partitionBy("timestamp", "path_id"))
    return pressure.withColumn("is_bottleneck", F.coalesce(cand & (F.col("position") == last),
                                                           F.lit(False)))


def attach_evidence(rows: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add each row's own STARVED and BLOCKED held-rule lists (``__sh``, ``__bh``).

    Done before the path windows so that the windows and this join do not need
    two different shuffles of the path rows.
    """
    ev = evidence.groupBy("timestamp", "node_id").agg(
        F.first(F.when(F.col("rule_type") == "STARVED", F.col("held")), ignorenulls=True).alias("__sh"),
        F.first(F.when(F.col("rule_type") == "BLOCKED", F.col("held")), ignorenulls=True).alias("__bh"))
    return rows.join(ev, ["timestamp", "node_id"], "left")


def reasons_from_evidence(pressure: DataFrame) -> DataFrame:
    """bottleneck_desc: next node's STARVED held rules, then previous node's BLOCKED held rules.

    ``pressure`` must carry the columns added by :func:`attach_evidence`.
    """
    w = _path_window()
    empty = F.array().cast(HELD_TYPE)
    desc = F.concat(
        F.when(F.col("starving_downstream"), F.coalesce(F.lead("__sh").over(w), empty)).otherwise(empty),
        F.when(F.col("blocking_upstream"), F.coalesce(F.lag("__bh").over(w), empty)).otherwise(empty))
    return pressure.withColumn("bottleneck_desc", desc).drop("__sh", "__bh")


def with_reasons(pressure: DataFrame, evidence: DataFrame) -> DataFrame:
    """bottleneck_desc for rows that already have their pressure flags."""
    return reasons_from_evidence(attach_evidence(pressure, evidence))


def detect_bottlenecks(states_on_paths: DataFrame, evidence: DataFrame) -> DataFrame:
    """Bottleneck of every path at every instant, with pressure states and reasons."""
    paths = attach_evidence(states_on_paths.where(F.col("path_id").isNotNull()), evidence)
    on_path = reasons_from_evidence(with_bottleneck(path_pressure(paths)))
    off_path = states_on_paths.where(F.col("path_id").isNull()).select(
        "timestamp", "path_id", "path_weight", "position", "node_id", "is_blocked", "is_starved",
        F.lit(False).alias("starving_downstream"), F.lit(False).alias("blocking_upstream"),
        F.lit(False).alias("is_bottleneck"), F.array().cast(HELD_TYPE).alias("bottleneck_desc"))
    cols = off_path.columns
    return on_path.select(*cols).unionByName(off_path)


def daily_path_bottlenecks(found: DataFrame) -> DataFrame:
    """Instants and bottleneck instants per `date`, path and position, with the main reason.

    The main reason is the short description given at most bottleneck instants, the first
    in code point order among equals, and null where none was given.
    """
    place = ["date", "path_id", "position", "node_id"]
    found = found.where("path_id IS NOT NULL")
    counts = found.groupBy(*place).agg(F.count("*").alias("instants"),
                                       F.count_if("is_bottleneck").alias("bottleneck_instants"))
    reasons = (found.where("is_bottleneck")
               .select(*place, F.explode(F.array_distinct("bottleneck_desc.short_rule_desc")).alias("reason"))
               .where("reason IS NOT NULL").groupBy(*place, "reason").agg(F.count("*").alias("times"))
               .groupBy(*place).agg(F.min_by("reason", F.struct(-F.col("times"), "reason")).alias("main_reason")))
    return counts.join(reasons, place, "left")


def state_agreement(states: DataFrame, status: DataFrame) -> DataFrame:
    """How often the rules' verdict on a node agrees with its recorded status, per kind of state.

    Instants found on one side only, and null recorded flags, are not compared.
    """
    recorded = status.select("node_id", "timestamp", F.col("is_blocked").alias("was_blocked"),
                             F.col("is_starved").alias("was_starved"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("rule_type"), F.col(verdict).alias("verdict"), F.col(record).alias("record"))
                      for kind, verdict, record in (("BLOCKED", "is_blocked", "was_blocked"), ("STARVED", "is_starved", "was_starved"))])
    pairs = states.join(recorded, ["node_id", "timestamp"]).select("node_id", F.inline(kinds)).where("record IS NOT NULL")
    return pairs.groupBy("node_id", "rule_type").agg(
        F.count("*").alias("compared"), F.count_if(F.expr("verdict AND record")).alias("both_true"),
        F.count_if(F.expr("verdict AND NOT record")).alias("rules_only"), F.count_if(F.expr("NOT verdict AND record")).alias("record_only"),
        F.count_if(F.expr("NOT verdict AND NOT record")).alias("both_false"))


def bottleneck_episodes(instants: DataFrame) -> DataFrame:
    """Longest runs of successive instants at which the same node limits a path.

    ``instants`` has one row per path and instant: ``position``, ``node_id`` and ``reasons`` of its
    bottleneck, null where it has none. An hour without readings is no instant and ends nothing.
    """
    path = Window.partitionBy("path_id")
    in_order = path.orderBy("timestamp")
    starts = ~F.col("position").eqNullSafe(F.lag("position").over(in_order))
    runs = (instants.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
            .withColumn("latest", F.max("timestamp").over(path)).where("position IS NOT NULL"))
    return runs.groupBy("path_id", "run", "position", "node_id", "latest").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.count("*").alias("instants"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons")).select(
        "path_id", "position", "node_id", "start_time", "end_time", "instants", "reasons",
        (F.col("end_time") == F.col("latest")).alias("is_open"))
