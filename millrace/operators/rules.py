"""Rule tables evaluated against readings for every instant at once.

A rule compares one typed reading of an evaluation node with its bounds;
a node's verdict for a state (BLOCKED or STARVED) is the boolean formula of
its first active rule of that type, over the truths of the rules at that
instant.  Rules are configuration: they are broadcast, and formulas of one
form share one Spark expression - never evaluated as Python per row.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import use_case_of
from millrace.functions.sizing import bounded_broadcast

log = logging.getLogger(__name__)

# Value types and operators a rule may use (compared exactly, case-sensitive).
DATA_TYPES = ("NUMERIC", "SET", "TEXT")
ORDER_OPS = ("RANGE", "GTE", "LTE", "GT", "LT", "EQUAL", "NOT EQUAL")
TEXT_OPS = ("STARTS_WITH", "NOT STARTS_WITH", "ENDS_WITH", "NOT ENDS_WITH", "CONTAINS",
            "NOT CONTAINS")
SET_OPS = ("IN", "NOT IN")
ALL_OPS = ORDER_OPS + TEXT_OPS + SET_OPS
STATE_TYPES = ("BLOCKED", "STARVED")

HELD_TYPE = "array<struct<rule_id:string,long_rule_desc:string,short_rule_desc:string>>"


NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _num(c: Column) -> Column:
    """The number a text holds between blanks, else null; suffixes and hex forms are no numbers."""
    text = F.btrim(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule and problem: unknown data_type, unknown operator, operator not
    allowed for type, non-numeric bound.  An unknown type hides the other problems."""
    dt, op = F.col("data_type"), F.col("operator")
    unknown_type = F.coalesce(~dt.isin(*DATA_TYPES), F.lit(True))
    unknown_op = F.coalesce(~op.isin(*ALL_OPS), F.lit(True))
    not_allowed = ~unknown_op & (
        ((dt == "NUMERIC") & ~op.isin(*ORDER_OPS)) | ((dt == "SET") & ~op.isin(*SET_OPS)))
    non_numeric = (dt == "NUMERIC") & (
        _num(F.col("min_value")).isNull()
        | (F.coalesce(op == "RANGE", F.lit(False)) & _num(F.col("max_value")).isNull()))
    problems = F.when(unknown_type, F.array(F.lit("unknown data_type"))).otherwise(
        F.filter(F.array(F.when(unknown_op, F.lit("unknown operator")),
                         F.when(not_allowed, F.lit("operator not allowed for type")),
                         F.when(non_numeric, F.lit("non-numeric bound"))),
                 lambda p: p.isNotNull()))
    return rules.select("rule_id", F.explode(problems).alias("problem"))


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules without any validation problem."""
    return rules.join(validate_rules(rules).select("rule_id").distinct(), "rule_id", "left_anti")


def instants(readings: DataFrame) -> DataFrame:
    """Distinct reading timestamps per use case.

    They are few and small, but each is joined with all rules and nodes of its use case. They are
    therefore dealt over all cores; by size alone a handful of tasks would get them.
    """
    found = readings.select(use_case_of("node_id").alias("use_case_id"), "timestamp").distinct()
    return found.repartition(4 * found.sparkSession.sparkContext.defaultParallelism, "use_case_id", "timestamp")


def active_rules(moments: DataFrame, rules: DataFrame) -> DataFrame:
    """Instants paired with the rules of their use case active at that instant.

    The rule table is broadcast (size-checked), so the range condition is
    evaluated map-side with no shuffle of the instants.
    """
    r = bounded_broadcast(rules.select("rule_id", use_case_of("node").alias("use_case_id"),
                                       "active_window_start", "active_window_end"))
    paired = moments.join(r, "use_case_id").where(
        (F.col("active_window_start") <= F.col("timestamp"))
        & (F.col("timestamp") < F.col("active_window_end")))
    return paired.select("use_case_id", "timestamp", "rule_id")


def first_readings(readings: DataFrame) -> DataFrame:
    """The smallest-seq reading per instant, node and metric."""
    return readings.groupBy("timestamp", "node_id", "metric_id").agg(
        F.min_by("metric_value", "seq").alias("value"))


def _compare(value: Column, lo: Column, hi: Column, op: Column) -> Column:
    """Ordered comparison of value with the bounds (RANGE uses both, the rest only lo)."""
    return (F.when(op == "RANGE", (value >= lo) & (value <= hi))
            .when(op == "GTE", value >= lo).when(op == "LTE", value <= lo)
            .when(op == "GT", value > lo).when(op == "LT", value < lo)
            .when(op == "EQUAL", value == lo).when(op == "NOT EQUAL", value != lo))


def rule_truths(active: DataFrame, rules: DataFrame, readings: DataFrame) -> DataFrame:
    """Truth of every active, valid rule at every instant against its first reading.

    Active rules meet the readings with no more than their names; what else the rule table
    says is added afterwards, so that its texts are not shuffled once per instant.
    """
    good = valid_rules(rules)
    sought = bounded_broadcast(good.select("rule_id", "evaluation_node", "metric_id"))
    told = bounded_broadcast(good.select(
        "rule_id", "data_type", "operator", "min_value", "max_value", "node", "rule_type", "rule_seq", "truth_value",
        use_case_of("node").alias("use_case_id")))
    bound = active.select("timestamp", "rule_id").join(sought, "rule_id")
    firsts = first_readings(readings).withColumnRenamed("node_id", "evaluation_node")
    j = (bound.join(firsts, ["timestamp", "evaluation_node", "metric_id"], "left")
         .select("timestamp", "rule_id", "value").join(told, "rule_id"))
    v, lo, hi, op, dt = (F.col("value"), F.col("min_value"), F.col("max_value"), F.col("operator"),
                         F.col("data_type"))
    v_num = _num(v)
    bad = (dt == "NUMERIC") & v.isNotNull() & v_num.isNull()
    numeric = _compare(v_num, _num(lo), _num(hi), op)
    text = (_compare(v, lo, hi, op)
            .when(op == "STARTS_WITH", v.startswith(lo)).when(op == "NOT STARTS_WITH", ~v.startswith(lo))
            .when(op == "ENDS_WITH", v.endswith(lo)).when(op == "NOT ENDS_WITH", ~v.endswith(lo))
            .when(op == "CONTAINS", v.contains(lo)).when(op == "NOT CONTAINS", ~v.contains(lo))
            .when(op == "IN", lo.contains(v)).when(op == "NOT IN", ~lo.contains(v)))
    items = F.split(F.btrim(lo), ";")
    in_set = F.array_contains(items, v)
    sets = F.when(op == "IN", in_set).when(op == "NOT IN", ~in_set)
    result = F.when(dt == "NUMERIC", numeric).when(dt == "TEXT", text).when(dt == "SET", sets)
    missing = v.isNull() | bad
    truth = F.when(missing, F.lit(False)).otherwise(F.coalesce(result, F.lit(False)))
    return j.select("timestamp", "rule_id", "value", truth.alias("truth"),
                    bad.alias("bad_reading"), "use_case_id", "node", "rule_type", "rule_seq",
                    "truth_value")


TRUTH_COLUMNS = ("timestamp", "rule_id", "value", "truth", "bad_reading")


TOKEN = r"[()]|[A-Za-z0-9_.\-]+"
WORDS = ("(", ")", "and", "or", "not", "True", "False")


def with_shape(rules: DataFrame) -> DataFrame:
    """Add `operands`, the rule ids in `truth_value`, and `shape`, the formula with the ids
    replaced by their places in that list, so that formulas of one form share a shape.

    The shape of a text with other characters than a formula's is null.
    """
    tokens = F.regexp_extract_all("truth_value", F.lit(TOKEN), F.lit(0))
    placed = F.transform("__tokens", lambda t: F.when(t.isin(*WORDS), t).otherwise(
        F.concat(F.lit("#"), F.array_position("operands", t))))
    plain = F.btrim(F.regexp_replace("truth_value", TOKEN, ""), F.lit(" \t\r\n")) == ""
    return (rules.withColumn("__tokens", tokens)
            .withColumn("operands", F.array_distinct(F.filter("__tokens", lambda t: ~t.isin(*WORDS))))
            .withColumn("shape", F.when(plain, F.array_join(placed, " "))).drop("__tokens"))


def is_formula(shape: str) -> bool:
    """Whether a shape is well formed: operands joined by `and` and `or`, each with `not` or parentheses."""
    text, before = re.sub(r"#\d+|True|False", "x", shape), None
    while text != before:
        before, text = text, re.sub(r"not x|\( x \)|x (?:and|or) x", "x", text)
    return text == "x"


MAPPED = "coalesce(try_element_at({truths}, {place}L), false)"
# Truths of operands are the bits of 64-bit words. Three numbers below 2 million name a rule of a node.
WORD_BITS = 64
NUMBER_BITS = 21


def evaluate_shapes(shape: Column, truths: str, shapes: list[str], operand: str = MAPPED) -> Column:
    """Boolean value of a column of shapes, given the map `truths` from operand places to truths.

    `operand` is the SQL for the truth at a `{place}`, for `truths` of another type than a map.
    `not` binds tighter than `and`, and `and` tighter than `or`. An operand without a
    truth is false, as is a malformed formula or one that is not among `shapes`.
    """
    value = F.when(F.lit(False), F.lit(False))
    for known in shapes:
        if is_formula(known):
            sql = re.sub(r"#(\d+)", lambda place: operand.format(truths=truths, place=place[1]), known)
            value = value.when(shape == known, F.expr(sql))
        else:
            log.warning("rule formulas of the form %r are malformed and count as false", known)
    return F.coalesce(value, F.lit(False))


def graph_nodes(links: DataFrame) -> DataFrame:
    """Distinct (use_case_id, node_id) over both ends of every edge."""
    ends = links.select("use_case_id", F.explode(F.array("parent_node_id", "child_node_id"))
                        .alias("node_id"))
    return ends.distinct()


def node_states(moments: DataFrame, truths: DataFrame, rules: DataFrame,
                links: DataFrame) -> DataFrame:
    """Blocked/starved verdict per instant and graph node; starved wins when both hold.

    ``truths`` is the output of :func:`rule_truths`. Each true rule goes only to the rules whose
    formula names it, and each active one to itself at place 0. One aggregation per instant and
    node then holds all that the formula of the node's first active rule of each type needs.

    All of it fits in numbers, so rows are combined before they are shuffled. A rule is one number:
    its rank among the node's rules of that type, where its operands begin and its shape. The
    operands of all these rules are the bits of a few words.
    """
    in_order = Window.partitionBy("node", "rule_type").orderBy("rule_seq", "truth_value", "rule_id")
    formulas = (with_shape(valid_rules(rules).where(F.col("rule_type").isin(*STATE_TYPES)))
                .withColumn("rank", F.row_number().over(in_order))
                .withColumn("end", F.sum(F.coalesce(F.size("operands"), F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("start", F.col("end") - F.size("operands")))
    shapes, bits = formulas.agg(F.sort_array(F.collect_set("shape")), F.max("end")).first()
    words = range((bits or 0) // WORD_BITS + 1)
    known = F.array(*map(F.lit, shapes)).cast("array<string>")
    number = F.coalesce(F.array_position(known, F.col("shape")), F.lit(0))
    formulas = formulas.select(
        use_case_of("node").alias("use_case_id"), F.col("node").alias("node_id"), (F.col("rule_type") == "STARVED").alias("starved"),
        (F.shiftleft(F.col("rank").cast("long"), 2 * NUMBER_BITS) + F.shiftleft("start", NUMBER_BITS) + number).alias("rule"),
        "start", F.posexplode(F.concat(F.array("rule_id"), "operands")).alias("place", "rule_id"))
    formulas = formulas.withColumn("bit", F.col("start") + F.col("place") - 1).drop("start")
    sent = truths.select("use_case_id", "timestamp", "rule_id", "truth").join(
        bounded_broadcast(formulas), ["use_case_id", "rule_id"]).where("place = 0 OR truth")
    entry = ["starved", "place", "rule", "bit"]
    rows = sent.select("use_case_id", "timestamp", "node_id", *entry, F.lit(False).alias("in_graph"))
    grid = moments.join(bounded_broadcast(graph_nodes(links)), "use_case_id").select(
        "use_case_id", "timestamp", "node_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in entry],
        F.lit(True).alias("in_graph"))

    def held(state: str) -> list[Column]:
        """The first active rule of a type, and the words that hold its operands."""
        own = F.col("starved") == F.lit(state == "starved")
        return [F.min(F.when(own & (F.col("place") == 0), F.col("rule"))).alias(state)] + [
            F.bit_or(F.when(own & (F.col("place") > 0) & (F.floor(F.col("bit") / WORD_BITS) == word),
                            F.expr(f"shiftleft(1L, CAST(bit % {WORD_BITS} AS INT))"))).alias(f"{state}_{word}") for word in words]

    def verdict(state: str) -> Column:
        shape = F.get(known, (F.col(state) % (1 << NUMBER_BITS)).cast("int") - 1)
        bit = f"(shiftright({state}, {NUMBER_BITS}) % {1 << NUMBER_BITS} + {{place}} - 1)"
        operand = f"coalesce(getbit({{truths}}[CAST({bit} DIV {WORD_BITS} AS INT)], CAST({bit} % {WORD_BITS} AS INT)) = 1, false)"
        return evaluate_shapes(shape, f"array({', '.join(f'{state}_{word}' for word in words)})", shapes, operand)

    nodes = (rows.union(grid).groupBy("use_case_id", "timestamp", "node_id")
             .agg(F.bool_or("in_graph").alias("in_graph"), *held("blocked"), *held("starved")).where("in_graph"))
    found = nodes.select("timestamp", "node_id", verdict("blocked").alias("b"), verdict("starved").alias("is_starved"))
    return found.select("timestamp", "node_id", (F.col("b") & ~F.col("is_starved")).alias("is_blocked"), "is_starved")


def rule_evidence(truths: DataFrame, rules: DataFrame) -> DataFrame:
    """Per instant, node and state: each active rule's truth, operator, value and bounds,
    the formula of the first rule, and the rules that held, in rule order."""
    attrs = bounded_broadcast(rules.select(
        "rule_id", "node", "rule_type", "operator", "min_value", "max_value", "truth_value",
        "rule_explanation", "short_rule_desc", "rule_seq"))
    j = truths.join(attrs, "rule_id")
    bounds = F.concat(F.col("min_value"), F.lit(";"), F.coalesce(F.col("max_value"), F.lit("")))
    held = F.when(F.col("truth"), F.struct("rule_seq", "rule_id", "rule_explanation",
                                           "short_rule_desc"))
    g = j.groupBy("timestamp", F.col("node").alias("node_id"), "rule_type").agg(
        F.min_by("truth_value", "rule_seq").alias("formula"),
        F.map_from_entries(F.collect_list(F.struct("rule_id", "truth"))).alias("truths"),
        F.map_from_entries(F.collect_list(F.struct("rule_id", "operator"))).alias("operators"),
        F.map_from_entries(F.collect_list(F.struct("rule_id", "value"))).alias("values"),
        F.map_from_entries(F.collect_list(F.struct("rule_id", bounds.alias("b")))).alias("bounds"),
        F.array_sort(F.collect_list(held)).alias("__held"))
    held_list = F.transform("__held", lambda h: F.struct(
        h["rule_id"].alias("rule_id"), h["rule_explanation"].alias("long_rule_desc"),
        h["short_rule_desc"].alias("short_rule_desc")))
    return g.select("timestamp", "node_id", "rule_type", "formula", "truths", "operators", "values",
                    "bounds", held_list.cast(HELD_TYPE).alias("held"))
