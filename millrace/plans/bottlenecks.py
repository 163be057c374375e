"""Rule, neighbour and path jobs over a folder of tables.

Each job takes ``(spark, root)`` where ``root`` holds ``node_rules``,
``metric_readings``, ``node_links``, ``graph_paths`` and ``node_status``.
All instants of all use cases are evaluated in one plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from millrace.functions.columns import utc_date
from millrace.operators import graph as gr
from millrace.operators import rules as ru
from millrace.session import new_work_dir
from millrace.sources.tables import read_table

log = logging.getLogger(__name__)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_rules")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_readings")


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_links")


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    return ru.validate_rules(_rules(spark, root))


class _Rules:
    """The shared pieces of rule evaluation, built once per job so that every
    branch of a composed plan reuses the same exchanges."""

    def __init__(self, rules: DataFrame, readings: DataFrame, links: DataFrame):
        self.rules, self.readings, self.links = rules, readings, links
        self.moments = ru.instants(self.readings)
        self.active = ru.active_rules(self.moments, self.rules)
        self.truths = ru.rule_truths(self.active, self.rules, self.readings)

    def states(self) -> DataFrame:
        return ru.node_states(self.moments, self.truths, self.rules, self.links)

    def evidence(self) -> DataFrame:
        return ru.rule_evidence(self.truths.select(*ru.TRUTH_COLUMNS), self.rules)


def _load(spark: SparkSession, root: str) -> _Rules:
    return _Rules(_rules(spark, root), _readings(spark, root), _links(spark, root))


def active_rules(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).active


def rule_truths(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).truths.select(*ru.TRUTH_COLUMNS)


def node_states(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).states()


def rule_evidence(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).evidence()


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return ru.graph_nodes(_links(spark, root))


def chain_edges(spark: SparkSession, root: str, use_case_id: str | None = None) -> DataFrame:
    """One use case's edges without the use-case prefix; the first use case when not named."""
    links = _links(spark, root)
    if use_case_id is None:
        use_case_id = links.agg(F.min("use_case_id")).first()[0]
    return gr.chain_edges(links, use_case_id)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_status")


def neighbour_states(spark: SparkSession, root: str) -> DataFrame:
    return gr.neighbour_states(_status(spark, root), _links(spark, root))


def classify_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    return gr.classify_bottlenecks(gr.neighbour_frame(_status(spark, root), _links(spark, root)))


def daily_bottleneck_counts(spark: SparkSession, root: str) -> DataFrame:
    return gr.daily_bottleneck_counts(gr.neighbour_frame(_status(spark, root), _links(spark, root)))


def state_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the rule table's verdict on each node agrees with its recorded status."""
    return gr.state_agreement(node_states(spark, root), _status(spark, root))


def _resolved(r: _Rules) -> DataFrame:
    return gr.resolve_inactive(r.states(), r.links)


def _on_paths(r: _Rules, paths: DataFrame) -> DataFrame:
    return gr.path_states(_resolved(r), paths, ru.graph_nodes(r.links))


def _paths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_paths")


def resolve_inactive(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(_load(spark, root)).select("timestamp", "node_id", "is_blocked",
                                                        "is_starved")


def path_states(spark: SparkSession, root: str) -> DataFrame:
    return _on_paths(_load(spark, root), _paths(spark, root))


def path_pressure(spark: SparkSession, root: str) -> DataFrame:
    return gr.path_pressure(path_states(spark, root)).select(
        "timestamp", "path_id", "position", "node_id", "is_blocked", "is_starved",
        "starving_downstream", "blocking_upstream")


def path_bottleneck(spark: SparkSession, root: str) -> DataFrame:
    return gr.with_bottleneck(gr.path_pressure(path_states(spark, root))).select(
        "timestamp", "path_id", "position", "node_id", "is_bottleneck")


def bottleneck_reasons(spark: SparkSession, root: str) -> DataFrame:
    r = _load(spark, root)
    rows = gr.attach_evidence(_on_paths(r, _paths(spark, root)).where("path_id IS NOT NULL"), r.evidence())
    return gr.reasons_from_evidence(gr.path_pressure(rows)) \
        .select("timestamp", "path_id", "position", "node_id", "bottleneck_desc")


def report_rule_problems(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Log and return the rule-table problems (rules with a problem count as false)."""
    problems = [(r.rule_id, r.problem) for r in validate_rules(spark, root).collect()]
    for rule_id, problem in problems:
        log.warning("rule %s: %s", rule_id, problem)
    return problems


def detect_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Bottleneck of every path at every instant, from readings, rules, edges and paths."""
    report_rule_problems(spark, root)
    return bottlenecks_of(_readings(spark, root), _rules(spark, root), _links(spark, root), _paths(spark, root))


def bottlenecks_of(readings: DataFrame, rules: DataFrame, links: DataFrame, paths: DataFrame) -> DataFrame:
    """Bottleneck of every path at every instant of the given readings."""
    r = _Rules(rules, readings, links)
    return gr.detect_bottlenecks(_on_paths(r, paths), r.evidence())


def write_bottlenecks(df: DataFrame, path: str) -> None:
    """Write detected bottlenecks by UTC day; days that `df` has replace those stored, others stay."""
    (df.withColumn("date", utc_date("timestamp")).repartition("date", F.pmod(F.hash("path_id", "timestamp"), F.lit(16)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def read_bottlenecks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored bottlenecks with their UTC `date`; `schema` is that of the detected rows."""
    return spark.read.schema(StructType([*schema.fields, StructField("date", DateType())])).parquet(path)


def daily_path_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """How many hours a day each node limited each path, and the reason given most often.

    The bottlenecks of every instant are stored first. The newest day, which may have been
    incomplete when it was first stored, is then run again and replaced on its own.
    """
    found, folder = detect_bottlenecks(spark, root), new_work_dir(spark, "bottlenecks")
    write_bottlenecks(found, folder)
    stored = read_bottlenecks(spark, folder, found.schema)
    newest = stored.agg(F.max("date")).first()[0]
    if newest:
        write_bottlenecks(found.where(utc_date("timestamp") == F.lit(newest)), folder)
    return gr.daily_path_bottlenecks(read_bottlenecks(spark, folder, found.schema))
