"""A current list of what limits each path, since when and why, as readings arrive.

Three streams follow one another: readings are stored, the instants they belong to are judged
anew with all readings known for them, and the episodes of paths that changed are rebuilt. Only
differences are written, so late readings make stored episodes grow, split, join or vanish.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import use_case_of
from millrace.operators.graph import bottleneck_episodes
from millrace.operators.merge import merge_sync
from millrace.plans.bottlenecks import bottlenecks_of
from millrace.sources.tables import METRIC_READINGS
from millrace.streaming import changelog as cl


def _columns(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*f) for f in fields])


TEXTS = T.ArrayType(T.StringType())
INSTANTS = _columns(("path_id", T.StringType()), ("timestamp", T.TimestampType()), ("position", T.IntegerType()),
                    ("node_id", T.StringType()), ("reasons", TEXTS))
EPISODES = _columns(("path_id", T.StringType()), ("position", T.IntegerType()), ("node_id", T.StringType()),
                    ("start_time", T.TimestampType()), ("end_time", T.TimestampType()), ("instants", T.LongType()),
                    ("reasons", TEXTS), ("is_open", T.BooleanType()))
TABLES: dict[str, tuple[T.StructType, Sequence[str]]] = {
    "readings": (METRIC_READINGS, ()), "instants": (INSTANTS, ("path_id", "timestamp")),
    "episodes": (EPISODES, ("path_id", "start_time"))}


@dataclass
class BottleneckWatch:
    """Keeps bottleneck episodes in a workspace folder, under one rule table and one graph."""

    spark: SparkSession
    workspace: str
    rules: DataFrame
    links: DataFrame
    paths: DataFrame

    def _path(self, name: str) -> str:
        return f"{self.workspace}/tables/{name}"

    def _current(self, name: str) -> DataFrame:
        schema, keys = TABLES[name]
        return cl.current(self.spark, self._path(name), schema, keys)

    def _follow(self, name: str, source: DataFrame, build: Callable[[DataFrame], DataFrame]) -> None:
        """Write what ``build`` makes of each new part of ``source`` to a table, until all is read."""
        def write(batch: DataFrame, batch_id: int) -> None:
            if not cl.is_published(self.spark, self._path(name), batch_id):
                cl.publish(self.spark, build(batch), self._path(name), batch_id)

        (source.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.workspace}/checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    def _instants(self, arrived: DataFrame) -> DataFrame:
        """What changes at the instants that got new readings."""
        touched = arrived.select(use_case_of("node_id").alias("use_case_id"), "timestamp").distinct()

        def of_touched(rows: DataFrame, owner: str) -> DataFrame:
            own = rows.withColumn("use_case_id", use_case_of(owner))
            return own.join(touched, ["use_case_id", "timestamp"], "left_semi").drop("use_case_id")

        found = bottlenecks_of(of_touched(self._current("readings"), "node_id"), self.rules, self.links, self.paths)
        limiting = F.struct("position", "node_id", F.array_distinct(F.filter(
            "bottleneck_desc.short_rule_desc", lambda reason: reason.isNotNull())).alias("reasons"))
        found = (found.where("path_id IS NOT NULL").groupBy("path_id", "timestamp")
                 .agg(F.first(F.when(F.col("is_bottleneck"), limiting), ignorenulls=True).alias("at"))
                 .select("path_id", "timestamp", "at.position", "at.node_id", "at.reasons"))
        return merge_sync(of_touched(self._current("instants"), "path_id"), found, TABLES["instants"][1])

    def _episodes(self, changed: DataFrame) -> DataFrame:
        """What changes in the episodes of the paths whose instants changed."""
        paths = changed.select("path_id").distinct()
        stored, instants = (self._current(n).join(paths, "path_id", "left_semi") for n in ("episodes", "instants"))
        return merge_sync(stored, bottleneck_episodes(instants), TABLES["episodes"][1])

    def run_once(self, readings: DataFrame) -> None:
        """Take in all that a stream of readings holds by now, and bring the episodes up to date."""
        for name, (schema, _) in TABLES.items():
            cl.create(self.spark, self._path(name), schema)
        feed = lambda name: cl.read_changes(self.spark, self._path(name), TABLES[name][0])
        self._follow("readings", readings, lambda batch: batch)
        self._follow("instants", feed("readings"), self._instants)
        self._follow("episodes", feed("instants"), self._episodes)

    def episodes(self) -> DataFrame:
        """All episodes as of now."""
        return self._current("episodes")
