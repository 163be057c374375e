"""Accounts for every landed row after a run, so that no loss goes unseen."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.checks import check_counts, check_tables
from millrace.sources.tables import GYM_LOGINS, REGISTRATIONS
from millrace.streaming.pipeline import REPORTED, TelemetryPipeline

log = logging.getLogger(__name__)

CLEAN_TABLE_OF = {"registrations": "users", "gym_logins": "gym_logs", "user_info": "user_profile",
                  "workout": "workouts", "bpm": "heart_rate"}


def _landed(rows: DataFrame, source: Column, identity: list[str]) -> DataFrame:
    """Rows per source, and how many of them repeat an earlier one."""
    counted = rows.groupBy(source.alias("source")).agg(
        F.count("*").alias("landed"), F.count_distinct(F.struct(*identity)).alias("different"))
    return counted.select("source", "landed", (F.col("landed") - F.col("different")).alias("repeated"))


def reconcile_landing(pipeline: TelemetryPipeline, expected: Mapping[str, int] | None = None) -> DataFrame:
    """What became of the landed rows: one row per file source and per message topic.

    ``repeated`` rows are copies of an earlier one, ``rejected`` ones are quarantined, ``kept``
    ones stand in the ``clean_table``; the rest was ``absorbed``: superseded or merged into
    another row. Raises when the registered database lacks a table; logs every source whose
    number of landed rows differs from ``expected``.
    """
    if not pipeline.database:
        raise RuntimeError("register the pipeline's database first")
    missing = [r[0] for r in check_tables(pipeline.spark, pipeline.database, [*REPORTED, "gym_summary"]).collect()]
    if missing:
        raise RuntimeError(f"database {pipeline.database} lacks {', '.join(missing)}")
    landed = (_landed(pipeline.current("registered_users_bz"), F.lit("registrations"), REGISTRATIONS.fieldNames())
              .unionByName(_landed(pipeline.current("gym_logins_bz"), F.lit("gym_logins"), GYM_LOGINS.fieldNames()))
              .unionByName(_landed(pipeline.current("kafka_multiplex_bz"), F.col("topic"), ["partition", "offset"])))
    rejected = pipeline.current("quarantine").groupBy(F.col("topic").alias("source")).agg(F.count("*").alias("rejected"))
    clean = [pipeline.current(table).agg(F.count("*").alias("kept")).select(
        F.lit(source).alias("source"), F.lit(table).alias("clean_table"), "kept") for source, table in CLEAN_TABLE_OF.items()]
    kept = clean[0]
    for rows in clean[1:]:
        kept = kept.unionByName(rows)
    report = landed.join(rejected, "source", "left").join(kept, "source", "left").fillna(0, ["rejected", "kept"])
    report = report.select("source", "clean_table", "landed", "repeated", "rejected", "kept",
                           (F.col("landed") - F.col("repeated") - F.col("rejected") - F.col("kept")).alias("absorbed"))
    if expected:
        rows = (pipeline.current("registered_users_bz").select(F.lit("registrations").alias("source"))
                .union(pipeline.current("gym_logins_bz").select(F.lit("gym_logins")))
                .union(pipeline.current("kafka_multiplex_bz").select("topic")))
        checks = {source: (f"source = '{source}'", count) for source, count in expected.items()}
        for wrong in check_counts(rows, checks).where("NOT ok").collect():
            log.warning("%s: %d rows landed, %d expected", wrong.check, wrong.actual, wrong.expected)
    return report
