"""Start the telemetry application over from nothing."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from millrace.streaming.catalog import drop_database
from millrace.streaming.pipeline import TelemetryPipeline


def reset_database(spark: SparkSession, pipeline: TelemetryPipeline, landing: str) -> TelemetryPipeline:
    """Stop the pipeline, drop its database, and return a pipeline on an empty workspace
    that reads the new landing folder ``landing``.

    Tables and checkpoints live in generation folders: the fresh pipeline gets a
    new generation next to the old one, so it begins with empty tables and no
    checkpoint.  Old generations and landed files are left in place for the
    operator to archive or delete; this job never deletes data.
    """
    pipeline.stop()
    if pipeline.database:
        drop_database(spark, pipeline.database)
    parent = pipeline.workspace.rstrip("/").rsplit("/", 1)[0]
    fresh = replace(pipeline, landing=landing, workspace=f"{parent}/generation-{uuid.uuid4().hex[:12]}",
                    queries=[], database=None)
    fresh.create_tables()
    return fresh
