"""Which messages a stream with an event-time watermark drops as too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import epoch_millis_to_ts, parse_iso_utc
from millrace.operators.telemetry import decode_topic
from millrace.streaming.operators import dedup_stream, drop_late


def late_heart_rate(messages: DataFrame, landed: DataFrame, folder: str, delay: str = "30 seconds") -> DataFrame:
    """Heart-rate messages that deduplication with a watermark of ``delay`` would lose.

    ``messages`` is the message log as a stream, ``landed`` the same log as a table. The stream
    runs until it has read all that has landed, and what passed its watermark is written to
    ``folder``; the messages missing from there are returned. Which ones are late depends on how
    the log is cut into micro-batches, since the watermark moves on between them.
    """
    def decoded(log: DataFrame) -> DataFrame:
        return (decode_topic(log, "bpm").withColumn("event_time", parse_iso_utc("time"))
                .where("event_time IS NOT NULL").drop("time"))

    # With one stateful step only, rows can be held against the newest watermark; by default
    # Spark takes that of the micro-batch before, to suit plans with several such steps.
    conf, several = landed.sparkSession.conf, "spark.sql.streaming.statefulOperator.allowMultiple"
    identity = ["partition", "offset"]
    passed = dedup_stream(drop_late(decoded(messages), "event_time", delay), identity, "event_time").select(*identity)
    before = conf.get(several)
    conf.set(several, "false")
    try:
        stream = (passed.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
                  .trigger(availableNow=True).start(f"{folder}/passed"))
    finally:
        conf.set(several, before)
    stream.awaitTermination()
    kept = landed.sparkSession.read.schema(passed.schema).parquet(f"{folder}/passed")
    return decoded(landed).dropDuplicates(identity).join(kept, identity, "left_anti").select(
        *identity, "device_id", "event_time", epoch_millis_to_ts("delivered_ms").alias("delivered"), "heartrate")
