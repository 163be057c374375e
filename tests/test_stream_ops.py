"""Stream operators on a file stream fed in two steps."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from millrace.streaming.operators import dedup_stream, finalized_aggregate

SCHEMA = "k string, t timestamp, v double"
T0 = dt.datetime(2024, 1, 1)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_dedup_and_final_aggregates(spark):
    root = tempfile.mkdtemp(prefix="millrace-stream-")
    src = f"{root}/in"
    # Readings invented for the test; the second step repeats one row and adds later ones.
    spark.createDataFrame([("a", _at(0), 1.0), ("a", _at(0), 1.0), ("b", _at(1), 2.0)], SCHEMA) \
        .write.mode("append").parquet(src)
    stream = spark.readStream.schema(spark.createDataFrame([], SCHEMA).schema).parquet(src)
    uniq = dedup_stream(stream, ["k", "t"])
    q1 = uniq.writeStream.format("memory").queryName("dedup_out").option(
        "checkpointLocation", f"{root}/ck1").start()
    agg = finalized_aggregate(stream, ["k"], "t", [F.sum("v").alias("s")], "10 minutes")
    q2 = agg.writeStream.format("memory").outputMode("append").queryName("final_out").option(
        "checkpointLocation", f"{root}/ck2").start()
    q1.processAllAvailable()
    q2.processAllAvailable()
    spark.createDataFrame([("a", _at(0), 1.0), ("c", _at(60), 3.0)], SCHEMA).write.mode("append").parquet(src)
    q1.processAllAvailable()
    q2.processAllAvailable()
    assert spark.table("dedup_out").count() == 3
    final = {(r.k, r.s) for r in spark.table("final_out").collect()}
    assert ("c", 3.0) not in final            # still inside the watermark
    assert ("b", 2.0) in final
    q1.stop()
    q2.stop()
