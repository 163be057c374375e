"""The late-message report against the watermarks that follow from the landed files."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from millrace.session import new_work_dir
from millrace.sources import landing
from millrace.sources.tables import ENVELOPES
from millrace.streaming.lateness import late_heart_rate


def test_rows_behind_the_watermark_are_reported(spark):
    # Made-up heart-rate messages in ten files: delivery is mostly on time, sometimes hours late.
    rng = random.Random(7)
    folder = new_work_dir(spark, "late").removeprefix("file:")
    os.makedirs(f"{folder}/log")
    rows, late, latest = [], set(), None
    for file in range(10):
        events = [1_704_067_200 + 3600 * file + 12 * i - (rng.randint(60, 9000) if rng.random() < 0.1 else 0) for i in range(300)]
        offsets = range(300 * file, 300 * file + 300)
        if latest:
            late |= {o for o, e in zip(offsets, events) if e < latest - 30}
        latest = max(events + [latest or 0])
        new = [("5", json.dumps({"device_id": 5, "heartrate": 80.0, "time": dt.datetime.fromtimestamp(
            e, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")}), "bpm", 0, o, e * 1000) for o, e in zip(offsets, events)]
        rows += new + new[:5]
        path = f"{folder}/log/{file}.json"
        with open(path, "w") as f:
            f.writelines(json.dumps(dict(zip(ENVELOPES.fieldNames(), r))) + "\n" for r in new + new[:5])
        os.utime(path, (1_704_067_200 + file, 1_704_067_200 + file))
    stream = landing.ingest_json(spark, f"{folder}/log", ENVELOPES, files_per_trigger=1)
    found = late_heart_rate(stream, spark.createDataFrame(rows, ENVELOPES), f"{folder}/out", "30 seconds")
    assert late and sorted(r.offset for r in found.collect()) == sorted(late)
