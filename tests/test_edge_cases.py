"""Rules at the edge of what messages, numbers and flows may hold, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from millrace.functions.columns import epoch_seconds_to_ts, parse_iso_utc
from millrace.operators import flow, rules, telemetry


def test_only_one_whole_json_object_is_a_message(spark):
    good = '{"device_id": 1, "time": "2024-01-01T00:00:00Z", "heartrate": 60.0}'
    values = [good, f" {good} ", f"{good} {good}", f"{good}, {good}", f"{good} junk}}", good[:-1], "[]", None]
    log = spark.createDataFrame([("1", v, "bpm", 0, i, 0) for i, v in enumerate(values)],
                                "key string, value string, topic string, partition long, offset long, timestamp long")
    assert sorted(r.offset for r in telemetry.decode_topic(log, "bpm").collect()) == [0, 1]
    assert sorted(r.offset for r in telemetry.bad_messages(log).collect()) == [2, 3, 4, 5, 6, 7]


def test_times_without_a_zone_are_utc_and_keep_their_fraction(spark):
    row = spark.range(1).select(
        F.unix_micros(parse_iso_utc(F.lit("2024-01-01T00:00:00"))).alias("a"),
        F.unix_micros(parse_iso_utc(F.lit("2024-01-01T01:00:00+01:00"))).alias("b"),
        parse_iso_utc(F.lit("2024-01-01")).alias("c"),
        F.unix_micros(epoch_seconds_to_ts(F.lit(1.000251))).alias("d")).first()
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert (row.a, row.b, row.c, row.d) == (start, start, None, 1_000_251)


def test_numbers_with_suffixes_are_text(spark):
    texts = ["12d", "0x1p3", "1f", " 1.5 ", "-2e3", ".5", "7.", "", "n/a", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(rules._num(F.col("t"))).collect()]
    assert found == [None, None, None, 1.5, -2000.0, 0.5, 7.0, None, None, None]


def test_no_throughput_outside_the_domain(spark):
    def day(index, stock, ratio):
        values = [("pit", "unconstrained", 10.0), ("plant", "unconstrained", 10.0), ("port", "unconstrained", 10.0),
                  ("pit", "ratio", ratio), ("plant", "ratio", 1.0), ("rom_pad", "stp_size", stock), ("yard", "stp_size", 0.0)]
        return [(index, f"vc1_{n}", a, v) for n, a, v in values]

    daily = spark.createDataFrame(day(0, 500.0, 1.0) + day(1, 5.0, 1.0) + day(2, 5.0, 0.0),
                                  "index long, node_id string, attr_name string, attr_value double")
    nodes = spark.createDataFrame([("vc1_rom_pad", "Stockpile", "vc1", 100.0), ("vc1_yard", "Stockpile", "vc1", 100.0)],
                                  "node_id string, node_type string, use_case_id string, capacity_tons double")
    rows = {r["index"]: r for r in flow.feasible_throughput(daily, nodes).collect()}
    assert rows[0].in_domain and (rows[0].p1, rows[0].p2, rows[0].p3) == (10.0, 10.0, 10.0)
    for i in (1, 2):  # a stock above its limit, a yield of zero
        assert not rows[i].in_domain
        assert {v for k, v in rows[i].asDict().items() if k not in ("use_case_id", "index", "in_domain")} == {None}


def test_user_ids_beyond_the_integer_range_do_no_harm(spark):
    users = spark.createDataFrame([(1, 5, "A"), (1 << 40, 6, "B")], "user_id long, device_id long, mac_address string")
    at = dt.datetime(2024, 1, 1, 12)
    sessions = spark.createDataFrame([(1, 1, 1, at, at + dt.timedelta(hours=1))],
                                     "user_id int, workout_id int, session_id int, start_time timestamp, end_time timestamp")
    readings = spark.createDataFrame([(5, at + dt.timedelta(minutes=1), 60.0, True)],
                                     "device_id long, time timestamp, heartrate double, valid boolean")
    assert telemetry.session_readings(sessions, users, readings).count() == 1
