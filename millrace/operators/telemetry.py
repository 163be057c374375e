"""Telemetry operators: decode the message log and build the clean and summary tables.

Every function takes and returns DataFrames and works the same on a whole
table or on one micro-batch.  Aggregations that pick one row per key use
``min_by``/``max_by`` over an explicit ordering, so they are deterministic,
partially aggregated before the shuffle, and indifferent to redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import (age_band, epoch_seconds_to_ts, flag_valid,
                                        parse_iso_utc, parse_us_date, utc_date,
                                        whole_seconds)
from millrace.operators.intervals import bucketed_interval_join

USER_INFO_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("update_type", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("dob", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("street_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.IntegerType()),
    ])),
])

WORKOUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("workout_id", T.IntegerType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("action", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
])

BPM_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("heartrate", T.DoubleType()),
])

# Payload schema and the fields a message must carry, per known topic.
TOPICS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "user_info": (USER_INFO_SCHEMA, ("user_id", "update_type", "timestamp")),
    "workout": (WORKOUT_SCHEMA, ("user_id", "timestamp")),
    "bpm": (BPM_SCHEMA, ("device_id", "time")),
}

# Profile change types that count; 'delete' and anything else are ignored.
COUNTED_UPDATES = ("new", "update")

SESSION_KEY = ("user_id", "workout_id", "session_id")

# Offsets below 2**40 per log partition keep (partition, offset) order in one long.
OFFSET_BITS = 40


def delivery_order(partition: str = "partition", offset: str = "offset") -> Column:
    """(partition, offset) as one long with the same order, so picks stay hash-aggregatable."""
    return F.shiftleft(F.col(partition), OFFSET_BITS) + F.col(offset)
DEFAULT_AS_OF = "2025-01-01"


def _looks_like_object(value: Column) -> Column:
    trimmed = F.btrim(value)
    return trimmed.startswith("{") & trimmed.endswith("}")


def _valid_payloads(topic: str) -> Column:
    """A one-element array holding the decoded payload when it is valid, else empty.

    The payload is parsed exactly once per message: the checks run on the
    parsed struct inside ``filter``, so the optimizer cannot split them into
    separate per-field parses pushed below the projection.  It is read as the only
    element of a list, so a second object or other text behind it makes it invalid.
    """
    schema, required = TOPICS[topic]
    shaped = _looks_like_object(F.col("value"))

    def valid(objects: Column) -> Column:
        ok = shaped & (F.size(objects) == 1)
        for field in required:
            ok = ok & F.get(objects, F.lit(0))[field].isNotNull()
        return F.coalesce(ok, F.lit(False))

    listed = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    return F.flatten(F.filter(F.array(F.from_json(listed, T.ArrayType(schema))), valid))


def decode_topic(envelopes: DataFrame, topic: str) -> DataFrame:
    """Decoded payloads of one topic with delivery coordinates; bad payloads are dropped."""
    msgs = envelopes.where(F.col("topic") == F.lit(topic))
    return (msgs.select(F.explode(_valid_payloads(topic)).alias("p"), "partition", "offset",
                        F.col("timestamp").alias("delivered_ms"))
            .select("p.*", "partition", "offset", "delivered_ms"))


def bad_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a known-topic message that cannot be decoded."""
    parts = [
        envelopes.where(F.col("topic") == F.lit(topic))
        .where(F.size(_valid_payloads(topic)) == 0)
        .select("topic", "partition", "offset", "key", "value")
        for topic in TOPICS
    ]
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    return (bad.groupBy("topic", "partition", "offset")
            .agg(F.first("key").alias("key"), F.first("value").alias("value")))


def enrich_calendar(envelopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the UTC delivery ``date`` and its ``week_part``; both null outside the calendar.

    The calendar has one row per date, a size fixed by its span, so it is broadcast.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("__cal_date"), F.col("week_part")))
    day = utc_date(F.timestamp_millis(F.col("timestamp")))
    joined = envelopes.withColumn("__day", day).join(cal, F.col("__day") == F.col("__cal_date"), "left")
    return joined.withColumn("date", F.col("__cal_date")).drop("__day", "__cal_date")


def earliest_registrations(registrations: DataFrame) -> DataFrame:
    """One row per user: the registration with the earliest time (null last), then smallest device."""
    ts = F.col("registration_timestamp")
    picked = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(F.struct("device_id", "mac_address", "registration_timestamp"),
                 F.struct(ts.isNull(), ts, F.col("device_id"))).alias("r"))
    return picked.select(
        "user_id", "r.device_id", "r.mac_address",
        epoch_seconds_to_ts(F.col("r.registration_timestamp")).alias("registration_timestamp"))


def gym_visits(logins: DataFrame) -> DataFrame:
    """One row per (mac_address, gym, login) visit with the longest known logout.

    logout = greatest non-null logout later than login, else greatest non-null
    logout, else null, so repeats and earlier corrections never shorten a visit.
    """
    keyed = logins.where(F.col("mac_address").isNotNull() & F.col("gym").isNotNull()
                         & F.col("login").isNotNull())
    visits = keyed.groupBy("mac_address", "gym", "login").agg(
        F.coalesce(F.max(F.when(F.col("logout") > F.col("login"), F.col("logout"))),
                   F.max("logout")).alias("logout"))
    return visits.select("mac_address", "gym",
                         epoch_seconds_to_ts("login").alias("login"),
                         epoch_seconds_to_ts("logout").alias("logout"))


def latest_profiles(envelopes: DataFrame) -> DataFrame:
    """Newest counted (new or update) profile message per user; deletes remove nothing."""
    msgs = decode_topic(envelopes, "user_info").where(F.col("update_type").isin(*COUNTED_UPDATES))
    newest = msgs.groupBy("user_id").agg(
        F.max_by(F.struct("dob", "sex", "gender", "first_name", "last_name", "address",
                          "timestamp"),
                 F.struct("timestamp", "partition", "offset")).alias("p"))
    return newest.select(
        "user_id",
        parse_us_date("p.dob").alias("dob"),
        "p.sex", "p.gender", "p.first_name", "p.last_name",
        F.col("p.address.street_address").alias("street_address"),
        F.col("p.address.city").alias("city"),
        F.col("p.address.state").alias("state"),
        F.col("p.address.zip").alias("zip"),
        epoch_seconds_to_ts("p.timestamp").alias("updated"))


def workout_events(envelopes: DataFrame) -> DataFrame:
    """One workout start/stop event per (user_id, time); the first delivered copy wins."""
    msgs = decode_topic(envelopes, "workout").withColumn("time", epoch_seconds_to_ts("timestamp"))
    events = msgs.groupBy("user_id", "time").agg(
        F.min_by(F.struct("workout_id", "action", "session_id"),
                 F.struct("partition", "offset")).alias("e"))
    return events.select("user_id", "e.workout_id", "time", "e.action", "e.session_id")


def heart_rate_readings(envelopes: DataFrame) -> DataFrame:
    """One reading per (device_id, time); non-positive readings are kept but flagged invalid."""
    msgs = (decode_topic(envelopes, "bpm")
            .withColumn("time", parse_iso_utc("time"))
            .where(F.col("time").isNotNull()))
    readings = msgs.groupBy("device_id", "time").agg(
        F.min_by("heartrate", delivery_order()).alias("heartrate"))
    return readings.select("device_id", "time", "heartrate",
                           flag_valid("heartrate").alias("valid"))


def user_bins(profiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Demographic dimension: age band at ``as_of``, gender, city and state per user."""
    return profiles.select("user_id",
                           age_band("dob", F.to_date(F.lit(as_of))).alias("age"),
                           "gender", "city", "state")


def completed_sessions(workouts: DataFrame, max_hours: int = 3) -> DataFrame:
    """Pair start and stop events of one session: stop at or after start, under ``max_hours``.

    One row per session key: the earliest start, then the earliest stop.
    """
    starts = workouts.where(F.col("action") == "start").select(
        *SESSION_KEY, F.col("time").alias("start_time"))
    stops = workouts.where(F.col("action") == "stop").select(
        *SESSION_KEY, F.col("time").alias("end_time"))
    horizon = F.make_dt_interval(F.lit(0), F.lit(max_hours))
    pairs = starts.join(stops, list(SESSION_KEY), "inner").where(
        (F.col("end_time") >= F.col("start_time"))
        & (F.col("end_time") < F.col("start_time") + horizon))
    first = pairs.groupBy(*SESSION_KEY).agg(F.min(F.struct("start_time", "end_time")).alias("s"))
    return first.select(*SESSION_KEY, "s.start_time", "s.end_time")


def session_readings(sessions: DataFrame, users: DataFrame, readings: DataFrame,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Valid readings of the session owner's device with start_time < time <= end_time.

    Sessions reach the device through ``users`` (inner).  A reading inside two
    overlapping sessions appears in each.  The join is bucketed by hour so one
    busy device never lands in a single task.
    """
    owned = sessions.join(
        users.select("user_id", "device_id"),
        "user_id", "inner")
    valid = readings.where(F.col("valid")).select("device_id", "time", "heartrate")
    cond = (F.col("time") > F.col("start_time")) & (F.col("time") <= F.col("end_time"))
    joined = bucketed_interval_join(owned, valid, ["device_id"], "start_time", "end_time",
                                    "time", cond, bucket_seconds)
    return joined.select(*SESSION_KEY, "start_time", "end_time", "time", "heartrate")


def session_heart_rates(session_rows: DataFrame) -> DataFrame:
    """Heart-rate min, mean, max and non-null count per session, with its start and end."""
    return session_rows.groupBy(*SESSION_KEY, "start_time", "end_time").agg(
        F.min("heartrate").alias("min_bpm"), F.avg("heartrate").alias("avg_bpm"),
        F.max("heartrate").alias("max_bpm"), F.count("heartrate").alias("num_recordings"))


def with_demographics(stats: DataFrame, bins: DataFrame) -> DataFrame:
    """Heart-rate statistics of the sessions whose user has demographics, with these."""
    joined = stats.withColumn("user_id", F.col("user_id").cast("long")).join(bins, "user_id", "inner")
    return joined.select("workout_id", "session_id", "user_id", "age", "gender", "city", "state",
                         "min_bpm", "avg_bpm", "max_bpm", "num_recordings")


def gym_busy_hours(visits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Members present per gym, week part and hour of day: mean and peak over the calendar's dates.

    A member (a MAC address, ignoring case) is present in every UTC hour that a visit
    overlaps, once however many visits fall in it. Visits that do not end after they
    begin are no presence, and hours outside the calendar are left out. Every gym has a
    row for each week part and hour; dates without visits count as 0.
    """
    hour = lambda micros: F.floor(micros / F.lit(3_600_000_000))
    present = (visits.where("logout > login").select("gym", F.lower("mac_address").alias("member"), F.explode(
        F.sequence(hour(F.unix_micros("login")), hour(F.unix_micros("logout") - 1))).alias("at")).distinct()
        .groupBy("gym", "at").agg(F.count("*").alias("members"))
        .withColumn("date", F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int"))))
    days = calendar.select("date", "week_part")
    busy = (present.join(days, "date").groupBy("gym", "week_part", F.pmod("at", F.lit(24)).cast("int").alias("hour"))
            .agg(F.sum("members").alias("total"), F.max("members").alias("peak")))
    parts = {r[0]: r[1] for r in days.groupBy("week_part").count().collect()}
    dates = F.create_map(*[F.lit(x) for part in parts.items() for x in part]).cast("map<string,long>")
    grid = (visits.select("gym").distinct().select("gym", F.explode(dates).alias("week_part", "dates"))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return grid.join(busy, ["gym", "week_part", "hour"], "left").select(
        "gym", "week_part", "hour", (F.coalesce("total", F.lit(0)) / F.col("dates")).alias("avg_members"),
        F.coalesce("peak", F.lit(0)).alias("peak_members"))


def visit_summary(visits: DataFrame, sessions: DataFrame, users: DataFrame,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Each completed session that started inside a gym visit of the user's MAC address.

    minutes are whole-second differences / 60, rounded half up to 2 decimals.
    """
    owned = sessions.join(
        users.select("user_id", "mac_address"),
        "user_id", "inner")
    cond = (F.col("start_time") >= F.col("login")) & (F.col("start_time") <= F.col("logout"))
    joined = bucketed_interval_join(visits, owned, ["mac_address"], "login", "logout",
                                    "start_time", cond, bucket_seconds)

    def minutes(a: str, b: str) -> Column:
        return F.round((whole_seconds(b) - whole_seconds(a)) / F.lit(60.0), 2)

    return joined.select(
        utc_date("login").alias("date"), "gym", "mac_address", "workout_id", "session_id",
        minutes("login", "logout").alias("minutes_in_gym"),
        minutes("start_time", "end_time").alias("minutes_exercising"))


def ordered_visit_summary(summary: DataFrame) -> DataFrame:
    """The visit summary in report order: date, gym, MAC address, session."""
    return summary.orderBy("date", "gym", "mac_address", "session_id")


def landing_counts(registrations: DataFrame, logins: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Row counts per landed source, and per envelope topic exactly as stored."""
    regs = registrations.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("registrations").alias("source"), "row_count")
    logs = logins.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("gym_logins").alias("source"), "row_count")
    topics = envelopes.groupBy(F.col("topic").alias("source")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return regs.unionByName(logs).unionByName(topics)
