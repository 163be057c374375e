"""Telemetry jobs over a folder of tables: clean tables, summaries and checks.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
input (``registrations``, ``gym_logins``, ``envelopes``, ``date_lookup``) and
returns a lazy DataFrame.  The streaming pipeline applies the same operators
to micro-batches; these batch jobs give the result a full run converges to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import telemetry as tel
from millrace.functions.sizing import spread
from millrace.operators.checks import diff_tables
from millrace.sources.tables import read_table


def _envelopes(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    env = read_table(spark, root, "envelopes", ["key", "value", "topic", "partition", "offset",
                                                "timestamp"])
    return spread(env.where(F.col("topic") == topic) if topic else env)


def users(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered user with the device and MAC of the earliest registration."""
    return tel.earliest_registrations(read_table(spark, root, "registrations"))


def gym_logs(spark: SparkSession, root: str) -> DataFrame:
    """Gym visits keyed by MAC address, gym and login with the longest known logout."""
    return tel.gym_visits(read_table(spark, root, "gym_logins"))


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Newest new-or-update profile per user."""
    return tel.latest_profiles(_envelopes(spark, root, "user_info"))


def workouts(spark: SparkSession, root: str) -> DataFrame:
    """Workout start and stop events, one per user and event time."""
    return tel.workout_events(_envelopes(spark, root, "workout"))


def heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate readings per device and time with a validity flag."""
    return tel.heart_rate_readings(_envelopes(spark, root, "bpm"))


def user_bins(spark: SparkSession, root: str, as_of: str = tel.DEFAULT_AS_OF) -> DataFrame:
    """Age band, gender, city and state per profile user."""
    return tel.user_bins(user_profile(spark, root), as_of)


def completed_workouts(spark: SparkSession, root: str) -> DataFrame:
    """Start/stop pairs of one session lasting under three hours."""
    return tel.completed_sessions(workouts(spark, root))


def workout_bpm(spark: SparkSession, root: str) -> DataFrame:
    """Valid heart-rate readings of the user's device inside each completed session."""
    return tel.session_readings(completed_workouts(spark, root), users(spark, root),
                                heart_rate(spark, root))


def workout_bpm_stats(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate statistics per completed session, for users with and without a profile."""
    return tel.session_heart_rates(workout_bpm(spark, root))


def gym_busy_hours(spark: SparkSession, root: str) -> DataFrame:
    """How many members each gym holds per hour of day, on weekdays and at weekends."""
    return tel.gym_busy_hours(gym_logs(spark, root), read_table(spark, root, "date_lookup"))


def workout_bpm_summary(spark: SparkSession, root: str,
                        as_of: str = tel.DEFAULT_AS_OF) -> DataFrame:
    """Heart-rate statistics per completed session with the user's demographics."""
    return tel.with_demographics(workout_bpm_stats(spark, root), user_bins(spark, root, as_of))


def gym_summary(spark: SparkSession, root: str) -> DataFrame:
    """Completed sessions inside gym visits, in report order."""
    summary = tel.visit_summary(gym_logs(spark, root), completed_workouts(spark, root),
                                users(spark, root))
    return tel.ordered_visit_summary(summary)


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed source and per message topic."""
    return tel.landing_counts(read_table(spark, root, "registrations", ["user_id"]),
                              read_table(spark, root, "gym_logins", ["gym"]),
                              read_table(spark, root, "envelopes", ["topic"]))


def quarantine_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Known-topic messages whose payload cannot be decoded."""
    env = _envelopes(spark, root).where(F.col("topic").isin(*tel.TOPICS))
    return tel.bad_messages(env)


def diff_gym_summary(spark: SparkSession, root: str, expected: DataFrame) -> DataFrame:
    """Rows whose count differs between the visit summary and ``expected``."""
    return diff_tables(gym_summary(spark, root), expected)
