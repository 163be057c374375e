"""Reference SQL (DuckDB dialect) for the telemetry jobs, used to test them.

Each constant computes, over views named after the input tables, the same
table as the job of the same name in ``millrace.plans.telemetry``.  Times are
naive UTC timestamps.
"""

USERS_SQL = """
SELECT user_id, device_id, mac_address,
       epoch_ms(CAST(round(registration_timestamp * 1000) AS BIGINT)) AS registration_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY registration_timestamp ASC NULLS LAST, device_id ASC) AS rn
      FROM registrations WHERE user_id IS NOT NULL) r
WHERE rn = 1
"""

GYM_LOGS_SQL = """
SELECT mac_address, gym,
       epoch_ms(CAST(round(login * 1000) AS BIGINT)) AS login,
       epoch_ms(CAST(round(coalesce(max(logout) FILTER (WHERE logout > login), max(logout)) * 1000)
                AS BIGINT)) AS logout
FROM gym_logins
WHERE mac_address IS NOT NULL AND gym IS NOT NULL AND login IS NOT NULL
GROUP BY mac_address, gym, login
"""

_OBJECT = "json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')"

_PROFILE_MESSAGES = f"""
SELECT TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(value, '$.update_type') AS update_type,
       TRY_CAST(json_extract_string(value, '$.timestamp') AS DOUBLE) AS ts,
       json_extract_string(value, '$.dob') AS dob,
       json_extract_string(value, '$.sex') AS sex,
       json_extract_string(value, '$.gender') AS gender,
       json_extract_string(value, '$.first_name') AS first_name,
       json_extract_string(value, '$.last_name') AS last_name,
       json_extract_string(value, '$.address.street_address') AS street_address,
       json_extract_string(value, '$.address.city') AS city,
       json_extract_string(value, '$.address.state') AS state,
       TRY_CAST(json_extract_string(value, '$.address.zip') AS INTEGER) AS zip,
       "partition" AS p, "offset" AS o
FROM envelopes WHERE topic = 'user_info' AND {_OBJECT}
"""

USER_PROFILE_SQL = f"""
SELECT user_id,
       CASE WHEN regexp_full_match(dob, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS dob,
       sex, gender, first_name, last_name, street_address, city, state, zip,
       epoch_ms(CAST(round(ts * 1000) AS BIGINT)) AS updated
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, p DESC, o DESC) AS rn
      FROM ({_PROFILE_MESSAGES}) m
      WHERE user_id IS NOT NULL AND update_type IS NOT NULL AND ts IS NOT NULL
        AND update_type IN ('new', 'update')) r
WHERE rn = 1
"""

_WORKOUT_MESSAGES = f"""
SELECT TRY_CAST(json_extract_string(value, '$.user_id') AS INTEGER) AS user_id,
       TRY_CAST(json_extract_string(value, '$.workout_id') AS INTEGER) AS workout_id,
       TRY_CAST(json_extract_string(value, '$.timestamp') AS DOUBLE) AS ts,
       json_extract_string(value, '$.action') AS action,
       TRY_CAST(json_extract_string(value, '$.session_id') AS INTEGER) AS session_id,
       "partition" AS p, "offset" AS o
FROM envelopes WHERE topic = 'workout' AND {_OBJECT}
"""

WORKOUTS_SQL = f"""
SELECT user_id, workout_id, time, action, session_id
FROM (SELECT *, epoch_ms(CAST(round(ts * 1000) AS BIGINT)) AS time,
             row_number() OVER (PARTITION BY user_id, epoch_ms(CAST(round(ts * 1000) AS BIGINT))
                                ORDER BY p, o) AS rn
      FROM ({_WORKOUT_MESSAGES}) m
      WHERE user_id IS NOT NULL AND ts IS NOT NULL) r
WHERE rn = 1
"""

HEART_RATE_SQL = f"""
SELECT device_id, time, heartrate, coalesce(heartrate > 0, true) AS valid
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, time ORDER BY p, o) AS rn
      FROM (SELECT TRY_CAST(json_extract_string(value, '$.device_id') AS BIGINT) AS device_id,
                   try_strptime(json_extract_string(value, '$.time'), '%Y-%m-%dT%H:%M:%SZ') AS time,
                   TRY_CAST(json_extract_string(value, '$.heartrate') AS DOUBLE) AS heartrate,
                   "partition" AS p, "offset" AS o
            FROM envelopes WHERE topic = 'bpm' AND {_OBJECT}) m
      WHERE device_id IS NOT NULL AND time IS NOT NULL) r
WHERE rn = 1
"""

USER_BINS_SQL = f"""
SELECT user_id,
       CASE WHEN dob IS NULL THEN 'invalid age'
            WHEN age < 18 THEN 'under 18' WHEN age < 25 THEN '18-25' WHEN age < 35 THEN '25-35'
            WHEN age < 45 THEN '35-45' WHEN age < 55 THEN '45-55' WHEN age < 65 THEN '55-65'
            WHEN age < 75 THEN '65-75' WHEN age < 85 THEN '75-85' WHEN age < 95 THEN '85-95'
            ELSE '95+' END AS age,
       gender, city, state
FROM (SELECT *, 2025 - year(dob)
                - CASE WHEN (month(dob), day(dob)) > (1, 1) THEN 1 ELSE 0 END AS age
      FROM ({USER_PROFILE_SQL}) p) b
"""

COMPLETED_WORKOUTS_SQL = f"""
SELECT user_id, workout_id, session_id, start_time, end_time
FROM (SELECT s.user_id, s.workout_id, s.session_id, s.time AS start_time, e.time AS end_time,
             row_number() OVER (PARTITION BY s.user_id, s.workout_id, s.session_id
                                ORDER BY s.time, e.time) AS rn
      FROM ({WORKOUTS_SQL}) s JOIN ({WORKOUTS_SQL}) e
        ON s.user_id = e.user_id AND s.workout_id = e.workout_id AND s.session_id = e.session_id
      WHERE s.action = 'start' AND e.action = 'stop'
        AND e.time >= s.time AND e.time < s.time + INTERVAL 3 HOUR) r
WHERE rn = 1
"""

WORKOUT_BPM_SQL = f"""
SELECT c.user_id, c.workout_id, c.session_id, c.start_time, c.end_time, h.time, h.heartrate
FROM ({COMPLETED_WORKOUTS_SQL}) c
JOIN ({USERS_SQL}) u ON c.user_id = u.user_id
JOIN ({HEART_RATE_SQL}) h ON h.device_id = u.device_id
WHERE h.valid AND h.time > c.start_time AND h.time <= c.end_time
"""

WORKOUT_BPM_SUMMARY_SQL = f"""
SELECT s.workout_id, s.session_id, CAST(s.user_id AS BIGINT) AS user_id,
       b.age, b.gender, b.city, b.state, s.min_bpm, s.avg_bpm, s.max_bpm, s.num_recordings
FROM (SELECT user_id, workout_id, session_id, min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm,
             max(heartrate) AS max_bpm, count(heartrate) AS num_recordings
      FROM ({WORKOUT_BPM_SQL}) w GROUP BY user_id, workout_id, session_id) s
JOIN ({USER_BINS_SQL}) b ON b.user_id = s.user_id
"""

WORKOUT_BPM_STATS_SQL = f"""
SELECT user_id, workout_id, session_id, start_time, end_time, min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm,
       max(heartrate) AS max_bpm, count(heartrate) AS num_recordings
FROM ({WORKOUT_BPM_SQL}) w GROUP BY ALL
"""

GYM_BUSY_HOURS_SQL = f"""
WITH v AS ({GYM_LOGS_SQL}),
hours AS (SELECT date, week_part, h AS hour, CAST(date AS TIMESTAMP) + to_hours(CAST(h AS BIGINT)) AS begins
          FROM date_lookup, range(24) r(h)),
present AS (SELECT v.gym, d.date, d.week_part, d.hour, count(DISTINCT lower(v.mac_address)) AS n
            FROM v JOIN hours d ON v.logout > v.login AND v.login < d.begins + INTERVAL 1 HOUR AND v.logout > d.begins
            GROUP BY ALL)
SELECT g.gym, d.week_part, CAST(d.hour AS INTEGER) AS hour, avg(coalesce(p.n, 0)) AS avg_members,
       max(coalesce(p.n, 0)) AS peak_members
FROM (SELECT DISTINCT gym FROM v) g CROSS JOIN hours d
LEFT JOIN present p ON p.gym = g.gym AND p.date = d.date AND p.hour = d.hour
GROUP BY ALL
"""

GYM_SUMMARY_SQL = f"""
SELECT CAST(v.login AS DATE) AS date, v.gym, v.mac_address, c.workout_id, c.session_id,
       round((floor(epoch(v.logout)) - floor(epoch(v.login))) / 60.0, 2) AS minutes_in_gym,
       round((floor(epoch(c.end_time)) - floor(epoch(c.start_time))) / 60.0, 2)
           AS minutes_exercising
FROM ({COMPLETED_WORKOUTS_SQL}) c
JOIN ({USERS_SQL}) u ON c.user_id = u.user_id
JOIN ({GYM_LOGS_SQL}) v ON v.mac_address = u.mac_address
WHERE c.start_time BETWEEN v.login AND v.logout
ORDER BY date, gym, mac_address, session_id
"""

LANDING_COUNTS_SQL = """
SELECT 'registrations' AS source, count(*) AS row_count FROM registrations
UNION ALL SELECT 'gym_logins', count(*) FROM gym_logins
UNION ALL SELECT topic, count(*) FROM envelopes GROUP BY topic
"""

QUARANTINE_ENVELOPES_SQL = f"""
WITH known AS (SELECT * FROM envelopes WHERE topic IN ('user_info', 'workout', 'bpm')),
objects AS (SELECT * FROM known WHERE {_OBJECT}),
checked AS (
  SELECT topic, "partition", "offset", value, CASE topic
      WHEN 'user_info' THEN TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) IS NOT NULL
           AND json_extract_string(value, '$.update_type') IS NOT NULL
           AND TRY_CAST(json_extract_string(value, '$.timestamp') AS DOUBLE) IS NOT NULL
      WHEN 'workout' THEN TRY_CAST(json_extract_string(value, '$.user_id') AS INTEGER) IS NOT NULL
           AND TRY_CAST(json_extract_string(value, '$.timestamp') AS DOUBLE) IS NOT NULL
      ELSE TRY_CAST(json_extract_string(value, '$.device_id') AS BIGINT) IS NOT NULL
           AND json_extract_string(value, '$.time') IS NOT NULL
    END AS fine
  FROM objects)
SELECT k.topic, k."partition", k."offset", min(k.key) AS key, min(k.value) AS value
FROM known k
WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.fine AND c.topic = k.topic
                  AND c."partition" = k."partition" AND c."offset" = k."offset")
GROUP BY k.topic, k."partition", k."offset"
"""
