"""DuckDB SQL stating what the reporting jobs return, used to test them."""

from roadwatch.plans.reading_sql import READINGS_CTE

# Readings counting identical payloads once: the smallest record_id stands
# for each distinct payload.
_DISTINCT = READINGS_CTE + """,
dreadings AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY payload ORDER BY record_id) = 1),
dviolations AS (SELECT * FROM dreadings WHERE speed > 75)
"""

VIOLATIONS_PER_PLATE_SQL = _DISTINCT + """
SELECT licensePlate, count(*) AS violations, max(speed) AS max_speed,
       min(iottimestamp) AS first_time, max(iottimestamp) AS last_time
FROM dviolations WHERE licensePlate IS NOT NULL GROUP BY licensePlate
"""

REPEAT_OFFENDERS_SQL = _DISTINCT + """
SELECT v.licensePlate, v.violations, v.max_speed, coalesce(o.owners, 0) AS owners
FROM (SELECT licensePlate, count(*) AS violations, max(speed) AS max_speed
      FROM dviolations WHERE licensePlate IS NOT NULL GROUP BY licensePlate HAVING count(*) >= 3) v
LEFT JOIN (SELECT plate, count(*) AS owners FROM owners GROUP BY plate) o ON o.plate = v.licensePlate
"""

VIOLATIONS_BY_LOCATION_SQL = _DISTINCT + """
SELECT nfc_normalize(state) AS state, nfc_normalize(city) AS city, count(*) AS violations,
       count(DISTINCT licensePlate) AS plates
FROM dviolations GROUP BY 1, 2
"""

TOP_SPEEDS_SQL = _DISTINCT + """
SELECT CAST(row_number() OVER (ORDER BY speed DESC, record_id) AS INTEGER) AS rank,
       record_id, licensePlate, speed, iottimestamp, city, state
FROM dviolations ORDER BY speed DESC, record_id LIMIT 10
"""

DAILY_PLATE_SUMMARY_SQL = _DISTINCT + """
SELECT licensePlate, CAST(event_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE speed > 75) AS violations, max(speed) AS max_speed,
       avg(speed)::DOUBLE AS avg_speed
FROM dreadings WHERE licensePlate IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL
GROUP BY 1, 2
"""

CAMERA_SPEEDING_RATE_SQL = READINGS_CTE + """
SELECT partition_key, count(*) AS records, count(speed) AS readings,
       count(*) FILTER (WHERE speed > 75) AS violations,
       CASE WHEN count(speed) > 0 THEN (count(*) FILTER (WHERE speed > 75))::DOUBLE / count(speed) END AS rate
FROM readings GROUP BY partition_key
"""

SHARD_VOLUME_SQL = """
SELECT shard_id, count(*) AS records, sum(octet_length(payload))::BIGINT AS bytes,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       count(DISTINCT partition_key) AS cameras
FROM reading_records GROUP BY shard_id
"""

LATE_READINGS_SQL = READINGS_CTE + """
SELECT record_id, licensePlate, timezone('UTC', event_time) AS event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(timezone('UTC', event_time)))::DOUBLE / 1e6 AS lag_seconds
FROM readings
WHERE event_time IS NOT NULL
  AND epoch_us(arrival_time) - epoch_us(timezone('UTC', event_time)) > 60000000
"""

SPEED_HISTOGRAM_SQL = _DISTINCT + """
SELECT CAST(floor(speed / 5) * 5 AS INTEGER) AS band, count(*) AS readings,
       count(*) FILTER (WHERE speed > 75) AS violations
FROM dreadings WHERE speed IS NOT NULL GROUP BY 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT lower(sha256(payload)) AS payload_sha256, count(*) AS copies,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM reading_records GROUP BY payload HAVING count(*) >= 2
"""

DEDUPLICATED_RECORDS_SQL = """
SELECT record_id, shard_id, partition_key, arrival_time, payload FROM reading_records
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY record_id) = 1
"""

MICRO_BATCH_COUNTS_SQL = READINGS_CTE + """
SELECT to_timestamp((epoch_us(r.arrival_time) // 5000000) * 5) AS batch_start,
       count(*) AS records,
       count(*) FILTER (WHERE NOT is_object OR speed IS NULL) AS rejects,
       count(*) FILTER (WHERE speed > 75) AS violations,
       coalesce(sum(CASE WHEN speed > 75 THEN coalesce(o.owners, 0) END), 0)::BIGINT AS alerts
FROM readings r
LEFT JOIN (SELECT plate, count(*) AS owners FROM owners GROUP BY plate) o ON o.plate = r.licensePlate
GROUP BY 1
"""

UNREGISTERED_DAILY_REPORT_SQL = _DISTINCT + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS violations,
       count(DISTINCT licensePlate) AS plates, count(*) FILTER (WHERE licensePlate IS NULL) AS null_plates
FROM dviolations v
WHERE event_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.plate = v.licensePlate)
GROUP BY 1
"""

HOURLY_VIOLATION_COUNTS_SQL = _DISTINCT + """
SELECT timezone('UTC', date_trunc('hour', event_time)) AS window_start,
       timezone('UTC', date_trunc('hour', event_time) + INTERVAL 1 HOUR) AS window_end,
       state, count(*) AS violations, count(DISTINCT licensePlate) AS plates
FROM dviolations WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

SLIDING_VIOLATION_COUNTS_SQL = _DISTINCT + """,
starts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - (INTERVAL 15 MINUTE) * k AS ws
  FROM dviolations, range(4) t(k) WHERE event_time IS NOT NULL)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 HOUR) AS window_end,
       count(*) AS violations
FROM starts GROUP BY ws
"""

PLATE_DRIVE_SESSIONS_SQL = _DISTINCT + """,
t AS (SELECT licensePlate, event_time, speed FROM dreadings
      WHERE licensePlate IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY licensePlate ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY licensePlate ORDER BY event_time)
                          >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s FROM t),
n AS (SELECT *, sum(s) OVER (PARTITION BY licensePlate ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT licensePlate, timezone('UTC', min(event_time)) AS session_start,
       timezone('UTC', max(event_time) + INTERVAL 30 MINUTE) AS session_end,
       count(*) AS readings, count(*) FILTER (WHERE speed > 75) AS violations, max(speed) AS max_speed
FROM n GROUP BY licensePlate, sid
"""

VIOLATIONS_BY_HOUR_OF_DAY_SQL = _DISTINCT + """
SELECT CAST(substr(iottimestamp, 12, 2) AS INTEGER) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE speed > 75) AS violations,
       (count(*) FILTER (WHERE speed > 75))::DOUBLE / count(*) AS share
FROM dreadings WHERE event_time IS NOT NULL AND speed IS NOT NULL GROUP BY 1
"""

CAMERA_DAILY_VOLUME_SQL = READINGS_CTE + """
SELECT partition_key, CAST(timezone('UTC', arrival_time) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE NOT is_object OR speed IS NULL) AS rejects,
       count(*) FILTER (WHERE speed > 75) AS violations
FROM readings GROUP BY 1, 2
"""

SPEED_EXCESS_BANDS_SQL = _DISTINCT + """
SELECT CASE WHEN speed - 75 <= 5 THEN '1-5' WHEN speed - 75 <= 10 THEN '6-10'
            WHEN speed - 75 <= 20 THEN '11-20' WHEN speed - 75 <= 30 THEN '21-30' ELSE '31+' END AS band,
       count(*) AS violations, count(DISTINCT licensePlate) AS plates, max(speed) AS max_speed
FROM dviolations GROUP BY 1
"""

PLATE_FORMAT_MIX_SQL = _DISTINCT + """
SELECT CASE WHEN licensePlate IS NULL THEN NULL
            WHEN regexp_full_match(licensePlate, '[A-Z]{3} [0-9]{4}') THEN 'ABC 1234'
            WHEN regexp_full_match(licensePlate, '[0-9][A-Z]{3}[0-9]{3}') THEN '1ABC234'
            WHEN regexp_full_match(licensePlate, '[A-Z]{3}-[0-9]{4}') THEN 'ABC-1234'
            ELSE 'other' END AS plate_format,
       count(*) AS violations, count(DISTINCT licensePlate) AS plates
FROM dviolations GROUP BY 1
"""

SPEEDING_HOTSPOTS_SQL = _DISTINCT + """,
cells AS (
  SELECT *, CAST(floor(TRY_CAST(latitude AS DECIMAL(12, 6)) * 100) / 100 AS DOUBLE) AS lat_cell,
         CAST(floor(TRY_CAST(longitude AS DECIMAL(12, 6)) * 100) / 100 AS DOUBLE) AS lon_cell
  FROM dviolations)
SELECT state, lat_cell, lon_cell, count(*) AS violations, count(DISTINCT licensePlate) AS plates,
       max(speed) AS max_speed
FROM cells WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL GROUP BY 1, 2, 3
"""

SHARD_REDELIVERY_RATE_SQL = """
WITH ranked AS (
  SELECT shard_id, row_number() OVER (PARTITION BY payload ORDER BY record_id) > 1 AS again
  FROM reading_records)
SELECT shard_id, count(*) AS records, count(*) FILTER (WHERE again) AS redelivered,
       (count(*) FILTER (WHERE again))::DOUBLE / count(*) AS share
FROM ranked GROUP BY shard_id
"""

HEAVY_HITTER_PLATES_SQL = READINGS_CTE + """,
plated AS (SELECT licensePlate FROM readings WHERE licensePlate IS NOT NULL)
SELECT licensePlate, count(*) AS count_estimate FROM plated GROUP BY licensePlate
HAVING count(*) >= 0.01 * (SELECT count(*) FROM plated)
"""

VIOLATION_STREAKS_SQL = _DISTINCT + """,
days AS (
  SELECT DISTINCT licensePlate, CAST(event_time AS DATE) AS day FROM dviolations
  WHERE licensePlate IS NOT NULL AND event_time IS NOT NULL),
islands AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY licensePlate ORDER BY day) AS INTEGER) AS island
  FROM days),
runs AS (
  SELECT licensePlate, min(day) AS streak_start, max(day) AS streak_end, count(*) AS length
  FROM islands GROUP BY licensePlate, island),
ranked AS (
  SELECT *, sum(length) OVER (PARTITION BY licensePlate) AS violation_days,
         row_number() OVER (PARTITION BY licensePlate ORDER BY length DESC, streak_start) AS rn
  FROM runs)
SELECT licensePlate, violation_days::BIGINT AS violation_days, length AS longest_streak,
       streak_start, streak_end
FROM ranked WHERE rn = 1
"""

ALERT_LATENCY_SQL = """
WITH timed AS (
  SELECT a.batch_id, r.record_id IS NULL AS lost,
         (epoch_us(a.written_at) - epoch_us(r.arrival_time)) / 1e6 AS seconds
  FROM alert_log a LEFT JOIN reading_records r USING (record_id)
)
SELECT batch_id, count(*) AS alerts, count(*) FILTER (lost) AS unmatched,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(*) FILTER (seconds > 5) AS over_budget
FROM timed GROUP BY batch_id
"""

# Distances on a sphere of 6371 km; a plate's readings follow each other by time and record.
IMPOSSIBLE_TRIPS_SQL = _DISTINCT + r""",
placed AS (
  SELECT licensePlate, record_id, event_time, radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat
  FROM dreadings
  WHERE licensePlate IS NOT NULL AND event_time IS NOT NULL
    AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')),
pairs AS (
  SELECT licensePlate, lag(record_id) OVER w AS previous_record_id, record_id,
         lag(event_time) OVER w AS previous_time, event_time,
         2 * 6371 * asin(least(1, sqrt(pow(sin((lat - lag(lat) OVER w) / 2), 2)
           + cos(lat) * cos(lag(lat) OVER w) * pow(sin((lon - lag(lon) OVER w) / 2), 2)))) AS distance_km
  FROM placed WINDOW w AS (PARTITION BY licensePlate ORDER BY event_time, record_id))
SELECT licensePlate, previous_record_id, record_id, previous_time, event_time, distance_km
FROM pairs
WHERE previous_record_id IS NOT NULL
  AND distance_km > 250 * (epoch_us(event_time) - epoch_us(previous_time)) / 3600000000.0
"""

PAYLOAD_SCHEMA_SQL = READINGS_CTE + """,
entries AS (
  SELECT DISTINCT o.record_id, o.partition_key, o.arrival_time, e.key,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type
  FROM objects o, json_each(o.j) e WHERE o.j IS NOT NULL)
SELECT key, value_type, count(*) AS records, count(DISTINCT partition_key) AS cameras,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM entries GROUP BY key, value_type
"""
