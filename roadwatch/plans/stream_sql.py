"""DuckDB SQL stating what the streaming and end-to-end jobs return."""

from roadwatch.plans.reading_sql import READINGS_CTE, SPEEDING_ALERTS_SQL

# A stream run, a backfill and a resumed run all end with the batch result.
DETECTOR_ALERTS_SQL = SPEEDING_ALERTS_SQL

ALERT_ROUNDTRIP_SQL = SPEEDING_ALERTS_SQL

VIOLATION_STORE_UPSERT_SQL = READINGS_CTE + """
SELECT iottimestamp, licensePlate, longitude, latitude, city, state, speed, record_id
FROM violations WHERE licensePlate IS NOT NULL AND iottimestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY licensePlate, iottimestamp ORDER BY record_id DESC) = 1
"""

STORE_TO_ARCHIVE_SQL = READINGS_CTE + """
SELECT iottimestamp, licensePlate, longitude, latitude, city, state, speed
FROM violations WHERE licensePlate IS NOT NULL AND iottimestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY licensePlate, iottimestamp ORDER BY record_id DESC) = 1
"""

RECORD_LANDING_SQL = """
SELECT record_id, shard_id, partition_key, arrival_time, payload,
       CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_day
FROM reading_records
"""

VIOLATION_STORE_COMPACTION_SQL = """
SELECT * FROM store_log
QUALIFY row_number() OVER (PARTITION BY licensePlate, iottimestamp ORDER BY write_id DESC) = 1
"""

# Gaps of more than a day between a camera's arrivals; the last one may still last.
SILENT_CAMERAS_SQL = """
WITH gaps AS (
  SELECT partition_key, arrival_time AS silent_from,
         lead(arrival_time) OVER (PARTITION BY partition_key ORDER BY arrival_time) AS silent_until
  FROM reading_records WHERE arrival_time IS NOT NULL)
SELECT * FROM gaps
WHERE coalesce(silent_until, (SELECT max(arrival_time) FROM reading_records)) - silent_from > INTERVAL 24 HOURS
"""
