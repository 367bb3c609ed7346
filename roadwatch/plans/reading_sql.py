"""DuckDB SQL stating what the reading jobs return, used to test them.

The tables are registered as views under their own names.  DuckDB's lenient
UTF-8 decoder writes '?' for invalid bytes, so payloads that fail strict
decoding have '?' mapped to U+FFFD, the character Spark substitutes.
"""

# Parsed readings: one row per record, with the decoded text and flags.
READINGS_CTE = r"""
WITH decoded AS (
  SELECT record_id, shard_id, partition_key, arrival_time, payload,
         coalesce(try(decode(payload)),
                  replace(decode(payload, 'replace'), '?', chr(65533))) AS value
  FROM reading_records),
objects AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN value::JSON END AS j
  FROM decoded),
fields AS (
  SELECT *, j IS NOT NULL AS is_object,
         json_extract_string(j, '$.iottimestamp') AS iottimestamp,
         json_extract_string(j, '$.licensePlate') AS licensePlate,
         json_extract_string(j, '$.longitude') AS longitude,
         json_extract_string(j, '$.latitude') AS latitude,
         json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.state') AS state,
         json_extract_string(j, '$.speed') AS speed_text
  FROM objects),
readings AS (
  SELECT *,
         TRY_CAST(regexp_extract(speed_text, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1) AS INTEGER) AS speed,
         CASE WHEN regexp_full_match(iottimestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(iottimestamp AS TIMESTAMP) END AS event_time
  FROM fields),
violations AS (SELECT * FROM readings WHERE speed > 75),
owners AS (SELECT licenseplate AS plate, first_name, last_name, myphone FROM drivers WHERE licenseplate IS NOT NULL),
alerts AS (
  SELECT v.record_id, v.iottimestamp, v.licensePlate, v.longitude, v.latitude, v.city, v.state, v.speed,
         o.first_name, o.last_name, o.myphone
  FROM violations v JOIN owners o ON v.licensePlate = o.plate)
"""

PARSED_READINGS_SQL = READINGS_CTE + """
SELECT record_id, iottimestamp, licensePlate, longitude, latitude, city, state, speed FROM readings
"""

SPEEDING_READINGS_SQL = READINGS_CTE + """
SELECT record_id, iottimestamp, licensePlate, longitude, latitude, city, state, speed FROM violations
"""

SPEEDING_PLATES_SQL = READINGS_CTE + """
SELECT record_id, licensePlate FROM violations
"""

TYPED_READINGS_SQL = READINGS_CTE + """
SELECT record_id, event_time, licensePlate, speed FROM readings
"""

SPEEDING_ALERTS_SQL = READINGS_CTE + """
SELECT * FROM alerts
"""

REGISTERED_SPEEDERS_SQL = READINGS_CTE + """
SELECT record_id, iottimestamp, licensePlate, longitude, latitude, city, state, speed
FROM violations v WHERE EXISTS (SELECT 1 FROM owners o WHERE o.plate = v.licensePlate)
"""

UNREGISTERED_SPEEDERS_SQL = READINGS_CTE + """
SELECT record_id, iottimestamp, licensePlate, longitude, latitude, city, state, speed
FROM violations v WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.plate = v.licensePlate)
"""

FIRST_ALERT_PER_PLATE_SQL = READINGS_CTE + """
SELECT record_id, iottimestamp, licensePlate, longitude, latitude, city, state, speed,
       first_name, last_name, myphone
FROM alerts
QUALIFY row_number() OVER (PARTITION BY licensePlate
  ORDER BY record_id, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, myphone ASC NULLS FIRST) = 1
"""

READING_REJECTS_SQL = READINGS_CTE + """
SELECT record_id, value, CASE WHEN NOT is_object THEN 'malformed_json' ELSE 'bad_speed' END AS reason
FROM readings WHERE NOT is_object OR speed IS NULL
"""

SHARD_UNION_SQL = """
SELECT record_id, shard_id, partition_key, arrival_time, payload FROM reading_records
"""

# Alerts with their compact JSON (NULL fields omitted) and SMS endpoint.
_VALUED_CTE = READINGS_CTE + r""",
valued AS (
  SELECT *,
         json_strip_nulls(json_object('iottimestamp', iottimestamp, 'licensePlate', licensePlate,
             'longitude', longitude, 'latitude', latitude, 'city', city, 'state', state,
             'speed', speed, 'first_name', first_name, 'last_name', last_name,
             'myphone', myphone))::VARCHAR AS value,
         CASE WHEN regexp_full_match(myphone, '(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?')
              THEN '+1' || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 1)
                   || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 2)
                   || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 3)
              END AS endpoint
  FROM alerts)
"""

ALERT_RECORDS_SQL = _VALUED_CTE + """
SELECT record_id, lower(sha256(value)) AS key, value FROM valued
"""

# One notification per distinct alert: the alert JSON's SHA-256 keys it.
STREAM_TO_OUTBOX_SQL = _VALUED_CTE + """
SELECT DISTINCT lower(sha256(value)) AS alert_key, endpoint,
       printf('Speeding notice for %s %s: vehicle %s was recorded in %s, %s at speed %s near longitude %s, latitude %s at %s UTC.',
              coalesce(first_name, ''), coalesce(last_name, ''), coalesce(licensePlate, ''), coalesce(city, ''),
              coalesce(state, ''), coalesce(CAST(speed AS VARCHAR), ''), coalesce(longitude, ''),
              coalesce(latitude, ''), coalesce(iottimestamp, '')) AS message,
       CASE WHEN endpoint IS NOT NULL THEN 'ready' ELSE 'invalid_phone' END AS status
FROM valued
"""

# Unicode white space and ASCII upper-casing, as the canonical plate uses them.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CANON = ("translate(regexp_replace(PLATE, '^" + _WS + "+|" + _WS + "+$', '', 'g'), "
          "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")

PLATE_VARIANT_MATCHES_SQL = READINGS_CTE + r""",
unmatched AS (
  SELECT licensePlate, count(*) AS violations FROM violations v
  WHERE licensePlate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.plate = v.licensePlate)
  GROUP BY licensePlate),
canon_unmatched AS (
  SELECT *, """ + _CANON.replace("PLATE", "licensePlate") + r""" AS canon FROM unmatched),
canon_registry AS (
  SELECT DISTINCT plate AS registry_plate, """ + _CANON.replace("PLATE", "plate") + r""" AS canon
  FROM owners)
SELECT u.licensePlate AS reading_plate, r.registry_plate, u.violations
FROM canon_unmatched u JOIN canon_registry r USING (canon) WHERE canon <> ''
"""

# One alert per distinct owner for violations of which no record is in the alert log.
MISSED_ALERTS_SQL = READINGS_CTE + """,
settled AS (SELECT DISTINCT payload FROM violations WHERE record_id IN (SELECT record_id FROM alert_log)),
owed AS (
  SELECT * FROM violations WHERE payload NOT IN (SELECT payload FROM settled)
  QUALIFY row_number() OVER (PARTITION BY payload ORDER BY record_id) = 1)
SELECT v.record_id, v.iottimestamp, v.licensePlate, v.longitude, v.latitude, v.city, v.state, v.speed,
       o.first_name, o.last_name, o.myphone
FROM owed v JOIN (SELECT DISTINCT * FROM owners) o ON v.licensePlate = o.plate
"""
