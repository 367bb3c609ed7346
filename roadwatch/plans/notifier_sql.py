"""DuckDB SQL stating what the notifier jobs return, used to test them."""

from roadwatch.plans.reading_sql import READINGS_CTE

# Every envelope entry with its decoded alert fields and failure reason.
ENTRIES_CTE = r"""
WITH entries AS (
  SELECT envelope_id, pos - 1 AS position, Records[pos] AS e
  FROM alert_envelopes, range(1, coalesce(len(Records), 0) + 1) t(pos)),
cleaned AS (
  SELECT envelope_id, position, e.eventID AS eventID, e.kinesis.data AS data,
         regexp_replace(e.kinesis.data, '[\r\n]', '', 'g') AS clean
  FROM entries),
decoded AS (
  SELECT *, regexp_full_match(clean, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS b64,
         CASE WHEN regexp_full_match(clean, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN coalesce(try(decode(from_base64(clean))),
                            replace(decode(from_base64(clean), 'replace'), '?', chr(65533))) END AS text
  FROM cleaned),
parsed AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j
  FROM decoded),
fields AS (
  SELECT envelope_id, position, eventID, data, b64, j,
         json_extract_string(j, '$.iottimestamp') AS iottimestamp,
         json_extract_string(j, '$.licensePlate') AS licensePlate,
         json_extract_string(j, '$.longitude') AS longitude,
         json_extract_string(j, '$.latitude') AS latitude,
         json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.state') AS state,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.speed'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.speed') AS INTEGER) END AS speed,
         json_extract_string(j, '$.first_name') AS first_name,
         json_extract_string(j, '$.last_name') AS last_name,
         json_extract_string(j, '$.myphone') AS myphone
  FROM parsed),
classified AS (
  SELECT *, CASE WHEN data IS NULL THEN 'missing_data'
                 WHEN NOT b64 THEN 'bad_base64'
                 WHEN j IS NULL THEN 'malformed_json'
                 WHEN iottimestamp IS NULL OR licensePlate IS NULL OR longitude IS NULL
                   OR latitude IS NULL OR city IS NULL OR state IS NULL OR speed IS NULL
                   OR first_name IS NULL OR last_name IS NULL THEN 'incomplete' END AS reason
  FROM fields),
good AS (
  SELECT *, CASE WHEN regexp_full_match(myphone, '(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?')
                 THEN '+1' || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 1)
                      || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 2)
                      || regexp_extract(myphone, '^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$', 3)
                 END AS endpoint
  FROM classified WHERE reason IS NULL),
firsts AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY envelope_id, position) = 1)
"""

DECODE_ALERTS_SQL = ENTRIES_CTE + """
SELECT envelope_id, position::INTEGER AS position, eventID, iottimestamp, licensePlate, longitude,
       latitude, city, state, speed, first_name, last_name, myphone
FROM good
"""

ALERT_REJECTS_SQL = ENTRIES_CTE + """
SELECT envelope_id, position::INTEGER AS position, eventID, data, reason FROM classified WHERE reason IS NOT NULL
"""

NOTIFICATION_STATUS_SQL = ENTRIES_CTE + """
SELECT CASE WHEN endpoint IS NOT NULL THEN 'ready' ELSE 'invalid_phone' END AS status,
       count(*) AS notifications
FROM firsts GROUP BY 1
"""

SUBSCRIBERS_SQL = ENTRIES_CTE + """
SELECT endpoint, count(DISTINCT eventID) AS notifications,
       count(DISTINCT (first_name, last_name)) AS drivers
FROM firsts WHERE endpoint IS NOT NULL GROUP BY endpoint
"""

ALERT_ENVELOPE_COUNTS_SQL = ENTRIES_CTE + """
SELECT a.envelope_id, coalesce(len(a.Records), 0)::INTEGER AS records,
       (coalesce(len(a.Records), 0) - coalesce(f.failed, 0))::INTEGER AS decoded,
       coalesce(f.failed, 0)::INTEGER AS failed
FROM alert_envelopes a
LEFT JOIN (SELECT envelope_id, count(*) AS failed FROM classified WHERE reason IS NOT NULL
           GROUP BY envelope_id) f ON f.envelope_id = a.envelope_id
"""

ALERT_REDELIVERIES_SQL = ENTRIES_CTE + """
SELECT eventID, count(*) AS copies, min(envelope_id) AS first_envelope_id,
       max(envelope_id) AS last_envelope_id
FROM cleaned WHERE eventID IS NOT NULL GROUP BY eventID HAVING count(*) >= 2
"""

SHARED_PHONE_ALERTS_SQL = ENTRIES_CTE + """
SELECT endpoint, count(DISTINCT (first_name, last_name)) AS drivers,
       count(DISTINCT licensePlate) AS plates, count(DISTINCT eventID) AS notifications
FROM good WHERE endpoint IS NOT NULL GROUP BY endpoint
HAVING count(DISTINCT (first_name, last_name)) >= 2
"""

# The notice text, filled in the same order as the jobs fill it.
_MESSAGE = """printf('Speeding notice for %s %s: vehicle %s was recorded in %s, %s at speed %s near longitude %s, latitude %s at %s UTC.',
       coalesce(first_name, ''), coalesce(last_name, ''), coalesce(licensePlate, ''), coalesce(city, ''),
       coalesce(state, ''), coalesce(CAST(speed AS VARCHAR), ''), coalesce(longitude, ''),
       coalesce(latitude, ''), coalesce(iottimestamp, ''))"""

NOTIFICATION_OUTBOX_SQL = ENTRIES_CTE + f"""
SELECT envelope_id, position::INTEGER AS position, eventID AS alert_key, endpoint, {_MESSAGE} AS message,
       CASE WHEN endpoint IS NOT NULL THEN 'ready' ELSE 'invalid_phone' END AS status
FROM good
"""

OUTBOX_SQL = ENTRIES_CTE + f"""
SELECT eventID AS alert_key, endpoint, {_MESSAGE} AS message,
       CASE WHEN endpoint IS NOT NULL THEN 'ready' ELSE 'invalid_phone' END AS status
FROM firsts
"""

_PHONE = r"^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$"

# A violation counts once for an endpoint, however many registry rows lead there.
DAILY_DRIVER_DIGEST_SQL = READINGS_CTE + f""",
told AS (
  SELECT DISTINCT v.payload, v.licensePlate, v.speed, CAST(v.event_time AS DATE) AS day,
         regexp_replace(o.myphone, '{_PHONE}', '+1\\1\\2\\3') AS endpoint
  FROM violations v JOIN owners o ON v.licensePlate = o.plate
  WHERE v.event_time IS NOT NULL AND regexp_matches(o.myphone, '{_PHONE}')),
sums AS (
  SELECT day, endpoint, count(*) AS violations, count(DISTINCT licensePlate) AS plates, max(speed) AS max_speed
  FROM told GROUP BY day, endpoint)
SELECT *, 'Your vehicles on ' || day || ': ' || violations || ' speeding violation(s), top speed ' || max_speed || '.' AS message
FROM sums
"""
