"""DuckDB SQL stating what the archiver jobs return, used to test them."""

# Every change entry with its flattened after-image and completeness.
CHANGES_CTE = r"""
WITH entries AS (
  SELECT envelope_id, pos - 1 AS position, Records[pos] AS e
  FROM change_envelopes, range(1, coalesce(len(Records), 0) + 1) t(pos)),
flat AS (
  SELECT envelope_id, position::INTEGER AS position, e.eventID AS eventID, e.eventName AS eventName,
         e.dynamodb.SequenceNumber AS sequence_number, e.dynamodb.NewImage AS img,
         e.dynamodb.OldImage AS old_img, e.dynamodb.Keys AS keys,
         e.dynamodb.NewImage['iottimestamp'].S AS iottimestamp,
         e.dynamodb.NewImage['licensePlate'].S AS licensePlate,
         e.dynamodb.NewImage['longitude'].S AS longitude,
         e.dynamodb.NewImage['latitude'].S AS latitude,
         e.dynamodb.NewImage['city'].S AS city,
         e.dynamodb.NewImage['state'].S AS state,
         CASE WHEN regexp_full_match(e.dynamodb.NewImage['speed'].N, '[+-]?[0-9]+')
              THEN TRY_CAST(e.dynamodb.NewImage['speed'].N AS INTEGER) END AS speed
  FROM entries),
judged AS (
  SELECT *, img IS NOT NULL AND iottimestamp IS NOT NULL AND licensePlate IS NOT NULL
            AND longitude IS NOT NULL AND latitude IS NOT NULL AND city IS NOT NULL
            AND state IS NOT NULL AND speed IS NOT NULL AS complete
  FROM flat)
"""

FLATTEN_CHANGES_SQL = CHANGES_CTE + """
SELECT envelope_id, position, eventID, eventName, sequence_number, iottimestamp, licensePlate,
       longitude, latitude, city, state, speed
FROM judged WHERE img IS NOT NULL
"""

CHANGE_ENVELOPE_COUNTS_SQL = CHANGES_CTE + """
SELECT c.envelope_id, coalesce(len(c.Records), 0)::INTEGER AS records,
       coalesce(s.skipped, 0)::INTEGER AS skipped, coalesce(s.incomplete, 0)::INTEGER AS incomplete,
       coalesce(s.archived, 0)::INTEGER AS archived
FROM change_envelopes c
LEFT JOIN (SELECT envelope_id, count(*) FILTER (WHERE img IS NULL) AS skipped,
                  count(*) FILTER (WHERE img IS NOT NULL AND NOT complete) AS incomplete,
                  count(*) FILTER (WHERE complete) AS archived
           FROM judged GROUP BY envelope_id) s ON s.envelope_id = c.envelope_id
"""

CHANGE_TYPE_COUNTS_SQL = CHANGES_CTE + """
SELECT eventName, count(*) AS entries, count(DISTINCT eventID) AS distinct_events
FROM judged GROUP BY eventName
"""

INCOMPLETE_CHANGES_SQL = CHANGES_CTE + """
SELECT envelope_id, position, eventID,
       concat_ws(',', CASE WHEN city IS NULL THEN 'city' END,
                      CASE WHEN iottimestamp IS NULL THEN 'iottimestamp' END,
                      CASE WHEN latitude IS NULL THEN 'latitude' END,
                      CASE WHEN licensePlate IS NULL THEN 'licensePlate' END,
                      CASE WHEN longitude IS NULL THEN 'longitude' END,
                      CASE WHEN speed IS NULL THEN 'speed' END,
                      CASE WHEN state IS NULL THEN 'state' END) AS missing
FROM judged WHERE img IS NOT NULL AND NOT complete
"""

VIOLATION_CURRENT_STATE_SQL = CHANGES_CTE + """
SELECT keys['licensePlate'].S AS licensePlate, keys['iottimestamp'].S AS iottimestamp,
       longitude, latitude, city, state, speed, sequence_number
FROM judged
QUALIFY row_number() OVER (PARTITION BY keys['licensePlate'].S, keys['iottimestamp'].S
                           ORDER BY TRY_CAST(sequence_number AS DECIMAL(38, 0)) DESC) = 1
  AND eventName IS DISTINCT FROM 'REMOVE'
"""

VIOLATION_MODIFICATIONS_SQL = CHANGES_CTE + """
SELECT eventID, keys['licensePlate'].S AS licensePlate, keys['iottimestamp'].S AS iottimestamp,
       sequence_number,
       CASE WHEN regexp_full_match(old_img['speed'].N, '[+-]?[0-9]+') THEN TRY_CAST(old_img['speed'].N AS INTEGER) END AS old_speed,
       speed AS new_speed, old_img['city'].S AS old_city, city AS new_city
FROM judged WHERE eventName = 'MODIFY'
QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY envelope_id, position) = 1
"""

CHANGE_REDELIVERIES_SQL = CHANGES_CTE + """
SELECT eventID, count(*) AS copies, min(envelope_id) AS first_envelope_id,
       max(envelope_id) AS last_envelope_id
FROM judged WHERE eventID IS NOT NULL GROUP BY eventID HAVING count(*) >= 2
"""

# Archive lines of complete after-images, in reading field order.
_LINES_CTE = CHANGES_CTE + """,
lines AS (
  SELECT envelope_id, position, eventID,
         json_object('iottimestamp', iottimestamp, 'licensePlate', licensePlate, 'longitude', longitude,
                     'latitude', latitude, 'city', city, 'state', state, 'speed', speed)::VARCHAR AS line
  FROM judged WHERE complete)
"""

ARCHIVE_RECORDS_SQL = _LINES_CTE + """
SELECT envelope_id, position, line FROM lines
"""

CHANGE_ARCHIVE_SQL = _LINES_CTE + """
SELECT eventID, line FROM lines
QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY envelope_id, position) = 1
"""

VIOLATION_HISTORY_SQL = CHANGES_CTE + """,
changes AS (
  SELECT j.*, e.dynamodb.ApproximateCreationDateTime AS valid_from
  FROM judged j JOIN entries n ON j.envelope_id = n.envelope_id AND j.position = n.position
  QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY j.envelope_id, j.position) = 1),
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY keys['licensePlate'].S, keys['iottimestamp'].S
                                   ORDER BY TRY_CAST(sequence_number AS DECIMAL(38, 0))) AS valid_to
  FROM changes)
SELECT keys['licensePlate'].S AS licensePlate, keys['iottimestamp'].S AS iottimestamp,
       longitude, latitude, city, state, speed, sequence_number, valid_from, valid_to
FROM ended WHERE eventName IS DISTINCT FROM 'REMOVE'
"""
