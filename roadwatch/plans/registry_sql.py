"""DuckDB SQL stating what the registry and drives jobs return, used to test them."""

_PHONE = r"'^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$'"

REGISTRY_SNAPSHOT_SQL = """
SELECT first_name, last_name, licenseplate, myphone, email, address FROM drivers
"""

DRIVER_LOOKUP_SQL = """
SELECT first_name, last_name, licenseplate, myphone FROM drivers WHERE licenseplate = NULL
"""

MULTI_OWNER_PLATES_SQL = """
SELECT licenseplate, count(DISTINCT (first_name, last_name, myphone)) AS owners, count(*) AS rows
FROM drivers WHERE licenseplate IS NOT NULL GROUP BY licenseplate
HAVING count(DISTINCT (first_name, last_name, myphone)) >= 2
"""

REGISTRY_DUPLICATES_SQL = """
SELECT first_name, last_name, licenseplate, myphone, email, address, count(*) AS copies
FROM drivers GROUP BY ALL HAVING count(*) >= 2
"""

PHONE_ENDPOINTS_SQL = f"""
SELECT myphone,
       CASE WHEN regexp_matches(myphone, {_PHONE})
            THEN '+1' || regexp_extract(myphone, {_PHONE}, 1) || regexp_extract(myphone, {_PHONE}, 2)
                 || regexp_extract(myphone, {_PHONE}, 3) END AS endpoint,
       coalesce(regexp_matches(myphone, {_PHONE}), false) AS valid,
       count(*) AS drivers
FROM drivers GROUP BY myphone
"""

DRIVES_TO_REGISTRY_SQL = """
SELECT first_name, last_name, licensePlate AS licenseplate, phoneNumber AS myphone FROM drive_rows
"""

DRIVES_TO_DEVICE_ROWS_SQL = """
SELECT licensePlate, longitude, latitude, city, state, CAST(speed AS VARCHAR) AS speed FROM drive_rows
"""

DRIVES_DEMO_ALERTS_SQL = """
SELECT r.licensePlate, r.longitude, r.latitude, r.city, r.state, r.speed,
       o.first_name, o.last_name, o.phoneNumber AS myphone
FROM drive_rows r JOIN drive_rows o ON r.licensePlate = o.licensePlate
WHERE r.speed > 75
"""

DRIVES_CSV_ROUNDTRIP_SQL = """
SELECT nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(licensePlate, '') AS licensePlate, nullif(email, '') AS email,
       nullif(address, '') AS address, nullif(phoneNumber, '') AS phoneNumber,
       nullif(longitude, '') AS longitude, nullif(latitude, '') AS latitude,
       nullif(city, '') AS city, nullif(state, '') AS state, speed
FROM drive_rows
"""

# Plates linked through shared valid phone endpoints, closed transitively.
OWNER_GROUPS_SQL = f"""
WITH RECURSIVE plates AS (
  SELECT DISTINCT licenseplate AS plate FROM drivers WHERE licenseplate IS NOT NULL),
edges AS (
  SELECT DISTINCT licenseplate AS plate,
         regexp_extract(myphone, {_PHONE}, 1) || regexp_extract(myphone, {_PHONE}, 2)
         || regexp_extract(myphone, {_PHONE}, 3) AS endpoint
  FROM drivers WHERE licenseplate IS NOT NULL AND regexp_matches(myphone, {_PHONE})),
linked AS (
  SELECT DISTINCT a.plate AS p1, b.plate AS p2 FROM edges a JOIN edges b USING (endpoint)),
reach(p, q) AS (
  SELECT plate, plate FROM plates
  UNION
  SELECT reach.p, linked.p2 FROM reach JOIN linked ON reach.q = linked.p1)
SELECT p AS licenseplate, min(q) AS group_id, count(*) AS group_plates FROM reach GROUP BY p
"""

REGISTRY_UPDATE_SQL = """
WITH delivered AS (
  SELECT DISTINCT first_name, last_name, licensePlate AS licenseplate, phoneNumber AS myphone, email, address
  FROM drive_rows)
SELECT * FROM delivered
UNION ALL
SELECT DISTINCT first_name, last_name, licenseplate, myphone, email, address FROM drivers d
WHERE NOT EXISTS (
  SELECT 1 FROM delivered n
  WHERE n.licenseplate IS NOT DISTINCT FROM d.licenseplate AND n.first_name IS NOT DISTINCT FROM d.first_name
    AND n.last_name IS NOT DISTINCT FROM d.last_name)
"""
