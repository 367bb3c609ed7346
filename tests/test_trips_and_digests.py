"""Impossible trips, digests, versions and registry ranges against plain Python on small rows."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.functions.jsontext import parse_object
from roadwatch.operators.digest import add_digests, driver_digests, read_digests
from roadwatch.operators.registry import plate_ranges
from roadwatch.operators.trips import impossible_trips
from tests import builders as B

START = dt.datetime(2026, 3, 1)


# Made-up payloads with values that are no plain strings, and text around the object.
@pytest.mark.parametrize("text, speed, city, is_object", [
    ('{"speed": 1e2, "city": "a"}', "1e2", "a", True),
    ('{"speed": -83.100000, "city": "say \\"1.50\\": 2.50,"}', "-83.100000", 'say "1.50": 2.50,', True),
    ('{"speed": true, "city": {"a": 1.0}}', None, None, True),
    ('{"speed": [1, 2], "city": "{1.5}"}', None, "{1.5}", True),
    ('{"speed": "80"} junk', None, None, False), ('{"speed": "80"}{"speed": "81"}', None, None, False),
    ('{"speed": "80"},{"speed": "81"}', None, None, False), ('{"speed": "80"}]', None, None, False),
    ('{"speed": "80"}}', None, None, False), ("", None, None, False), ("null", None, None, False),
    ("[]", None, None, False), ("42", None, None, False), ('{"speed": 080}', None, None, False),
    ('{"speed": 080.5}', None, None, False), ("{}", None, None, True), (' {"speed": 80, "speed": "81"} ', "81", None, True),
    ('{"speed": -0, "city": null, "x": "' + "\\\\" * 20_000 + '"}', "-0", None, True)])
def test_json_values_keep_their_text(spark, text, speed, city, is_object):
    row = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t"), ["speed", "city"]).alias("p")).first()[0]
    assert (row["speed"], row["city"], row["_corrupt"]) == (speed, city, None if is_object else text)


def _readings(random, count):
    """Made-up readings: one plate with half of them, equal times, repeats and unusable fields."""
    payloads = []
    for i in range(count):
        plate = "HOT 1" if i % 2 else random.choice(["A", "B", "C", None])
        at = START + dt.timedelta(seconds=int(random.integers(0, 40)) * 900)
        payloads.append(json.dumps({
            "iottimestamp": random.choice([str(at), str(at), str(at), "not-a-time"]) if i % 9 == 0 else str(at),
            "licensePlate": None if plate is None else str(plate),
            "longitude": random.choice(["-83.0", "-83.00", "-84.5", "-90.25"]), "city": "x", "state": "y",
            "latitude": random.choice(["40.0", "41.5", "x"]) if i % 7 == 0 else "40.0",
            "speed": str(random.integers(60, 100))}).encode())
    return payloads + payloads[:20]


def _distance(a, b):
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("chunk_seconds", [900, 7200, 10_000_000])
def test_impossible_trips_match_plain_python(spark, chunk_seconds):
    payloads = _readings(np.random.default_rng(2), 400)
    first, plates = {}, defaultdict(list)
    for i, payload in enumerate(payloads, 1):
        first.setdefault(payload, i)
    for payload, i in first.items():
        r = json.loads(payload)
        if r["licensePlate"] is not None and r["iottimestamp"] != "not-a-time" and r["latitude"] != "x":
            plates[r["licensePlate"]].append((dt.datetime.fromisoformat(r["iottimestamp"]), i,
                                              (float(r["longitude"]), float(r["latitude"]))))
    want = {}
    for plate, rows in plates.items():
        rows.sort()
        for (t, i, p), (u, j, q) in zip(rows, rows[1:]):
            if _distance(p, q) > 250 * (u - t).total_seconds() / 3600:
                want[j] = (plate, i, _distance(p, q))
    got = {r["record_id"]: (r["licensePlate"], r["previous_record_id"], r["distance_km"])
           for r in impossible_trips(B.records(spark, payloads), chunk_seconds=chunk_seconds).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    for record, (plate, previous, distance) in want.items():
        assert got[record][:2] == (plate, previous) and math.isclose(got[record][2], distance, rel_tol=1e-9)


def test_digests_match_plain_python_and_a_rerun_adds_none(spark, tmp_path):
    payloads = _readings(np.random.default_rng(3), 300)
    owners = [("Ada", "L", "HOT 1", "2025550101"), ("Bo", "L", "HOT 1", "(202)555-0101"), ("Cy", "R", "A", "2025550101"),
              ("Di", "M", "B", "n/a"), ("Ed", "P", "C", "2025550109"), ("Ed", "P", "C", "2025550109"), ("No", "One", None, "2025550110")]
    phones = {"HOT 1": "+12025550101", "A": "+12025550101", "C": "+12025550109"}
    want = defaultdict(list)
    for payload in set(payloads):
        r = json.loads(payload)
        if int(r["speed"]) > 75 and r["iottimestamp"] != "not-a-time" and r["licensePlate"] in phones:
            want[r["iottimestamp"][:10], phones[r["licensePlate"]]].append((int(r["speed"]), r["licensePlate"]))
    outbox, records, drivers = str(tmp_path / "outbox"), B.records(spark, payloads), B.drivers(spark, owners)
    # The first run only knows half of the records; digests that it wrote are not sent again.
    add_digests(driver_digests(records.where("record_id <= 5"), drivers), outbox)
    early = Counter(tuple(r) for r in read_digests(spark, outbox).collect())
    for _ in range(2):
        add_digests(driver_digests(records, drivers), outbox)
        rows = read_digests(spark, outbox).collect()
        assert {(str(r["day"]), r["endpoint"]) for r in rows} == want.keys() and len(rows) == len(want)
        assert not early - Counter(map(tuple, rows))
    for r in driver_digests(records, drivers).collect():
        found = want[str(r["day"]), r["endpoint"]]
        assert (r["violations"], r["plates"], r["max_speed"]) == (len(found), len({p for _, p in found}), max(found)[0])


@pytest.mark.parametrize("ranges", [1, 4, 16, 500])
def test_plate_ranges_are_even_and_hold_every_row_once(spark, ranges):
    random = np.random.default_rng(7)
    # Made-up plates: a very common one, missing ones, other cases and letters.
    plates = ["HOT 1"] * 300 + [None] * 40 + [f"{random.integers(0, 999):03d} ü" for _ in range(500)] + ["a'b", "A'b", ""]
    rows = sorted(plate_ranges(B.drivers(spark, [("x", "y", p, "1") for p in plates]), ranges).collect())
    assert [r["range_no"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= ranges
    assert rows[0]["lower"] is None and rows[-1]["upper"] is None
    assert all(a["upper"] == b["lower"] for a, b in zip(rows, rows[1:]))
    for r in rows:
        inside = [p for p in plates if (p is None and r["range_no"] == 1) or (p is not None and (
            r["lower"] is None or r["lower"].encode() <= p.encode()) and (r["upper"] is None or p.encode() < r["upper"].encode()))]
        assert r["rows"] == len(inside) <= 1.2 * len(plates) / ranges + 300


def test_empty_registry_is_one_open_range(spark):
    assert [tuple(r) for r in plate_ranges(B.drivers(spark, [])).collect()] == [(1, None, None, 0)]
