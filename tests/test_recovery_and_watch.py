"""Missed alerts, registry loads, payload schema, camera levels and the watch over silent cameras."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.functions.jsontext import key_types
from roadwatch.operators import levels, recovery, registry
from roadwatch.sinks.published import PublishedTable
from roadwatch.sources.tables import RECORD_SCHEMA
from roadwatch.streaming.sources import record_stream
from roadwatch.streaming.watch import read_silences, start_camera_watch
from tests import builders as B

ALERT_LOG = "alert_id long, batch_id long, record_id long, written_at timestamp"


def _fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_published_table_changes_whole_and_survives_failed_writes(spark, scratch):
    table = PublishedTable(os.path.join(_fresh(scratch, "published"), "t"), "n int")
    assert table.read(spark).count() == 0
    table.append(spark.createDataFrame([(1,)], "n int"))
    before = table.read(spark)
    with pytest.raises(Exception):
        table.replace(spark.sql("SELECT CAST(raise_error('stop') AS int) AS n"))
    assert [r.n for r in table.read(spark).collect()] == [1]
    table.append(spark.createDataFrame([(2,)], "n int"))
    assert sorted(r.n for r in table.read(spark).collect()) == [1, 2]
    table.replace(table.read(spark).selectExpr("n * 10 AS n"))
    assert sorted(r.n for r in table.read(spark).collect()) == [10, 20]
    assert [r.n for r in before.collect()] == [1]


def test_missed_alerts_are_written_once(spark, scratch):
    one, two, slow = (B.reading_payload(n, plate, speed) for n, plate, speed in
                      [(1, "AAA 111", "90"), (2, "BBB-222", "91"), (3, "AAA 111", "60")])
    nobody = B.reading_payload(4, "ZZZ 999", "99")
    records = B.records(spark, [one, two, one, slow, nobody, two, B.reading_payload(5, None, "88")])
    drivers = B.drivers(spark, B.GOLDEN_DRIVERS + B.GOLDEN_DRIVERS[:2] + [("No", "Plate", None, "2025550199")])
    # The copy of the first violation was alerted, so that violation is settled.
    log = spark.createDataFrame([(1, 1, 3, B.T0), (2, 1, 77, B.T0)], ALERT_LOG)
    output = PublishedTable(os.path.join(_fresh(scratch, "recovered"), "t"), recovery.RECOVERED_SCHEMA)
    for _ in range(2):
        recovery.write_missed_alerts(records, drivers, log, output)
        owed = [(r.record_id, r.first_name, r.speed) for r in output.read(spark).collect()]
        assert sorted(owed) == [(2, "Bo", 91), (2, "Cy", 91)]


def test_registry_update_replaces_drivers_and_repeats_without_change(spark):
    old = B.drivers(spark, [("Ada", "Lane", "AAA 111", "1"), ("Ada", "Lane", "AAA 111", "2"),
                            ("ada", "Lane", "AAA 111", "3"), (None, "Reed", None, "4"), ("Cy", "Reed", "C", "5"),
                            ("Cy", "Reed", "C", "5")])
    delivery = spark.createDataFrame(
        [("Ada", "Lane", "AAA 111", None, None, "8", 70), ("Ada", "Lane", "AAA 111", None, None, "9", 80),
         ("Ada", "Lane", "AAA 111", None, None, "9", 90), (None, "Reed", None, None, None, "7", None)],
        "first_name string, last_name string, licensePlate string, email string, address string, "
        "phoneNumber string, speed int")
    once = registry.updated_registry(old, delivery)
    assert sorted(r.myphone for r in once.collect()) == ["3", "5", "7", "8", "9"]
    assert sorted(map(str, registry.updated_registry(once, delivery).collect())) == sorted(map(str, once.collect()))


@pytest.mark.parametrize("text,expected", [
    ('{"a":"81","b":81,"c":-1.5e3,"d":true,"e":null,"f":{"a":1},"g":[1,"x"]}',
     {"a": "string", "b": "number", "c": "number", "d": "boolean", "e": "null", "f": "object", "g": "array"}),
    ('{"a":1,"A":"x","a":"{"}', {"a": "string", "A": "string"}),
    ('{"a":"x","b":1e999,"a":{"b":"\\""}}', {"a": "object", "b": "number"}),
    ('{"":"","q\\"uote":"\\u0041\\\\"}', {"": "string", 'q"uote': "string"}),
    ("{}", {}), ("", None), ("[]", None), ("null", None), ('"text"', None), ('{"a":1', None), ('{"a":1} x', None),
    ('{"a":1},{"b":1}', None), ("{'a':1}", None), ('{"a":NaN}', None), (None, None)])
def test_key_types(spark, text, expected):
    found = spark.createDataFrame([(text,)], "t string").select(key_types(F.col("t")).alias("k")).first().k
    assert (None if found is None else {e.key: e.value_type for e in found}) == expected


def _solved_levels(rows, shrinkage):
    """The same least squares problem, solved as one dense system."""
    cameras, plates = sorted({r[0] for r in rows}, key=str), sorted({r[1] for r in rows})
    system = np.zeros((len(rows) + len(plates), len(cameras) + len(plates)))
    target = np.zeros(len(system))
    for i, (camera, plate, speed) in enumerate(rows):
        system[i, cameras.index(camera)] = system[i, len(cameras) + plates.index(plate)] = 1
        target[i] = speed
    for i in range(len(plates)):
        system[len(rows) + i, len(cameras) + i] = shrinkage ** 0.5
    return dict(zip(cameras, np.linalg.lstsq(system, target, rcond=None)[0]))


@pytest.mark.parametrize("shrinkage", [5.0, 0.01])
def test_camera_levels_match_a_dense_solution(spark, scratch, shrinkage):
    random = np.random.default_rng(7)
    # One plate has a third of all readings; one camera has no name and another sees a single vehicle.
    rows = [(f"c{random.integers(6)}" if n % 7 else None, "hot" if n % 3 == 0 else f"p{random.integers(25)}",
             int(random.integers(40, 120))) for n in range(400)] + [("lone", "only", 200)]
    records = spark.createDataFrame(
        [(n, "s", camera, B.T0, json.dumps({"licensePlate": plate, "speed": str(speed), "n": n}).encode())
         for n, (camera, plate, speed) in enumerate(rows)]
        + [(900, "s", "c0", B.T0, b"{}"), (901, "s", "c0", B.T0, None)], RECORD_SCHEMA)
    found = levels.camera_levels(levels.camera_plate_sums(records), _fresh(scratch, "levels"), shrinkage).collect()
    expected = _solved_levels(rows, shrinkage)
    assert {r.partition_key for r in found} == set(expected)
    for r in found:
        assert r.level == pytest.approx(expected[r.partition_key], abs=1e-4)
        assert r.mean_speed == pytest.approx(np.mean([s for c, _, s in rows if c == r.partition_key]))


def test_camera_levels_of_no_readings(spark, scratch):
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    assert levels.camera_levels(levels.camera_plate_sums(empty), _fresh(scratch, "levels")).count() == 0


def test_silences_do_not_depend_on_batches_or_order(spark, scratch):
    hour = dt.timedelta(hours=1)
    arrivals = {"steady": range(0, 200, 12), "exactly": [0, 24, 48, 199], "back": [3, 60, 61, 199.5],
                "gone": [5, 6, 90], None: [0, 180], "late": [170]}
    rows = [(n, "s", camera, B.T0 + hour * h, b"x") for n, (camera, h) in enumerate(
        (camera, h) for camera, hours in arrivals.items() for h in hours)]
    latest = max(r[3] for r in rows)
    expected = set()
    for camera, hours in arrivals.items():
        times = [B.T0 + hour * h for h in hours] + [None]
        expected |= {(camera, a, b) for a, b in zip(times, times[1:]) if (b or latest) - a > 24 * hour}
    assert ("gone", B.T0 + 90 * hour, None) in expected
    for seed, batches in [(1, 1), (2, 3)]:
        root = _fresh(scratch, "watch")
        inbox = os.path.join(root, "input")
        mixed = [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]
        for n in range(batches):
            spark.createDataFrame(mixed[n::batches], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
            # Started anew for each part, as after a stop.
            start_camera_watch(record_stream(spark, inbox), root).awaitTermination()
        found = read_silences(spark, root).selectExpr(
            "partition_key", "unix_micros(silent_from) AS a", "unix_micros(silent_until) AS b").collect()
        micros = lambda t: None if t is None else round(t.timestamp() * 1e6)
        assert sorted(map(str, map(tuple, found))) == sorted(str((c, micros(a), micros(b))) for c, a, b in expected)
