"""Jobs without SQL, checked against plain-Python versions or their bounds."""

import collections
import csv
import io
import json
import math
import os
import re

import duckdb
import pytest

from roadwatch.plans import devices, registry, reports, streams
from roadwatch.plans.reading_sql import READINGS_CTE
from tests.compare import duckdb_connection

SPEED = re.compile(r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$")
PHONE = re.compile(r"^(?:\+?1|001)?[-. ]?\(?([0-9]{3})\)?[-. ]?([0-9]{3})[-. ]?([0-9]{4})(?:x[0-9]+)?$")


def _device_lines(folder):
    return duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/device_lines.parquet'").fetchall()


def _split(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None, 0
    fields = next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True))
    return [f if f != "" else None for f in fields], len(fields)


def _speed(text):
    m = SPEED.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def test_device_rejects_match_python_csv(spark, sf001):
    expected = {}
    for file_name, line_no, line in _device_lines(sf001):
        if line_no < 1:
            continue
        fields, n = _split(line)
        if fields is None:
            expected[(file_name, line_no)] = "blank"
        elif n < 6:
            expected[(file_name, line_no)] = "short_line"
        elif fields[5] is None or not SPEED.match(fields[5]):
            expected[(file_name, line_no)] = "bad_speed"
    got = {(r.file_name, r.line_no): r.reason for r in devices.device_line_rejects(spark, sf001).collect()}
    assert got == expected


def test_device_payloads_match_python_csv(spark, sf001):
    import datetime as dt
    stamp = dt.datetime(2026, 3, 5, 12, 0, 0, 123456)
    expected = {}
    for file_name, line_no, line in _device_lines(sf001):
        if line_no < 1:
            continue
        fields, _ = _split(line)
        if fields is None:
            continue
        fields = (fields + [None] * 6)[:6]
        names = ["licensePlate", "longitude", "latitude", "city", "state", "speed"]
        body = {"iottimestamp": "2026-03-05 12:00:00.123456"}
        body.update({k: v for k, v in zip(names, fields) if v is not None})
        expected[(file_name, line_no)] = body
    got = {(r.file_name, r.line_no): json.loads(r.payload)
           for r in devices.device_replay(spark, sf001, stamp=stamp).collect()}
    assert got == expected
    firsts = devices.device_payloads(spark, sf001, count=3, stamp=stamp).collect()
    by_file = collections.defaultdict(list)
    for key in sorted(expected):
        by_file[key[0]].append(key[1])
    assert sorted((r.file_name, r.line_no) for r in firsts) == sorted(
        (f, n) for f, ns in by_file.items() for n in ns[:3])
    assert devices.device_payloads(spark, sf001, count=0, stamp=stamp).count() == len(expected)


def test_device_alerts_match_python_csv(spark, sf001):
    owners = collections.defaultdict(list)
    for first, last, plate, phone in duckdb.sql(
            f"SELECT first_name, last_name, licenseplate, myphone FROM '{sf001}/drivers.parquet'").fetchall():
        if plate is not None:
            owners[plate].append((first, last, phone))
    expected = collections.Counter()
    for file_name, line_no, line in _device_lines(sf001):
        if line_no < 1:
            continue
        fields, _ = _split(line)
        if fields is None:
            continue
        fields = (fields + [None] * 6)[:6]
        speed = _speed(fields[5])
        if speed is None or speed <= 75:
            continue
        for o in owners.get(fields[0], []):
            expected[(file_name, line_no, *fields[:5], speed, *o)] += 1
    got = collections.Counter(tuple(r) for r in devices.device_to_alerts(spark, sf001).collect())
    assert got == expected


def test_owner_groups_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = duckdb.sql(f"SELECT licenseplate, myphone FROM '{sf001}/drivers.parquet'").fetchall()
    for plate, phone in rows:
        if plate is None:
            continue
        parent.setdefault(plate, plate)
        m = PHONE.match(phone) if phone is not None else None
        if m:
            node = ("phone", "+1" + "".join(m.groups()))
            parent.setdefault(node, node)
            a, b = find(plate), find(node)
            if a != b:
                parent[a] = b
    groups = collections.defaultdict(list)
    for p in [p for p in parent if isinstance(p, str)]:
        groups[find(p)].append(p)
    expected = {}
    for members in groups.values():
        gid = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            expected[m] = (gid, len(members))
    got = {r.licenseplate: (r.group_id, r.group_plates) for r in registry.owner_groups(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def _readings_duck(folder):
    con = duckdb_connection(folder)
    return con, READINGS_CTE


def test_approx_distinct_plates_within_bound(spark, sf001):
    con, cte = _readings_duck(sf001)
    exact = dict(con.sql(cte + """
        SELECT CAST(event_time AS DATE), count(DISTINCT licensePlate) FROM readings
        WHERE licensePlate IS NOT NULL AND event_time IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.day: r.plates_estimate for r in reports.approx_distinct_plates(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(lo <= r <= hi + 1 for r in ranks) or (ranks and ranks[0] <= hi + 1 and ranks[-1] >= lo)


def test_speed_percentiles_within_rank_bound(spark, sf001):
    con, cte = _readings_duck(sf001)
    per_state = collections.defaultdict(list)
    for state, speed in con.sql(cte + " SELECT state, speed FROM readings WHERE speed IS NOT NULL "
                                      "AND state IS NOT NULL").fetchall():
        per_state[state].append(speed)
    rows = reports.approx_speed_percentiles(spark, sf001).collect()
    assert {r.state for r in rows} == set(per_state)
    for r in rows:
        vals = per_state[r.state]
        assert r.readings == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, q, v), (r.state, q, v)


def test_arrival_lag_percentiles_within_rank_bound(spark, sf001):
    con, cte = _readings_duck(sf001)
    per_shard = collections.defaultdict(list)
    for shard, lag in con.sql(cte + """ SELECT shard_id,
            (epoch_us(arrival_time) - epoch_us(timezone('UTC', event_time)))::DOUBLE / 1e6
            FROM readings WHERE event_time IS NOT NULL""").fetchall():
        per_shard[shard].append(lag)
    rows = reports.arrival_lag_percentiles(spark, sf001).collect()
    assert {r.shard_id for r in rows} == set(per_shard)
    for r in rows:
        vals = per_shard[r.shard_id]
        assert r.records == len(vals)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert any(math.isclose(v, x, abs_tol=1e-6) for x in vals)
            assert _rank_ok(vals, q, min(vals, key=lambda x: abs(x - v)))


def test_heavy_hitters_meet_the_guarantee(spark, sf001):
    con, cte = _readings_duck(sf001)
    counts = dict(con.sql(cte + " SELECT licensePlate, count(*) FROM readings "
                                "WHERE licensePlate IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.licensePlate: r.count_estimate for r in reports.heavy_hitter_plates(spark, sf001).collect()}
    for plate, c in counts.items():
        if c >= 0.01 * n:
            assert plate in got
        if c < 0.005 * n:
            assert plate not in got
    for plate, est in got.items():
        assert abs(est - counts[plate]) <= 0.001 * n


def test_alert_roundtrip_is_lossless(spark, sf001):
    from roadwatch.plans import detector
    before = collections.Counter(tuple(r) for r in detector.speeding_alerts(spark, sf001).collect())
    after = collections.Counter(tuple(r) for r in streams.alert_roundtrip(spark, sf001).collect())
    assert before == after


def test_archive_lines_parse_back(spark, sf001):
    from roadwatch.plans import archiver
    flat = {(r.envelope_id, r.position): r for r in archiver.flatten_changes(spark, sf001).collect()}
    lines = archiver.archive_records(spark, sf001).collect()
    assert lines
    for r in lines:
        v = json.loads(r.line)
        f = flat[(r.envelope_id, r.position)]
        assert list(v) == ["iottimestamp", "licensePlate", "longitude", "latitude", "city", "state", "speed"]
        assert v == {k: getattr(f, k) for k in v}
    archived = archiver.change_archiver(spark, sf001)
    assert archived.count() == archived.select("eventID").distinct().count()


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_semi_and_anti_partition_violations(spark, data_root, folder_name):
    from roadwatch.plans import detector
    folder = os.path.join(data_root, folder_name)
    v = {r.record_id for r in detector.speeding_readings(spark, folder).collect()}
    reg = {r.record_id for r in detector.registered_speeders(spark, folder).collect()}
    unreg = {r.record_id for r in detector.unregistered_speeders(spark, folder).collect()}
    assert reg | unreg == v and not (reg & unreg)


def test_risk_model_beats_chance_on_a_held_out_week(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    from roadwatch.operators import readings as R
    from roadwatch.operators import risk as RK
    from roadwatch.sources import tables
    features = RK.weekly_features(R.distinct_readings(tables.reading_records(spark, sf001))).checkpoint()
    data = RK.labelled(features)
    held = data.agg(F.max("week_start")).first()[0]
    model = RK.risk_pipeline().fit(data.where(F.col("week_start") < held))
    scored = model.transform(data.where(F.col("week_start") == held))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    base = data.where(F.col("week_start") == held)
    positives = base.where("label = 1").count()
    assert 0 < positives < base.count()
    assert auc > 0.52, auc
    out = reports.speeding_risk_model(spark, sf001)
    plates = R.distinct_readings(tables.reading_records(spark, sf001))
    assert out.count() == out.select("licensePlate").distinct().count()
    assert out.where("p_speeding < 0 OR p_speeding > 1 OR p_speeding IS NULL").count() == 0
    assert out.count() == RK.weekly_features(plates).select("licensePlate").distinct().count()


def test_camera_p85_within_rank_bound(spark, sf001):
    con, cte = _readings_duck(sf001)
    per_camera = collections.defaultdict(list)
    for cam, speed in con.sql(cte + " SELECT partition_key, speed FROM readings "
                                    "WHERE speed IS NOT NULL").fetchall():
        per_camera[cam].append(speed)
    rows = reports.camera_p85_speeds(spark, sf001).collect()
    assert {r.partition_key for r in rows} == set(per_camera)
    for r in rows:
        vals = per_camera[r.partition_key]
        assert r.readings == len(vals)
        assert _rank_ok(vals, 0.85, r.p85_speed)
        assert math.isclose(r.speeding_share, sum(v > 75 for v in vals) / len(vals))
