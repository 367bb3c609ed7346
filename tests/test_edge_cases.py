"""Edge cases of sessions, CSV lines, plate variants and deduplication,
checked against plain-Python versions on small made-up inputs."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import alerts as A
from roadwatch.operators import analytics as AN
from roadwatch.operators import devices as D
from roadwatch.operators import readings as R
from roadwatch.sources import tables
from roadwatch.sources.registry import text_ranges
from tests import builders as B


def _python_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_plate = collections.defaultdict(list)
    for plate, t, speed in rows:
        by_plate[plate].append((t, speed))
    out = set()
    for plate, items in by_plate.items():
        items.sort(key=lambda x: x[0])
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[0] - prev[0] >= gap:
                out.add(_summary(plate, session, gap))
                session = []
            session.append(cur)
        out.add(_summary(plate, session, gap))
    return out


def _summary(plate, session, gap):
    speeds = [s for _, s in session if s is not None]
    return (plate, session[0][0], session[-1][0] + gap, len(session),
            sum(1 for s in speeds if s > 75), max(speeds) if speeds else None)


def test_sessions_match_python_across_chunk_edges(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    # Made-up readings: a busy plate with gaps just under, at and over 30
    # minutes, ties, and readings that straddle chunk edges.
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 59, 299, 300, 301, 1799, 1800, 1801, 3600, 7200]))
        rows.append(("HOT 0001", t, rnd.choice([None, 60, 76, 90, 120])))
    for p in range(20):
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        for _ in range(rnd.randint(1, 6)):
            t += dt.timedelta(minutes=rnd.choice([1, 29, 30, 31, 90]))
            rows.append((f"PL{p:03d}", t, rnd.choice([50, 80])))
    payloads = [B.reading_payload(0, plate, None if s is None else str(s)).replace(
        b"2020-07-01 10:00:00.000001", t.strftime("%Y-%m-%d %H:%M:%S.%f").encode()) for plate, t, s in rows]
    readings = R.parse_records(B.records(spark, payloads))
    for chunk in (60, 300, 1800):
        got = {(r.licensePlate, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None),
                r.readings, r.violations, r.max_speed)
               for r in AN.drive_sessions(readings, chunk_seconds=chunk).collect()}
        assert got == _python_sessions(rows), chunk
    with pytest.raises(ValueError):
        AN.drive_sessions(readings, chunk_seconds=3600)


def test_csv_line_edge_cases(spark):
    # Made-up camera lines covering the quoting and padding rules.
    lines = [
        (0, "AAA 111,-83,40,X,Y,80"),
        (1, 'AAA 111,-83.0,40.0,"Columbus, East",Ohio,81\r'),
        (2, 'BBB-222,-83.0,40.0,"Say ""Hi""",Ohio,77'),
        (3, "CCC 333,-83.0"),
        (4, ""),
        (5, "\r"),
        (6, " DDD 444 ,-83.0,40.0,City,State,90,extra,fields"),
        (7, "EEE 555,-83.0,40.0,,State,"),
        (8, "FFF 666,-83.0,40.0,City,State,fast"),
        (9, "   "),
    ]
    df = spark.createDataFrame([("f.csv", n, line) for n, line in lines],
                               "file_name string, line_no bigint, line string")
    rejects = {r.line_no: r.reason for r in D.line_rejects(df).collect()}
    assert rejects == {3: "short_line", 4: "blank", 5: "blank", 7: "bad_speed", 8: "bad_speed",
                       9: "short_line"}
    stamp = F.lit(dt.datetime(2026, 3, 1, 12, 0, 0))
    payloads = {r.line_no: json.loads(r.payload) for r in D.payloads(df, stamp).collect()}
    assert set(payloads) == {1, 2, 3, 6, 7, 8, 9}
    assert payloads[1]["city"] == "Columbus, East" and payloads[1]["speed"] == "81"
    assert payloads[2]["city"] == 'Say "Hi"'
    assert payloads[3] == {"iottimestamp": "2026-03-01 12:00:00.000000", "licensePlate": "CCC 333",
                           "longitude": "-83.0"}
    assert payloads[6]["licensePlate"] == " DDD 444 " and payloads[6]["speed"] == "90"
    assert "city" not in payloads[7] and "speed" not in payloads[7]


def test_plate_variants(spark):
    drivers = B.drivers(spark, [("Ada", "Lane", "AAA 111", "1"), ("Bo", "Reed", "AAA 111", "2"),
                                ("Cy", "Moss", "bbb-222", "3"), ("Di", "Park", " ", "4")])
    payloads = [B.reading_payload(1, "aaa 111", "90"), B.reading_payload(2, " AAA 111\t", "91"),
                B.reading_payload(3, "aaa 111", "92"), B.reading_payload(4, "AAA 111", "93"),
                B.reading_payload(5, "BBB-222", "94"), B.reading_payload(6, "", "95"),
                B.reading_payload(7, "ááá 111", "96")]
    violations = R.speeding(R.parse_records(B.records(spark, payloads)))
    got = {(r.reading_plate, r.registry_plate): r.violations
           for r in A.plate_variant_matches(violations, drivers).collect()}
    assert got == {("aaa 111", "AAA 111"): 2, (" AAA 111\t", "AAA 111"): 1,
                   ("BBB-222", "bbb-222"): 1}


def test_first_deliveries_is_idempotent(spark):
    payloads = [B.reading_payload(1, "AAA 111", "90")] * 3 + [B.reading_payload(2, "BBB-222", "70")]
    once = R.first_deliveries(B.records(spark, payloads))
    twice = R.first_deliveries(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r.record_id for r in once.collect()) == [1, 4]


def test_hot_plate_with_a_third_of_the_rows(spark):
    # Made-up readings: one plate holds a third of them, and one payload is
    # delivered many times over.
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    for i in range(3000):
        plate = "HOT 0001" if i % 3 == 0 else f"P{rnd.randint(0, 300):04d}"
        t = base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        rows.append((plate, t, rnd.randint(50, 120)))
    payloads = [B.reading_payload(0, p, str(s)).replace(
        b"2020-07-01 10:00:00.000001", t.strftime("%Y-%m-%d %H:%M:%S.%f").encode()) for p, t, s in rows]
    payloads += [payloads[0]] * 500
    records = B.records(spark, payloads)
    drivers = B.drivers(spark, [("Ada", "Lane", "HOT 0001", "2025550101"),
                                ("Bo", "Reed", "HOT 0001", "2025550102")])

    unique = R.distinct_readings(records)
    per_plate = {r.licensePlate: (r.violations, r.max_speed)
                 for r in AN.violations_per_plate(R.speeding(unique)).collect()}
    hot = [s for p, _, s in rows if p == "HOT 0001" and s > 75]
    assert per_plate["HOT 0001"] == (len(hot), max(hot))

    alerts = A.speeding_alerts(R.speeding(R.parse_records(records)), drivers)
    hot_records = sum(1 for p, _, s in rows if p == "HOT 0001" and s > 75) + (
        500 if rows[0][0] == "HOT 0001" and rows[0][2] > 75 else 0)
    assert alerts.count() == 2 * hot_records
    first = A.first_alert_per_plate(alerts).collect()
    assert len(first) == 1 and first[0].first_name == "Ada"

    sessions = AN.drive_sessions(unique).where("licensePlate = 'HOT 0001'")
    assert sessions.agg(F.sum("readings")).first()[0] == sum(1 for p, _, _ in rows if p == "HOT 0001")
    assert R.first_deliveries(records).count() == len(set(payloads))


def test_owner_groups_on_a_long_chain(spark):
    from roadwatch.operators import registry as G
    # Made-up registry: plate i shares a phone with plate i + 1, so all 120
    # plates form one group linked only through a long chain, plus a loner
    # and rows with invalid phones or no plate.
    rows = []
    for i in range(120):
        rows.append((f"F{i}", "Chain", f"PL{i:04d}", f"202555{i:04d}"))
        rows.append((f"G{i}", "Chain", f"PL{i + 1:04d}" if i < 119 else "PL0000", f"202555{i:04d}"))
    rows += [("Lo", "Ner", "ZZZ 999", "n/a"), ("No", "Plate", None, "2025550000")]
    groups = {r.licenseplate: (r.group_id, r.group_plates)
              for r in G.owner_groups(B.drivers(spark, rows)).collect()}
    assert groups["ZZZ 999"] == ("ZZZ 999", 1)
    chain = {k: v for k, v in groups.items() if k.startswith("PL")}
    assert len(chain) == 120 and set(chain.values()) == {("PL0000", 120)}


def test_canonical_plate_agrees_across_engines(spark):
    import duckdb
    from roadwatch.operators.alerts import canonical_plate
    from roadwatch.plans import reading_sql
    # Made-up plates with Unicode spaces, tabs and non-ASCII letters.
    plates = ["\u00a0AAA 111\u3000", "\u00e1\u00e1\u00e1 111", "\tbbb-222 ", "x\u2028", " ", "Ab c\u200a"]
    df = spark.createDataFrame([(p,) for p in plates], "p string")
    got = {r.p: r.c for r in df.select("p", canonical_plate(F.col("p")).alias("c")).collect()}
    white = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
             + "\u2028\u2029\u202f\u205f\u3000")
    expected = {p: p.strip(white).translate(str.maketrans("abcdefghijklmnopqrstuvwxyz",
                                                          "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                for p in plates}
    assert got == expected
    con = duckdb.connect()
    expr = reading_sql._CANON.replace("PLATE", "p")
    rows = con.execute(f"SELECT p, {expr} FROM (SELECT unnest(?) AS p)", [plates]).fetchall()
    assert dict(rows) == expected


def test_long_quoted_device_fields(spark):
    from pyspark.sql import functions as F
    from roadwatch.functions.csvline import csv_field_count
    lines = ['a,"' + "x," * 50_000 + '",b', 'a,"' + '""' * 20_000 + ',",b']  # made up for the test
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in rows.select(csv_field_count(F.col("line"))).collect()] == [3, 3]


def test_text_ranges_cover_every_registry_row_once(spark, sf001):
    drivers = tables.drivers(spark, sf001)
    ranges = text_ranges("licenseplate", ["5", "H", "R", "O'"])
    met = sum((F.coalesce(F.expr(r), F.lit(False)).cast("int") for r in ranges), F.lit(0))
    assert drivers.where(met != 1).count() == 0
    assert len(ranges) == 5
