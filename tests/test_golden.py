"""Hand-written edge cases for parsing, matching, notices and the change feed."""

import json

from pyspark.sql import functions as F

from roadwatch.functions.phones import phone_endpoint
from roadwatch.functions.readings import event_time, speed_value
from roadwatch.operators import alerts as A
from roadwatch.operators import readings as R
from tests import builders as B


def _golden(spark):
    recs = B.records(spark, B.golden_payloads())
    drv = B.drivers(spark, B.GOLDEN_DRIVERS)
    return recs, drv


def test_golden_batch_counts(spark):
    recs, drv = _golden(spark)
    violations = R.speeding(R.parse_records(recs))
    assert violations.count() == 9
    assert A.speeding_alerts(violations, drv).count() == 7
    unreg = A.unregistered_violations(violations, drv)
    assert sorted(r.record_id for r in unreg.collect()) == [5, 9, 10]
    reg = A.registered_violations(violations, drv)
    assert reg.count() + unreg.count() == violations.count()


def test_golden_alert_json(spark):
    recs, drv = _golden(spark)
    alerts = A.speeding_alerts(R.speeding(R.parse_records(recs)), drv)
    rec = A.alert_records(alerts).where("record_id = 2").first()
    assert json.loads(rec.value) == {
        "iottimestamp": "2020-07-01 10:00:02.000001", "licensePlate": "AAA 111",
        "longitude": "-83.0", "latitude": "40.0", "city": "Columbus", "state": "Ohio",
        "speed": 76, "first_name": "Ada", "last_name": "Lane", "myphone": "2025550101"}
    assert rec.value.startswith('{"iottimestamp"')
    import hashlib
    assert rec.key == hashlib.sha256(rec.value.encode("utf-8")).hexdigest()


def test_golden_rejects(spark):
    recs, _ = _golden(spark)
    rejects = {r.record_id: r.reason for r in R.reading_rejects(recs).collect()}
    assert rejects == {8: "bad_speed", 12: "malformed_json"}


def test_first_alert_per_plate_takes_smallest_record_then_owner(spark):
    recs, drv = _golden(spark)
    first = A.first_alert_per_plate(A.speeding_alerts(R.speeding(R.parse_records(recs)), drv))
    got = {r.licensePlate: (r.record_id, r.first_name) for r in first.collect()}
    assert got == {"AAA 111": (2, "Ada"), "BBB-222": (4, "Bo"), "CCC 333": (7, "Di"),
                   "D'D 444": (11, "Ed")}


def test_speed_text_cases(spark):
    cases = {"75.9": 75, "76.0": 76, "1e2": None, "abc": None, "": None, "2147483648": None,
             " 81 ": 81, "-5": -5, ".5": None, "81.5": 81, "+7": 7, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", speed_value(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_event_time_forms(spark):
    df = spark.createDataFrame([("2020-07-01 10:00:00",), ("2020-07-01 10:00:00.000000",),
                                ("2020-07-01 10:00:00.5",), ("not-a-time",), (None,),
                                ("2020-02-30 10:00:00",), ("2020-07-01T10:00:00",)], "t string")
    got = [r.e for r in df.select(event_time(F.col("t")).alias("e")).collect()]
    assert got[0] == got[1] and got[0] is not None
    assert got[2] is not None and got[3] is None and got[4] is None
    assert got[5] is None and got[6] is None


def test_payload_parsing_edges(spark):
    # Made-up payloads, some deliberately corrupted (invalid UTF-8, non-objects).
    payloads = [b'{"speed": 80, "licensePlate": "X"}', b"[]", b"42", b"null", b"",
                b'{"LicensePlate": "Y", "speed": "90"}', b'{"city": "\xff\xfeAb", "speed": "77"}',
                b'{"licensePlate":"Z","speed":"88","extra":1}']
    rows = R.parse_records(B.records(spark, payloads)).orderBy("record_id").collect()
    assert (rows[0].licensePlate, rows[0].speed) == ("X", 80)
    assert all(r.licensePlate is None and r.speed is None for r in rows[1:5])
    assert rows[5].licensePlate is None and rows[5].speed == 90
    assert rows[6].city == "��Ab"
    assert (rows[7].licensePlate, rows[7].speed) == ("Z", 88)


def test_phone_endpoints(spark):
    cases = {"2025550101": "+12025550101", "(202)555-0105x12": "+12025550105",
             "202.555.0106": "+12025550106", "+1-202-555-0107x9": "+12025550107",
             "001-202-555-0108": "+12025550108", "555": None, "": None, None: None,
             "n/a": None, "12025550109": "+12025550109"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.e for r in df.select("p", phone_endpoint(F.col("p")).alias("e")).collect()}
    assert got == cases


def test_cluster_conf_scales_with_input():
    from roadwatch.session import cluster_conf
    big = cluster_conf(100 * 1024**4, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_conf(10 * 1024**2, executor_cores=8, executors=10)
    assert int(small["spark.sql.shuffle.partitions"]) == 240
