"""Small hand-built inputs in the shapes of the stored tables.

All plates, names, phones and places here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import types as T

from roadwatch.sources.tables import RECORD_SCHEMA

DRIVER_SCHEMA = "first_name string, last_name string, licenseplate string, myphone string, " \
                "email string, address string"

T0 = dt.datetime(2020, 7, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def reading_payload(n: int, plate, speed, raw: str | None = None) -> bytes:
    if raw is not None:
        return raw.encode("utf-8")
    body = {"iottimestamp": f"2020-07-01 10:00:{n:02d}.000001", "licensePlate": plate,
            "longitude": "-83.0", "latitude": "40.0", "city": "Columbus", "state": "Ohio",
            "speed": speed}
    return json.dumps(body).encode("utf-8")


def records(spark, payloads: list[bytes], shard: str = "shardId-000000000000"):
    rows = [(i + 1, shard, f"cam-{i % 3}", T0 + dt.timedelta(seconds=i), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def drivers(spark, rows):
    full = [tuple(r) + (None,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, DRIVER_SCHEMA)


# Registry of the golden batch: one plate with two owners, a NULL phone,
# an extension phone and a plate holding a quote.
GOLDEN_DRIVERS = [
    ("Ada", "Lane", "AAA 111", "2025550101"),
    ("Bo", "Reed", "BBB-222", "2025550102"),
    ("Cy", "Reed", "BBB-222", "2025550103"),
    ("Di", "Moss", "CCC 333", None),
    ("Ed", "Park", "D'D 444", "(202)555-0105x12"),
    ("Flo", "Hart", "EEE 555", "2025550106"),
]


def golden_payloads() -> list[bytes]:
    """Thirteen readings covering the limit, owners, casts, rejects and a copy."""
    rows = [
        reading_payload(1, "AAA 111", "75"),
        reading_payload(2, "AAA 111", "76"),
        reading_payload(3, "AAA 111", "110"),
        reading_payload(4, "BBB-222", "90"),
        reading_payload(5, "ZZZ 999", "100"),
        reading_payload(6, "CCC 333", "75.9"),
        reading_payload(7, "CCC 333", "76.0"),
        reading_payload(8, "CCC 333", "abc"),
        reading_payload(9, "aaa 111", "95"),
        reading_payload(10, None, "99"),
        reading_payload(11, "D'D 444", "80"),
        reading_payload(12, None, None, raw='{"iottimestamp":'),
    ]
    rows.append(rows[1])
    return rows


def alert_entry(event_id: str, data: str | None):
    return {"eventID": event_id, "eventSource": "test",
            "kinesis": {"partitionKey": "k", "sequenceNumber": "1", "data": data,
                        "approximateArrivalTimestamp": T0}}


def b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


ALERT_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("envelope_id", T.LongType()),
    T.StructField("invoked_at", T.TimestampType()),
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventID", T.StringType()),
        T.StructField("eventSource", T.StringType()),
        T.StructField("kinesis", T.StructType([
            T.StructField("partitionKey", T.StringType()),
            T.StructField("sequenceNumber", T.StringType()),
            T.StructField("data", T.StringType()),
            T.StructField("approximateArrivalTimestamp", T.TimestampType())]))]))),
])

TAGGED = T.MapType(T.StringType(), T.StructType([
    T.StructField("S", T.StringType()), T.StructField("N", T.StringType()),
    T.StructField("NULL", T.BooleanType())]))

CHANGE_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("envelope_id", T.LongType()),
    T.StructField("invoked_at", T.TimestampType()),
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventID", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("eventSource", T.StringType()),
        T.StructField("dynamodb", T.StructType([
            T.StructField("ApproximateCreationDateTime", T.TimestampType()),
            T.StructField("Keys", TAGGED), T.StructField("NewImage", TAGGED),
            T.StructField("OldImage", TAGGED),
            T.StructField("SequenceNumber", T.StringType()),
            T.StructField("StreamViewType", T.StringType())]))]))),
])


def s(value):
    return {"S": value, "N": None, "NULL": None}


def n(value):
    return {"S": None, "N": value, "NULL": None}


def change(event_id, name, seq, plate, ts, image=None, old=None):
    return {"eventID": event_id, "eventName": name, "eventSource": "test",
            "dynamodb": {"ApproximateCreationDateTime": T0,
                         "Keys": {"licensePlate": s(plate), "iottimestamp": s(ts)},
                         "NewImage": image, "OldImage": old, "SequenceNumber": seq,
                         "StreamViewType": "NEW_AND_OLD_IMAGES"}}


def image(plate, ts, city="Columbus", state="Ohio", speed=n("80")):
    out = {"iottimestamp": s(ts), "licensePlate": s(plate), "longitude": s("-83.0"),
           "latitude": s("40.0"), "city": s(city), "state": s(state)}
    if speed is not None:
        out["speed"] = speed
    return out
