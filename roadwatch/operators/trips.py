"""Trips that no vehicle can make: one plate, two places, too little time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.readings import event_time
from roadwatch.operators.neighbours import with_neighbour
from roadwatch.operators.readings import distinct_readings

EARTH_RADIUS_KM = 6371.0
COORDINATE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
MICROS_PER_HOUR = 3_600_000_000


def great_circle_km(from_longitude: Column, from_latitude: Column, longitude: Column, latitude: Column) -> Column:
    """Distance over the ground between two places given in degrees."""
    one, other = F.radians(from_latitude), F.radians(latitude)
    across = F.pow(F.sin((other - one) / 2), F.lit(2)) + F.cos(one) * F.cos(other) * F.pow(
        F.sin(F.radians(longitude - from_longitude) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across)))


def impossible_trips(records: DataFrame, max_kmh: float = 250.0, chunk_seconds: int = 3600) -> DataFrame:
    """Neighbouring readings of a plate that it could only make faster than ``max_kmh``.

    Identical payloads count once.  Readings without a plate, a time or a place are left
    out.  At equal times any distance is too far.  A plate's readings are ordered in pieces
    of ``chunk_seconds``, so one that is read everywhere does not burden a single task.
    """
    readings = distinct_readings(records, ["iottimestamp", "licensePlate", "longitude", "latitude"]).where(
        F.col("licensePlate").isNotNull() & F.col("longitude").rlike(COORDINATE_PATTERN)
        & F.col("latitude").rlike(COORDINATE_PATTERN))
    placed = readings.select(
        "licensePlate", event_time(F.col("iottimestamp")).alias("event_time"), "record_id",
        F.col("longitude").cast("double").alias("longitude"), F.col("latitude").cast("double").alias("latitude"),
    ).where("event_time is not null")
    pairs = with_neighbour(
        placed, ["licensePlate"], ["event_time", "record_id"],
        F.floor(F.unix_seconds("event_time") / F.lit(chunk_seconds)),
        ["record_id", "event_time", "longitude", "latitude"], "previous").where("previous is not null")
    distance = great_circle_km(F.col("previous.longitude"), F.col("previous.latitude"),
                               F.col("longitude"), F.col("latitude"))
    hours = (F.unix_micros("event_time") - F.unix_micros("previous.event_time")) / F.lit(MICROS_PER_HOUR)
    return pairs.withColumn("distance_km", distance).where(F.col("distance_km") > max_kmh * hours).select(
        "licensePlate", F.col("previous.record_id").alias("previous_record_id"), "record_id",
        F.col("previous.event_time").alias("previous_time"), "event_time", "distance_km")
