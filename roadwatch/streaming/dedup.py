"""Dropping redelivered readings from a live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.readings import event_time
from roadwatch.operators import readings as R

DEDUP_COLUMNS = ["record_id", "licensePlate", "event_time", "longitude", "latitude", "city",
                 "state", "speed"]


def dedup_readings(records: DataFrame, delay: str = "3 days") -> DataFrame:
    """Readings with one row per (licensePlate, event_time).

    State for an identity is kept until the watermark passes its event time
    plus ``delay``, so the state stays bounded while every redelivery that
    arrives within the delay is dropped.
    """
    readings = R.parse_records(records).withColumn("event_time", event_time(F.col("iottimestamp")))
    keyed = readings.where(F.col("licensePlate").isNotNull() & F.col("event_time").isNotNull())
    return (keyed.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["licensePlate", "event_time"])
            .select(*DEDUP_COLUMNS))
