"""What the stream's payloads really carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.jsontext import key_types
from roadwatch.functions.readings import payload_text


def payload_schema(records: DataFrame) -> DataFrame:
    """Per key and JSON type of value: records, cameras, first and last arrival.

    Payloads that are not exactly one JSON object are left out.  Records are first counted by
    camera and by all of their keys and types together, of which there are few; only those
    counts are taken apart by key.
    """
    shapes = records.select("partition_key", "arrival_time", key_types(payload_text(F.col("payload"))).alias("_shape"))
    counts = [F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")]
    by_shape = shapes.groupBy("_shape", "partition_key").agg(
        F.count("*").alias("records"), F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"))
    by_camera = (by_shape.select("*", F.inline("_shape")).groupBy("key", "value_type", "partition_key")
                 .agg(F.sum("records").alias("records"), *counts))
    return by_camera.groupBy("key", "value_type").agg(
        F.sum("records").alias("records"), F.count("partition_key").alias("cameras"), *counts)
