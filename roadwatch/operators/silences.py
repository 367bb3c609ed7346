"""Times in which a roadside camera sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE_SCHEMA = "partition_key string, silent_from timestamp, silent_until timestamp"


def arrival_stretches(records: DataFrame, max_silence: int) -> DataFrame:
    """First and last arrival of each camera in each stretch of ``max_silence`` seconds.

    No silence fits into a stretch, so these rows are all that is needed to find silences.  They
    come out the same in whatever order records arrive.  Works on tables and on streams.
    """
    return (records.where("arrival_time is not null")
            .groupBy("partition_key", F.floor(F.unix_seconds("arrival_time") / F.lit(max_silence)).alias("stretch"))
            .agg(F.min("arrival_time").alias("first_arrival"), F.max("arrival_time").alias("last_arrival"),
                 F.count("*").alias("records")))


def silences(stretches: DataFrame, max_silence: int) -> DataFrame:
    """Silences of more than ``max_silence`` seconds, from one arrival of a camera to its next.

    A silence that lasts until the latest arrival of all cameras has no ``silent_until``.  A
    camera has one row per stretch here, however many records it sends.
    """
    latest = stretches.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
    following = F.lead("first_arrival").over(Window.partitionBy("partition_key").orderBy("stretch"))
    length = F.coalesce(F.unix_micros("silent_until"), F.lit(latest).cast("long")) - F.unix_micros("silent_from")
    return (stretches.select("partition_key", F.col("last_arrival").alias("silent_from"),
                             following.alias("silent_until"))
            .where(length > F.lit(max_silence * 1_000_000)))
