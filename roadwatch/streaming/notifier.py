"""The notifier as a continuous job over arriving alert envelopes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import notifications as N


def outbox_stream(envelopes: DataFrame) -> DataFrame:
    """One outbox row per decodable entry, however late its envelope arrives.

    An entry that is delivered again, in whatever later batch, is left out: the keys
    written so far are the query's state.  It grows by one key per alert and lies on
    disk with the RocksDB state store.
    """
    decoded = N.decoded_alerts(envelopes, keep=["invoked_at"])
    return N.with_notification(decoded).select(
        F.col("eventID").alias("alert_key"), "endpoint", "message", "status", "invoked_at").dropDuplicates(["alert_key"])


def rejects_stream(envelopes: DataFrame) -> DataFrame:
    """Entries that fail to decode, with their reason."""
    return N.alert_rejects(envelopes)


def start_notifier(envelopes: DataFrame, root: str, available_now: bool = True,
                   processing_time: str = "5 seconds"):
    """Start the outbox and reject streams; both sinks are exactly-once file sinks."""
    queries = []
    for name, df in [("outbox", outbox_stream(envelopes)), ("rejects", rejects_stream(envelopes))]:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", os.path.join(root, name))
                  .option("checkpointLocation", os.path.join(root, "_checkpoint", name)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        queries.append(writer.start())
    return queries


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The notifications written so far, one per eventID."""
    return spark.read.parquet(os.path.join(root, "outbox")).select("alert_key", "endpoint", "message", "status")
