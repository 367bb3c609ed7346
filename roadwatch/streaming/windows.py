"""Event-time window counts of violations on a live stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.readings import event_time
from roadwatch.operators import readings as R
from roadwatch.sinks.files import write_batch


def hourly_counts_stream(records: DataFrame, delay: str = "3 days", size: str = "1 hour") -> DataFrame:
    """Streaming violations per event-time window, state and plate.

    Identical payloads count once (deduplicated within the watermark).  The
    state is one count per (window, state, plate), spread over partitions;
    distinct plates per window are counted when the sink is read, so no set
    of plates is ever held as one value.
    """
    readings = (R.parse_records(records.select("record_id", "payload"), keep=["payload"])
                .withColumn("event_time", event_time(F.col("iottimestamp")))
                .where(F.col("event_time").isNotNull()))
    violations = R.speeding(readings).withWatermark("event_time", delay)
    unique = (violations.select("event_time", "state", "licensePlate",
                                F.sha2("payload", 256).alias("payload_hash"))
              .dropDuplicatesWithinWatermark(["payload_hash"]))
    counts = (unique.groupBy(F.window("event_time", size).alias("w"), "state", "licensePlate")
              .agg(F.count(F.lit(1)).alias("violations")))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "state", "licensePlate", "violations")


def start_window_counts(counts: DataFrame, root: str, available_now: bool = True,
                        processing_time: str = "5 seconds", output_mode: str = "update"):
    """Write window results per batch; each batch folder is replaced on retry.

    ``update`` writes every changed window each batch (a finite run ends with
    every window's final value); ``append`` writes each window once, when the
    watermark closes it, as a live job would.
    """
    writer = (counts.writeStream.outputMode(output_mode)
              .foreachBatch(lambda df, bid: write_batch(df, os.path.join(root, "updates"), bid))
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations and distinct plates per (window, state) from the sink.

    The last emitted count of every (window, state, plate) is kept, then
    summed per window and state; a NULL plate adds violations, not plates.
    """
    updates = spark.read.parquet(os.path.join(root, "updates"))
    last = updates.groupBy("window_start", "state", "licensePlate").agg(
        F.max(F.struct("batch_id", "window_end", "violations")).alias("_u"))
    return (last.groupBy("window_start", "state")
            .agg(F.max("_u.window_end").alias("window_end"),
                 F.sum("_u.violations").cast("long").alias("violations"),
                 F.count("licensePlate").alias("plates"))
            .select("window_start", "window_end", "state", "violations", "plates"))
