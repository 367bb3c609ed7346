"""Live watch over the cameras: which ones have gone silent, and which came back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators.silences import SILENCE_SCHEMA, arrival_stretches, silences
from roadwatch.sinks.keyed_store import KeyedStore
from roadwatch.sinks.published import PublishedTable

DAY_SECONDS = 86_400
#: Batches after which the written stretches are brought together in one snapshot.
COMPACT_EVERY = 100


def _report(root: str) -> PublishedTable:
    return PublishedTable(os.path.join(root, "report"), SILENCE_SCHEMA)


def start_camera_watch(records: DataFrame, root: str, max_silence: int = DAY_SECONDS,
                       processing_time: str | None = None):
    """Start the watch on a stream of records; after every batch a new report replaces the last.

    Without ``processing_time`` it takes what is there and stops.  The state, one row for each
    camera and stretch of ``max_silence`` seconds, lies in the checkpoint under ``root``; so
    records that come late or in another order, and restarts, lead to the same report.
    """
    store = KeyedStore(os.path.join(root, "stretches"), ("partition_key", "stretch"), "records")

    def update(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        store.write(changed, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            store.compact(spark)
        _report(root).replace(silences(store.current(spark), max_silence))

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (arrival_stretches(records, max_silence).writeStream.outputMode("update").foreachBatch(update)
            .option("checkpointLocation", os.path.join(root, "_checkpoint")).trigger(**trigger).start())


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """The newest report: silences that have ended, and those that still last."""
    return _report(root).read(spark)
