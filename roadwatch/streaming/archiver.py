"""The archiver as a continuous job over the change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import changes as C
from roadwatch.sinks.files import batch_path, write_batch
from roadwatch.sources.tables import spread


def archive_stream(envelopes: DataFrame) -> DataFrame:
    """Archive lines of complete after-images, however late their envelopes arrive.

    A change that is delivered again, in whatever later batch, is left out: the eventIDs
    archived so far are the query's state, which lies on disk with the RocksDB state store.
    """
    return _archive_lines(C.change_entries(envelopes)).dropDuplicates(["eventID"])


def _archive_lines(entries: DataFrame) -> DataFrame:
    complete = C.complete_images(entries)
    return complete.select("eventID", *C.image_columns()).select("eventID", C.archive_line().alias("line"))


def _write_archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    batch = batch.persist()
    try:
        write_batch(batch, os.path.join(root, "index"), batch_id)
        batch.select("line").write.mode("overwrite").text(
            batch_path(os.path.join(root, "archive"), batch_id))
    finally:
        batch.unpersist()


def _write_counts_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    batch = spread(batch, key="envelope_id")
    write_batch(C.envelope_counts(batch), os.path.join(root, "envelope_counts"), batch_id)
    write_batch(C.incomplete_changes(C.change_entries(batch)), os.path.join(root, "incomplete"), batch_id)


def start_archiver(envelopes: DataFrame, root: str, available_now: bool = True,
                   processing_time: str = "5 seconds"):
    """Start the archive stream and the per-envelope accounting stream."""
    archive = (archive_stream(envelopes).writeStream
               .foreachBatch(lambda df, bid: _write_archive_batch(df, bid, root))
               .option("checkpointLocation", os.path.join(root, "_checkpoint", "archive")))
    counts = (envelopes.writeStream
              .foreachBatch(lambda df, bid: _write_counts_batch(df, bid, root))
              .option("checkpointLocation", os.path.join(root, "_checkpoint", "counts")))
    started = []
    for writer in (archive, counts):
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        started.append(writer.start())
    return started


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived lines, one per eventID."""
    return spark.read.parquet(os.path.join(root, "index")).select("eventID", "line")
