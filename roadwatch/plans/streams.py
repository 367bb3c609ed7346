"""Streaming and end-to-end jobs.

Streams read the stored tables as their input folders and run with an
available-now trigger, which processes everything present and stops; in
production the same functions run with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.alerts import alert_json
from roadwatch.functions.envelopes import decode_entry, decoded_fields
from roadwatch.operators import alerts as A
from roadwatch.operators import changes as C
from roadwatch.operators import readings as R
from roadwatch.operators import store as S
from roadwatch.session import workspace
from roadwatch.sinks.files import read_parquet, write_parquet
from roadwatch.sources import tables
from roadwatch.streaming import archiver as SA
from roadwatch.streaming import detector as SD
from roadwatch.streaming import notifier as SN
from roadwatch.streaming import windows as SW
from roadwatch.streaming.dedup import dedup_readings
from roadwatch.streaming.landing import read_landed, start_landing
from roadwatch.streaming.sources import file_source, record_stream, replay_in_order, table_stream
from roadwatch.streaming.watch import read_silences, start_camera_watch


def _registry_loader(spark, folder):
    return lambda: tables.drivers(spark, folder)


def _run(queries) -> None:
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


def record_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The record stream landed from its oldest record, every record once, by arrival day."""
    root = workspace(spark, "record-landing")
    _run(start_landing(spark, file_source(spark, tables.table_path(folder, "reading_records")), root))
    return read_landed(spark, root)


def silent_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Cameras that sent nothing for more than a day, and when they came back."""
    root = workspace(spark, "silent-cameras")
    _run(start_camera_watch(record_stream(spark, tables.table_path(folder, "reading_records")), root))
    return read_silences(spark, root)


def speed_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole detector over the record stream; returns the alert sink.

    It runs with the live 5-second processing-time trigger and is stopped
    once everything in the input folder has been processed.
    """
    sinks = SD.DetectorSinks(workspace(spark, "speed-alert-stream"))
    records = record_stream(spark, tables.table_path(folder, "reading_records"))
    query = SD.start_detector(records, _registry_loader(spark, folder), sinks,
                              processing_time="5 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return SD.read_alerts(spark, sinks)


def speed_alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The detector over the stored table, in ranges of record numbers instead of a stream."""
    sinks = SD.DetectorSinks(workspace(spark, "speed-alert-backfill"))
    SD.backfill(tables.reading_records(spark, folder), _registry_loader(spark, folder), sinks)
    return SD.read_alerts(spark, sinks)


def speed_alert_restart(spark: SparkSession, folder: str, chunks: int = 3) -> DataFrame:
    """The detector stopped after each part of the stream and resumed from its checkpoint.

    The stored records are replayed into an input folder in record_id order.
    """
    root = workspace(spark, "speed-alert-restart")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))
    inbox = os.path.join(root, "input")
    loader = _registry_loader(spark, folder)
    replay_in_order(tables.reading_records(spark, folder), inbox, "record_id", chunks, lambda: _run(
        SD.start_detector(record_stream(spark, inbox), loader, sinks, available_now=True)))
    return SD.read_alerts(spark, sinks)


def stream_registry_refresh(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    """The detector with the registry loaded again for every batch.

    Returns the alert sink with the batch that produced each alert, so the
    owners are those registered when that batch ran.
    """
    root = workspace(spark, "stream-registry-refresh")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))
    inbox = os.path.join(root, "input")
    loader = _registry_loader(spark, folder)
    replay_in_order(tables.reading_records(spark, folder), inbox, "record_id", chunks, lambda: _run(
        SD.start_detector(record_stream(spark, inbox), loader, sinks, available_now=True)))
    return spark.read.parquet(sinks.alerts).select(*A.ALERT_COLUMNS, "batch_id")


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings deduplicated by identity on the stream, with checkpointed state."""
    root = workspace(spark, "stream-dedup")
    records = record_stream(spark, tables.table_path(folder, "reading_records"))
    query = (dedup_readings(records).writeStream.format("parquet").outputMode("append")
             .option("path", os.path.join(root, "readings"))
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    _run(query)
    return read_parquet(spark, os.path.join(root, "readings"))


def hourly_violation_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly violations and plates per state, computed on the stream."""
    root = workspace(spark, "hourly-violation-counts")
    records = record_stream(spark, tables.table_path(folder, "reading_records"))
    _run(SW.start_window_counts(SW.hourly_counts_stream(records), root))
    return SW.read_window_counts(spark, root)


def late_drop_window_counts(spark: SparkSession, folder: str, delay: str = "10 minutes",
                            chunks: int = 6) -> DataFrame:
    """Hourly counts on a stream whose short watermark drops late readings.

    Records are replayed in arrival order over several batches so the
    watermark advances as it would live.
    """
    root = workspace(spark, "late-drop-window-counts")
    inbox = os.path.join(root, "input")
    replay_in_order(tables.reading_records(spark, folder), inbox, "record_id", chunks, lambda: _run(
        SW.start_window_counts(SW.hourly_counts_stream(record_stream(spark, inbox), delay=delay), root)))
    return SW.read_window_counts(spark, root)


def stream_notifier(spark: SparkSession, folder: str) -> DataFrame:
    """The notifier on the stream of alert envelopes; returns the outbox."""
    root = workspace(spark, "stream-notifier")
    envelopes = table_stream(spark, tables.table_path(folder, "alert_envelopes"))
    _run(SN.start_notifier(envelopes, root))
    return SN.read_outbox(spark, root)


def stream_change_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archiver on the change-feed stream; returns the archive lines."""
    root = workspace(spark, "stream-change-archive")
    envelopes = table_stream(spark, tables.table_path(folder, "change_envelopes"))
    _run(SA.start_archiver(envelopes, root))
    return SA.read_archive(spark, root)


def stream_to_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stream to keyed alerts to one notification per alert key."""
    root = workspace(spark, "stream-to-outbox")
    records = record_stream(spark, tables.table_path(folder, "reading_records"))
    loader = _registry_loader(spark, folder)
    query = (records.writeStream
             .foreachBatch(lambda df, bid: SD.process_outbox_batch(df, bid, loader, root))
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    _run(query)
    return SD.read_outbox_log(spark, root)


def violation_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Violations written to the keyed store; the current row per key."""
    root = workspace(spark, "violation-store")
    violations = R.speeding(R.parse_records(tables.reading_records(spark, folder)))
    S.write_store_batch(violations, root, 0)
    return S.read_current(spark, root)


def violation_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The log of store writes as one snapshot of the current rows."""
    return S.compacted_log(tables.read_table(spark, folder, "store_log"), workspace(spark, "compacted-store"))


def alert_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts wrapped as base64 envelope entries and decoded back."""
    alerts = A.speeding_alerts(R.speeding(R.parse_records(tables.reading_records(spark, folder))),
                               tables.drivers(spark, folder))
    entry = F.struct(F.col("record_id").cast("string").alias("eventID"),
                     F.struct(F.base64(F.encode(alert_json(), "UTF-8")).alias("data")).alias("kinesis"))
    # A generator keeps the finished entry apart, so decoding does not write it again for each use.
    wrapped = A.spread_alerts(alerts).select("record_id", F.inline(F.array(F.struct(entry.alias("entry")))))
    decoded = wrapped.select("record_id",
                             F.inline(F.array(F.struct(decode_entry(F.col("entry")).alias("_d")))))
    return decoded.select("record_id", *decoded_fields(F.col("_d")))


def store_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Violations through the keyed store, its change feed and the archive.

    Every store write emits a change: INSERT for the first write of a key,
    MODIFY for later ones, ordered by record_id.  The archive of those
    changes, reduced to the last line per key, is returned.
    """
    root = workspace(spark, "store-to-archive")
    violations = R.speeding(R.parse_records(tables.reading_records(spark, folder)))
    S.write_store_batch(violations, os.path.join(root, "store"), 0)
    writes = read_parquet(spark, os.path.join(root, "store")).drop("batch_id")
    feed = write_parquet(C.store_change_feed(writes), os.path.join(root, "changes"))
    lines = C.archive_records(read_parquet(spark, feed))
    archive = write_parquet(lines, os.path.join(root, "archive"))
    return C.last_archived_per_key(read_parquet(spark, archive))
