"""The speed detector as a micro-batch job.

For every micro-batch of raw records the detector parses once, persists
the parsed batch, and writes four sinks: rejects with a reason, the keyed
violation store, keyed alert records, and violations with no registered
driver, plus one row of running counters per batch.  The registry is loaded again for every batch, so edits are seen
from the next batch on.  Each sink is written to a folder named for the
batch id and replaced whole, so a batch replayed after a failure rewrites
its own output and the checkpoint makes a restart resume without loss.
The number of Spark jobs per batch is fixed, whatever the number of
violations, and no data row reaches the driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.alerts import alert_json, content_key
from roadwatch.operators import alerts as A
from roadwatch.operators import readings as R
from roadwatch.operators.store import read_current, write_store_batch
from roadwatch.sinks.files import write_batch, written_batches

#: Stored records that one batch of a backfill takes, at most.
BACKFILL_ROWS = 200_000_000
ALERT_SINK_COLUMNS = A.ALERT_COLUMNS + ["key", "value"]


@dataclass(frozen=True)
class DetectorSinks:
    """Folders of the detector's outputs."""
    root: str

    @property
    def rejects(self) -> str:
        return os.path.join(self.root, "rejects")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "violation_store")

    @property
    def alerts(self) -> str:
        return os.path.join(self.root, "alerts")

    @property
    def unregistered(self) -> str:
        return os.path.join(self.root, "unregistered")

    @property
    def counters(self) -> str:
        return os.path.join(self.root, "counters")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def process_batch(batch: DataFrame, batch_id: int, load_registry: Callable[[], DataFrame],
                  sinks: DetectorSinks, counters: bool = False) -> None:
    """Run the detector over one batch of raw records.

    With ``counters`` the batch also writes one row of running counters
    (records, rejects, violations, alerts), gathered by observing the sink
    writes; the row itself costs one small extra job.
    """
    classified = R.classify_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
    owners = A.registry_owners(load_registry()).persist(StorageLevel.MEMORY_AND_DISK)
    tag = f"{batch_id}_{uuid.uuid4().hex[:8]}"
    seen, sent = Observation(f"detector_batch_{tag}"), Observation(f"detector_alerts_{tag}")
    try:
        counted = classified.observe(
            seen, F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejects"),
            F.count(F.when(F.col("speed") > F.lit(R.SPEED_LIMIT), F.lit(1))).alias("violations"))
        write_batch(counted.where(F.col("reason").isNotNull())
                    .select("record_id", "value", "reason"), sinks.rejects, batch_id)
        violations = R.speeding(classified.select(*R.READING_COLUMNS))
        write_store_batch(violations, sinks.store, batch_id)
        alerts = A.speeding_alerts(violations, owners).observe(
            sent, F.count(F.lit(1)).alias("alerts"))
        keyed = (A.spread_alerts(alerts).withColumn("value", alert_json())
                 .withColumn("key", content_key(F.col("value"))))
        write_batch(keyed.select(*ALERT_SINK_COLUMNS), sinks.alerts, batch_id)
        write_batch(A.unregistered_violations(violations, owners), sinks.unregistered, batch_id)
        if counters:
            write_counters(batch.sparkSession, sinks, batch_id, seen.get, sent.get)
    finally:
        classified.unpersist()
        owners.unpersist()


def _between(records: DataFrame, first: int, last: int) -> DataFrame:
    """The records whose numbers lie in a range, cut to what a long can hold."""
    return records.where(F.col("record_id").between(max(first, -2**63), min(last, 2**63 - 1)))


def _counted_ranges(records: DataFrame, most: int, low: int, high: int) -> list[tuple[int, int, int]]:
    """Ranges between ``low`` and ``high`` that have records, with their number of records."""
    width = (high - low) // 1000 + 1
    piece = F.expr(f"((record_id - pmod(record_id, {most}L)) div {most}L - ({low}L)) div {width}L")
    pieces = _between(records, low * most, (high + 1) * most - 1).groupBy(piece.alias("piece")).count().collect()
    ranges = []
    for piece, count in sorted(map(tuple, pieces)):
        first = low + piece * width
        last = min(high, first + width - 1)
        ranges += _counted_ranges(records, most, first, last) if count > most and width > 1 else [(first, last, count)]
    return ranges


def record_ranges(records: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of record numbers that hold all records, each at most ``most`` of them.

    The first and last number are given in units of ``most``.  Numbers may lie far apart:
    ranges with few records are joined, so there are few ranges however long the gaps are.
    """
    bounds = records.agg(F.min("record_id").alias("low"), F.max("record_id").alias("high")).first()
    if bounds["low"] is None:
        return []
    ranges, filled = [], 0
    for first, last, count in _counted_ranges(records, most, bounds["low"] // most, bounds["high"] // most):
        if ranges and filled + count <= most:
            ranges[-1], filled = (ranges[-1][0], last), filled + count
        else:
            ranges.append((first, last))
            filled = count
    return ranges


def backfill(records: DataFrame, load_registry: Callable[[], DataFrame], sinks: DetectorSinks,
             rows_per_batch: int = BACKFILL_ROWS) -> None:
    """Run the detector over stored records, a range of record numbers at a time.

    Record numbers are unique, so no batch has more than ``rows_per_batch`` rows.  A batch is
    named for where its range begins.  A backfill that is run again replaces its own output:
    batches of an earlier run whose records now belong to another batch are written empty.
    """
    ranges = record_ranges(records, rows_per_batch)
    if not ranges:
        return
    for first, last in ranges:
        process_batch(_between(records, first * rows_per_batch, (last + 1) * rows_per_batch - 1),
                      first, load_registry, sinks)
    written = set().union(*(written_batches(records.sparkSession, root) for root in (
        sinks.rejects, sinks.store, sinks.alerts, sinks.unregistered)))
    for number in sorted(written - {first for first, _ in ranges}):
        if ranges[0][0] <= number <= ranges[-1][1]:
            process_batch(records.limit(0), number, load_registry, sinks)


COUNTER_SCHEMA = "batch_id bigint, records bigint, rejects bigint, violations bigint, alerts bigint"


def write_counters(spark: SparkSession, sinks: DetectorSinks, batch_id: int, seen: dict,
                   sent: dict) -> None:
    """Write the batch's running counters: one small row, gathered while the
    batch's sinks were written."""
    row = (int(batch_id), seen.get("records", 0), seen.get("rejects", 0),
           seen.get("violations", 0), sent.get("alerts", 0))
    write_batch(spark.createDataFrame([row], COUNTER_SCHEMA).drop("batch_id"), sinks.counters, batch_id)


def read_counters(spark: SparkSession, sinks: DetectorSinks) -> DataFrame:
    """Records, rejects, violations and alerts of every detector batch."""
    return spark.read.parquet(sinks.counters).select(
        F.col("batch_id").cast("long").alias("batch_id"), "records", "rejects", "violations", "alerts")


def observed(records: DataFrame, name: str = "detector_input") -> DataFrame:
    """Attach per-batch counters (records, payload bytes) to a record stream.

    They appear in each batch's progress report under ``name``; no extra job
    runs for them.
    """
    return records.observe(name, F.count(F.lit(1)).alias("records"),
                           F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("bytes"))


def start_console_preview(records: DataFrame, rows: int = 20, processing_time: str = "5 seconds"):
    """Print each batch's violations to the console, for interactive runs only."""
    violations = R.speeding(R.parse_records(records))
    return (violations.writeStream.format("console").option("numRows", str(rows))
            .option("truncate", "false").trigger(processingTime=processing_time).start())


def start_detector(records: DataFrame, load_registry: Callable[[], DataFrame], sinks: DetectorSinks,
                   processing_time: str | None = "5 seconds", available_now: bool = False,
                   counters: bool = True):
    """Start the detector over a stream of raw records; returns the query."""
    writer = (observed(records).writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, load_registry, sinks, counters))
              .option("checkpointLocation", sinks.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, sinks: DetectorSinks) -> DataFrame:
    """Final content of the alert sink, in alert columns."""
    return spark.read.parquet(sinks.alerts).select(*A.ALERT_COLUMNS)


def read_alert_records(spark: SparkSession, sinks: DetectorSinks) -> DataFrame:
    return spark.read.parquet(sinks.alerts).select("record_id", "key", "value")


def read_store(spark: SparkSession, sinks: DetectorSinks) -> DataFrame:
    return read_current(spark, sinks.store)


def process_outbox_batch(batch: DataFrame, batch_id: int, load_registry: Callable[[], DataFrame],
                         root: str) -> None:
    """Readings to keyed alert records and addressed notifications for one batch."""
    from roadwatch.operators import notifications as N

    violations = R.speeding(R.parse_records(batch))
    alerts = A.speeding_alerts(violations, load_registry())
    keyed = (A.spread_alerts(alerts).withColumn("value", alert_json())
             .withColumn("alert_key", content_key(F.col("value")))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(keyed.select("record_id", F.col("alert_key").alias("key"), "value"),
                    os.path.join(root, "alert_records"), batch_id)
        rows = (N.with_notification(keyed)
                .select("alert_key", "endpoint", "message", "status").dropDuplicates(["alert_key"]))
        write_batch(rows, os.path.join(root, "outbox"), batch_id)
    finally:
        keyed.unpersist()


def read_outbox_log(spark: SparkSession, root: str) -> DataFrame:
    """One outbox row per alert key over every batch: its first notification."""
    log = spark.read.parquet(os.path.join(root, "outbox"))
    first = log.groupBy("alert_key").agg(
        F.min(F.struct("batch_id", "endpoint", "message", "status")).alias("_o"))
    return first.select("alert_key", "_o.endpoint", "_o.message", "_o.status")
