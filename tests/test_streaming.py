"""Streams equal batch results, survive restarts and see registry edits."""

import collections
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.operators import alerts as A
from roadwatch.operators import readings as R
from roadwatch.plans import detector, reports, streams
from roadwatch.sources import tables
from roadwatch.streaming import detector as SD
from roadwatch.streaming.sources import record_stream, replay_in_order
from tests import builders as B


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_restart_after_failed_batch_adds_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="detector-restart-")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))
    inbox = os.path.join(root, "input")
    records = tables.reading_records(spark, sf0001)
    replay_in_order(records, inbox, "record_id", 4)

    def loader():
        return tables.drivers(spark, sf0001)

    calls = {"n": 0}

    def crash_in_second_batch(df, batch_id):
        calls["n"] += 1
        if batch_id == 1 and calls["n"] == 2:
            # Write part of the batch's sinks, then fail the way a crash mid-batch would.
            classified = R.classify_records(df)
            from roadwatch.sinks.files import write_batch
            write_batch(classified.where("reason IS NOT NULL").select("record_id", "value", "reason"),
                        sinks.rejects, batch_id)
            raise RuntimeError("simulated failure in the middle of a batch")
        SD.process_batch(df, batch_id, loader, sinks)

    first = (record_stream(spark, inbox, 1).writeStream.foreachBatch(crash_in_second_batch)
             .option("checkpointLocation", sinks.checkpoint).trigger(availableNow=True).start())
    with pytest.raises(StreamingQueryException):
        first.awaitTermination()
    SD.start_detector(record_stream(spark, inbox, 1), loader, sinks, available_now=True).awaitTermination()

    expected = detector.speeding_alerts(spark, sf0001)
    assert _bag(SD.read_alerts(spark, sinks)) == _bag(expected)
    rejects = spark.read.parquet(sinks.rejects)
    assert rejects.count() == R.reading_rejects(records).count()
    store = spark.read.parquet(sinks.store)
    assert store.count() == R.speeding(R.parse_records(records)).where(
        "licensePlate IS NOT NULL AND iottimestamp IS NOT NULL").count()


def test_registry_edit_seen_from_next_batch(spark):
    root = tempfile.mkdtemp(prefix="registry-refresh-")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))
    inbox = os.path.join(root, "input")
    reg_path = os.path.join(root, "registry")
    B.drivers(spark, [("Ada", "Lane", "AAA 111", "2025550101")]).write.parquet(reg_path)

    def loader():
        return spark.read.parquet(reg_path)

    B.records(spark, [B.reading_payload(1, "AAA 111", "90")]).coalesce(1).write.mode("append").parquet(inbox)
    SD.start_detector(record_stream(spark, inbox), loader, sinks, available_now=True).awaitTermination()
    B.drivers(spark, [("Bo", "Reed", "AAA 111", "2025550102")]).write.mode("overwrite").parquet(reg_path)
    later = B.records(spark, [B.reading_payload(2, "AAA 111", "91")]).selectExpr(
        "record_id + 1 AS record_id", "shard_id", "partition_key", "arrival_time", "payload")
    later.coalesce(1).write.mode("append").parquet(inbox)
    SD.start_detector(record_stream(spark, inbox), loader, sinks, available_now=True).awaitTermination()
    got = sorted((r.record_id, r.first_name) for r in SD.read_alerts(spark, sinks).collect())
    assert got == [(1, "Ada"), (2, "Bo")]


def test_stream_dedup_keeps_one_row_per_identity(spark, sf001):
    from pyspark.sql import functions as F
    from roadwatch.functions.readings import event_time
    readings = R.parse_records(tables.reading_records(spark, sf001)).withColumn(
        "event_time", event_time(F.col("iottimestamp")))
    identities = readings.where("licensePlate IS NOT NULL AND event_time IS NOT NULL").select(
        "licensePlate", "event_time").distinct()
    out = streams.stream_dedup(spark, sf001)
    assert out.count() == identities.count()
    assert out.select("licensePlate", "event_time").distinct().count() == out.count()


def test_stream_change_archive_equals_batch(spark, sf001):
    from roadwatch.plans import archiver
    assert _bag(streams.stream_change_archive(spark, sf001)) == _bag(archiver.change_archiver(spark, sf001))


def test_stream_to_outbox_one_row_per_alert(spark, sf001):
    out = streams.stream_to_outbox(spark, sf001)
    records = A.alert_records(detector.speeding_alerts(spark, sf001))
    assert out.count() == records.select("key").distinct().count()
    assert out.select("alert_key").distinct().count() == out.count()
    assert out.where("status NOT IN ('ready', 'invalid_phone')").count() == 0


def test_detector_reports_observed_counts(spark, sf0001):
    root = tempfile.mkdtemp(prefix="detector-observe-")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))

    def loader():
        return tables.drivers(spark, sf0001)

    q = SD.start_detector(record_stream(spark, tables.table_path(sf0001, "reading_records")),
                          loader, sinks, available_now=True)
    q.awaitTermination()
    metrics = [p["observedMetrics"]["detector_input"] for p in q.recentProgress
               if p.get("observedMetrics")]
    total = tables.reading_records(spark, sf0001).count()
    assert sum(m["records"] for m in metrics) == total


def test_camera_csv_files_read_like_lines(spark, scratch):
    from roadwatch.operators import devices as D
    from roadwatch.sources.device import read_device_csv
    # Made-up camera files: a header, quoted commas, doubled quotes, a short line.
    files = {
        "a.csv": 'licensePlate,longitude,latitude,city,state,speed\n'
                 'AAA 111,-83.0,40.0,"Columbus, East",Ohio,80\n'
                 'BBB-222,-83.1,40.1,"Say ""Hi""",Ohio,77\n'
                 'CCC 333,-83.2\n',
        "b.csv": 'licensePlate,longitude,latitude,city,state,speed\n'
                 ' DDD 444 ,-84.0,41.0,Dayton,Ohio,90\n',
    }
    folder = os.path.join(scratch, "camera-files")
    os.makedirs(folder)
    lines = []
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
        for i, line in enumerate(text.split("\n")[:-1]):
            lines.append((name, i, line))
    from_files = _bag(read_device_csv(spark, folder))
    as_lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    from_lines = _bag(D.split_lines(as_lines).select(
        "licensePlate", "longitude", "latitude", "city", "state", "speed"))
    assert from_files == from_lines


def test_append_mode_emits_each_closed_window_once(spark, sf001, scratch):
    from roadwatch.streaming import windows as SW
    root = os.path.join(scratch, "windows-append")
    inbox = os.path.join(root, "input")
    replay_in_order(
        tables.reading_records(spark, sf001, spread_out=False), inbox, "record_id", 6,
        lambda: SW.start_window_counts(SW.hourly_counts_stream(record_stream(spark, inbox), delay="1 hour"), root,
                                       output_mode="append").awaitTermination())
    emitted = spark.read.parquet(os.path.join(root, "updates"))
    assert emitted.count() > 0
    keys = ["window_start", "state", "licensePlate"]
    assert emitted.groupBy(*keys).count().where("count > 1").count() == 0
    batch = {(r.window_start, r.state): (r.violations, r.plates)
             for r in reports.hourly_violation_counts(spark, sf001).collect()}
    windows = SW.read_window_counts(spark, root).collect()
    late_free = 0
    for r in windows:
        got = (r.violations, r.plates)
        assert got[0] <= batch[(r.window_start, r.state)][0]
        late_free += got == batch[(r.window_start, r.state)]
    assert late_free >= 0.9 * len(windows)


def test_backfill_does_not_depend_on_batching(spark, sf001):
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="backfill-")
    sinks = SD.DetectorSinks(root)
    records = tables.reading_records(spark, sf001)

    def loader():
        return tables.drivers(spark, sf001)

    for b, (lo, hi) in enumerate([(0, 3000), (3000, 7000), (7000, 10**12)]):
        SD.process_batch(records.where(F.col("record_id").between(lo, hi - 1)), b, loader, sinks)
    assert _bag(SD.read_alerts(spark, sinks)) == _bag(detector.speeding_alerts(spark, sf001))
    assert SD.read_store(spark, sinks).count() == streams.violation_store_upsert(spark, sf001).count()


def test_stream_dedup_over_many_batches_loses_no_identity(spark, sf001, scratch):
    from pyspark.sql import functions as F
    from roadwatch.functions.readings import event_time
    from roadwatch.streaming.dedup import dedup_readings
    root = os.path.join(scratch, "dedup-batches")
    inbox = os.path.join(root, "input")
    records = tables.reading_records(spark, sf001, spread_out=False)
    replay_in_order(
        records, inbox, "record_id", 6,
        lambda: dedup_readings(record_stream(spark, inbox)).writeStream.format("parquet")
        .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True).start().awaitTermination())
    out = spark.read.parquet(os.path.join(root, "out"))
    identities = (R.parse_records(records).withColumn("event_time", event_time(F.col("iottimestamp")))
                  .where("licensePlate IS NOT NULL AND event_time IS NOT NULL")
                  .select("licensePlate", "event_time").distinct())
    assert out.count() == identities.count()
    assert out.select("licensePlate", "event_time").distinct().count() == out.count()


def test_detector_counters_add_up(spark, sf001):
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="detector-counters-")
    sinks = SD.DetectorSinks(os.path.join(root, "sinks"))
    inbox = os.path.join(root, "input")

    def loader():
        return tables.drivers(spark, sf001)

    replay_in_order(
        tables.reading_records(spark, sf001, spread_out=False), inbox, "record_id", 3,
        lambda: SD.start_detector(record_stream(spark, inbox), loader, sinks, available_now=True).awaitTermination())
    counters = SD.read_counters(spark, sinks)
    assert counters.count() == 3
    totals = counters.agg(*[F.sum(c).alias(c) for c in ["records", "rejects", "violations", "alerts"]]).first()
    batch = streams.speed_alert_backfill(spark, sf001)
    assert totals["alerts"] == batch.count()
    assert totals["records"] == tables.reading_records(spark, sf001).count()
    assert totals["rejects"] == spark.read.parquet(sinks.rejects).count()
    assert totals["violations"] == R.speeding(R.parse_records(tables.reading_records(spark, sf001))).count()


def test_backfill_batches_are_bounded_and_alerts_do_not_depend_on_them(spark, sf0001):
    records = tables.reading_records(spark, sf0001)
    expected = _bag(detector.speeding_alerts(spark, sf0001))
    for limit in (500, 10_000_000):
        sinks = SD.DetectorSinks(tempfile.mkdtemp(prefix="backfill-limit-"))
        sizes = []

        def loader():
            return tables.drivers(spark, sf0001)

        process = SD.process_batch

        def counted(batch, *rest):
            sizes.append(batch.count())
            process(batch, *rest)

        SD.process_batch = counted
        try:
            SD.backfill(records, loader, sinks, rows_per_batch=limit)
        finally:
            SD.process_batch = process
        assert max(sizes) <= limit and sum(sizes) == records.count()
        assert _bag(SD.read_alerts(spark, sinks)) == expected


def test_backfill_takes_few_batches_when_record_numbers_lie_far_apart(spark, monkeypatch):
    from pyspark.sql import functions as F
    # Made-up readings; the second run finds more of them, in between.
    payloads = [B.reading_payload(n, "AAA 111", "90") for n in range(12)]
    far = [-5, 3, 2**40, 2**40 + 1, 2**40 + 2, 2**62, 2**62 + 1, 2**63 - 1]
    numbered = B.records(spark, payloads).withColumn(
        "record_id", F.element_at(F.array(*map(F.lit, [*far, 7, 2**39, 2**61, 2**62 + 2])), F.col("record_id").cast("int")))
    sinks, sizes, process = SD.DetectorSinks(tempfile.mkdtemp(prefix="backfill-far-")), [], SD.process_batch

    def counted(batch, *rest):
        sizes.append(batch.count())
        assert len(sizes) < 20
        process(batch, *rest)

    monkeypatch.setattr(SD, "process_batch", counted)
    for records in (numbered.where(F.col("record_id").isin(far)), numbered):
        sizes.clear()
        SD.backfill(records, lambda: B.drivers(spark, B.GOLDEN_DRIVERS), sinks, rows_per_batch=4)
        found = sorted(r["record_id"] for r in SD.read_alerts(spark, sinks).collect())
        assert found == sorted(r["record_id"] for r in records.collect())
        assert max(sizes) <= 4 and sum(sizes) == len(found)


@pytest.fixture
def one_busy_plate(spark, tmp_path):
    """Tables with made-up readings of a single plate, and joins that deal rows out by plate."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    payloads = [B.reading_payload(n, "BBB-222", "90") for n in range(60)]
    B.records(spark, payloads).write.parquet(str(tmp_path / "reading_records.parquet"))
    B.drivers(spark, B.GOLDEN_DRIVERS).write.parquet(str(tmp_path / "drivers.parquet"))
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield str(tmp_path)
    for name, value in before.items():
        spark.conf.set(name, value)


def test_outbox_alerts_of_one_plate_are_written_by_many_tasks(spark, one_busy_plate, scratch):
    root = os.path.join(scratch, "busy-plate-outbox")
    SD.process_outbox_batch(tables.reading_records(spark, one_busy_plate), 0,
                            lambda: tables.drivers(spark, one_busy_plate), root)
    written = spark.read.parquet(os.path.join(root, "alert_records"))
    files = written.groupBy("_metadata.file_path").count().collect()
    assert len(files) > 1 and sum(r["count"] for r in files) == 120
    assert SD.read_outbox_log(spark, root).count() == 120


def test_alerts_of_one_plate_are_wrapped_by_many_tasks(spark, one_busy_plate):
    from pyspark.sql import functions as F
    alerts = streams.alert_roundtrip(spark, one_busy_plate)
    tasks = alerts.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 120


def _landed(spark, root):
    from roadwatch.streaming.landing import read_landed
    return collections.Counter((r["record_id"], bytes(r["payload"])) for r in read_landed(spark, root).collect())


def test_landing_stopped_anywhere_loses_and_repeats_nothing(spark, sf0001, scratch):
    from roadwatch.streaming import landing
    from roadwatch.streaming.sources import RecordSource
    inbox, root = os.path.join(scratch, "landing-input"), os.path.join(scratch, "landed")
    records = tables.reading_records(spark, sf0001)
    records.limit(0).write.parquet(inbox)
    source = RecordSource("parquet", {"path": inbox, "maxFilesPerTrigger": "1"}, {"record_id": "record_id"},
                          schema=records.schema)

    def stopped_early():
        query = landing.start_landing(spark, source, root)
        query.awaitTermination(1)
        query.stop()

    replay_in_order(records, inbox, "record_id", 3, stopped_early)
    landing.start_landing(spark, source, root).awaitTermination()
    landing.start_landing(spark, source, root).awaitTermination()
    assert _landed(spark, root) == collections.Counter((r["record_id"], bytes(r["payload"])) for r in records.collect())


def test_landing_names_records_of_sources_without_numbers(spark, sf0001, scratch):
    from roadwatch.streaming import landing
    from roadwatch.streaming.sources import RecordSource
    inbox = os.path.join(scratch, "unnumbered")
    records = tables.reading_records(spark, sf0001)
    # Other names, no record number, and every row twice.
    plain = records.selectExpr("shard_id AS shard", "partition_key", "arrival_time AS at", "payload AS value")
    plain.unionByName(plain).write.parquet(inbox)
    source = RecordSource("parquet", {"path": inbox}, {"shard_id": "shard", "arrival_time": "at", "payload": "value"},
                          schema=plain.schema)
    runs = []
    for name in ("one", "two"):
        root = os.path.join(scratch, f"unnumbered-{name}")
        landing.start_landing(spark, source, root).awaitTermination()
        runs.append(_landed(spark, root))
    assert runs[0] == runs[1] and len({i for i, _ in runs[0]}) == 2 * records.count()


def test_landing_from_the_newest_record_on(spark, sf0001, scratch):
    import time
    from roadwatch.streaming import landing
    from roadwatch.streaming.sources import file_source
    inbox, root = os.path.join(scratch, "newest-input"), os.path.join(scratch, "newest")
    records = tables.reading_records(spark, sf0001)
    records.where("record_id % 2 = 0").write.parquet(inbox)
    time.sleep(1.1)
    landing.start_landing(spark, file_source(spark, inbox), root, start="newest").awaitTermination()
    assert not _landed(spark, root)
    time.sleep(1.1)
    # Records that arrive while the job is stopped are landed by the next run.
    records.where("record_id % 2 = 1").write.mode("append").parquet(inbox)
    landing.start_landing(spark, file_source(spark, inbox), root, start="newest").awaitTermination()
    assert {i for i, _ in _landed(spark, root)} == {r[0] for r in records.where("record_id % 2 = 1").select("record_id").collect()}


def test_live_shards_resume_from_one_checkpoint(spark, sf0001, scratch):
    from roadwatch.streaming.sources import union_streams
    records = tables.reading_records(spark, sf0001)
    shards = [r[0] for r in records.select("shard_id").distinct().orderBy("shard_id").collect()][:3]
    folders = [os.path.join(scratch, "shards", shard) for shard in shards]
    out = os.path.join(scratch, "shards-out")
    for half in (0, 1):
        for shard, folder in zip(shards, folders):
            records.where((records.shard_id == shard) & (records.record_id % 2 == half)).write.mode("append").parquet(folder)
        union_streams([record_stream(spark, folder) for folder in folders]).writeStream.format("parquet").option(
            "path", out).option("checkpointLocation", out + "-checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert _bag(spark.read.parquet(out).select("record_id")) == _bag(
        records.where(records.shard_id.isin(shards)).select("record_id"))
