"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest

from roadwatch.plans import detector, devices, registry, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_prunes_scans_and_joins_once(spark, sf001):
    text = plan_text(detector.speeding_alerts(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<record_id:bigint,payload:binary>" in schemas
    assert any(s.startswith("struct<first_name:string,last_name:string,licenseplate:string,myphone:string")
               for s in schemas)
    assert "IsNotNull(licenseplate)" in text
    joins = re.findall(r"^\(\d+\) (\w*Join\w*)", text, flags=re.M)
    assert len(joins) == 1, joins


def test_lookup_pushes_plate_equality_into_the_scan(spark, sf001):
    text = plan_text(registry.driver_lookup(spark, sf001, plate="AB'C \\ 1"))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert any("EqualTo(licenseplate,AB'C \\ 1)" in p for p in pushed), text


def test_lookup_treats_plate_as_data(spark, sf001):
    assert registry.driver_lookup(spark, sf001, plate="x' OR '1'='1").count() == 0
    some = spark.read.parquet(f"{sf001}/drivers.parquet").where("licenseplate IS NOT NULL").first()
    got = registry.driver_lookup(spark, sf001, plate=some.licenseplate).collect()
    assert got and all(r.licenseplate == some.licenseplate for r in got)


def test_first_alert_per_plate_aggregates_instead_of_ranking(spark, sf001):
    text = plan_text(detector.first_alert_per_plate(spark, sf001))
    assert "Window" not in text
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text


def test_top_speeds_take_per_partition_top_n(spark, sf001):
    text = plan_text(reports.top_speeds(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_device_payloads_limit_each_file_before_the_shuffle(spark, sf001):
    text = plan_text(devices.device_payloads(spark, sf001))
    assert "WindowGroupLimit" in text


def test_location_report_normalises_after_aggregating(spark, sf001):
    text = plan_text(reports.violations_by_location(spark, sf001))
    assert "BatchEvalPython" not in text
    python_at = text.index("ArrowEvalPython")
    assert "HashAggregate" in text[python_at:]


@pytest.mark.parametrize("job", [reports.violations_per_plate, reports.daily_plate_summary,
                                 reports.micro_batch_counts, reports.plate_drive_sessions])
def test_reports_stay_on_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_hourly_stream_keeps_counts_not_plate_sets(spark, sf001):
    from roadwatch.sources import tables
    from roadwatch.streaming.sources import record_stream
    from roadwatch.streaming.windows import hourly_counts_stream
    counts = hourly_counts_stream(record_stream(spark, tables.table_path(sf001, "reading_records")))
    text = plan_text(counts)
    assert "collect_set" not in text and "collect_list" not in text
    assert "licensePlate" in counts.columns


def test_redelivery_report_uses_aggregates_not_windows(spark, sf001):
    text = plan_text(reports.shard_redelivery_rate(spark, sf001))
    assert "Window" not in text
    assert "LeftAnti" in text
