"""Each job against DuckDB SQL stating the same result over the same tables."""

import pytest

from roadwatch.plans import (
     detector, reading_sql, registry_sql,
    report_sql, reports)
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


def test_drives_jobs_match_sql(spark, sf001, duck):
    from roadwatch.plans import devices
    for job, sql in [(devices.drives_to_registry, registry_sql.DRIVES_TO_REGISTRY_SQL),
                     (devices.drives_to_device_rows, registry_sql.DRIVES_TO_DEVICE_ROWS_SQL),
                     (devices.drives_demo_alerts, registry_sql.DRIVES_DEMO_ALERTS_SQL),
                     (devices.drives_csv_roundtrip, registry_sql.DRIVES_CSV_ROUNDTRIP_SQL)]:
        problem = diff(spark_rows(job(spark, sf001)), duckdb_rows(duck, sql))
        assert problem is None, f"{job.__name__}: {problem}"


TIME_CASES = [
    (detector.typed_readings, reading_sql.TYPED_READINGS_SQL),
    (reports.daily_plate_summary, report_sql.DAILY_PLATE_SUMMARY_SQL),
    (reports.hourly_violation_counts, report_sql.HOURLY_VIOLATION_COUNTS_SQL),
    (reports.plate_drive_sessions, report_sql.PLATE_DRIVE_SESSIONS_SQL),
    (reports.late_readings, report_sql.LATE_READINGS_SQL),
    (reports.micro_batch_counts, report_sql.MICRO_BATCH_COUNTS_SQL),
    (reports.camera_daily_volume, report_sql.CAMERA_DAILY_VOLUME_SQL),
    (reports.violations_by_hour_of_day, report_sql.VIOLATIONS_BY_HOUR_OF_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_CASES, ids=[c[0].__name__ for c in TIME_CASES])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, duck, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        problem = diff(spark_rows(job(spark, sf001)), duckdb_rows(duck, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert problem is None, problem
