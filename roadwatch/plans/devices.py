"""Device jobs: camera CSV lines and the wide drives file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.readings import SPEED_LIMIT
from roadwatch.operators import alerts as A
from roadwatch.operators import devices as D
from roadwatch.operators import drives as V
from roadwatch.session import workspace
from roadwatch.sinks.csvfiles import read_csv, write_csv
from roadwatch.sinks.files import read_parquet, write_parquet, write_text_lines
from roadwatch.sources import tables
from roadwatch.sources.device import DRIVES_SCHEMA


def _stamp(stamp: dt.datetime | None):
    return F.lit(stamp) if stamp is not None else None


def device_replay(spark: SparkSession, folder: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Camera lines turned into reading payloads in the stream's input folder.

    Short lines are quarantined and still published with their NULL fields
    left out of the JSON.
    """
    lines = tables.device_lines(spark, folder)
    root = workspace(spark, "device-replay")
    write_parquet(D.line_rejects(lines).where(F.col("reason") == "short_line"), f"{root}/short_lines")
    published = write_parquet(D.payloads(lines, _stamp(stamp)), f"{root}/index")
    write_text_lines(read_parquet(spark, published), "payload", f"{root}/stream_input")
    return read_parquet(spark, published)


def device_payloads(spark: SparkSession, folder: str, count: int = 10,
                    stamp: dt.datetime | None = None) -> DataFrame:
    """The first ``count`` data lines of each device file as reading JSON."""
    return D.first_lines_per_file(D.payloads(tables.device_lines(spark, folder), _stamp(stamp)), count)


def device_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Device lines that cannot form a reading, with a reason."""
    return D.line_rejects(tables.device_lines(spark, folder))


def device_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Speeding device lines joined to their registered drivers."""
    readings = D.device_readings(tables.device_lines(spark, folder))
    violations = readings.where(F.col("speed") > F.lit(SPEED_LIMIT))
    owners = A.registry_owners(tables.drivers(spark, folder))
    return violations.join(owners, "licensePlate").select(
        "file_name", "line_no", "licensePlate", "longitude", "latitude", "city", "state", "speed",
        "first_name", "last_name", "myphone")


def drives_to_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows split from the drives file, written as a table."""
    out = write_parquet(V.drives_to_registry(tables.drive_rows(spark, folder)),
                        workspace(spark, "drives-registry"))
    return read_parquet(spark, out)


def drives_to_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Device reading rows split from the drives file, written as CSV files."""
    rows = V.drives_to_device_rows(tables.drive_rows(spark, folder))
    write_csv(rows, workspace(spark, "drives-device-rows"))
    return rows


def drives_demo_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts from the drives file alone: its own registry and readings."""
    return V.drives_demo_alerts(tables.drive_rows(spark, folder))


def drives_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The drives table written as headed, quoted CSV and read back."""
    path = write_csv(tables.drive_rows(spark, folder).select(*V.DRIVE_COLUMNS),
                     workspace(spark, "drives-csv"))
    return read_csv(spark, path, DRIVES_SCHEMA)
