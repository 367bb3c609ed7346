"""The wide drives file: the demo's one table holding owners and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.readings import SPEED_LIMIT

DRIVE_COLUMNS = ["first_name", "last_name", "licensePlate", "email", "address", "phoneNumber",
                 "longitude", "latitude", "city", "state", "speed"]


def drives_to_registry(drives: DataFrame) -> DataFrame:
    """Registry rows: plate and phone renamed to the registry's names."""
    return drives.select("first_name", "last_name", F.col("licensePlate").alias("licenseplate"),
                         F.col("phoneNumber").alias("myphone"))


def drives_to_device_rows(drives: DataFrame) -> DataFrame:
    """The device's six reading fields, speed as decimal text."""
    return drives.select("licensePlate", "longitude", "latitude", "city", "state",
                         F.col("speed").cast("string").alias("speed"))


def drives_demo_alerts(drives: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Speeding rows of the file joined to the file's own registry rows."""
    readings = drives.where(F.col("speed") > F.lit(limit)).select(
        "licensePlate", "longitude", "latitude", "city", "state", "speed")
    owners = (drives.where(F.col("licensePlate").isNotNull())
              .select("licensePlate", "first_name", "last_name",
                      F.col("phoneNumber").alias("myphone")))
    return readings.join(owners, "licensePlate").select(
        "licensePlate", "longitude", "latitude", "city", "state", "speed",
        "first_name", "last_name", "myphone")
