"""Parquet tables of the telemetry data set, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the delivered stream records, as stored.
RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

REGISTRY_COLUMNS = ["first_name", "last_name", "licenseplate", "myphone", "email", "address"]


# How many partitions small inputs are spread over; unset, scans stay as they are.
SPREAD_SETTING = "spark.roadwatch.spreadPartitions"


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread an input over as many partitions as the session setting asks for.

    Tables stored as one unsplittable file would otherwise parse in one task.
    Without ``spark.roadwatch.spreadPartitions`` the scan stays as it is, with
    no shuffle, which suits tables of many files.  With ``key`` (a unique id)
    rows are hashed on it, which is deterministic on retry.
    """
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    if not partitions:
        return df
    return df.repartition(int(partitions), key) if key else df.repartition(int(partitions))


def reading_records(spark: SparkSession, folder: str, spread_out: bool = True) -> DataFrame:
    df = read_table(spark, folder, "reading_records")
    return spread(df, key="record_id") if spread_out else df


def drivers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drivers")


def device_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "device_lines"))


def drive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_rows")


def alert_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "alert_envelopes"), key="envelope_id")


def change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "change_envelopes"), key="envelope_id")
