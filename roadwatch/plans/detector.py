"""Detector jobs over the stored record table and the driver registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import alerts as A
from roadwatch.operators import readings as R
from roadwatch.operators import recovery as RC
from roadwatch.session import workspace
from roadwatch.sinks.files import read_parquet, write_parquet
from roadwatch.sinks.published import PublishedTable
from roadwatch.sources import tables


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_records(tables.reading_records(spark, folder))


def _violations(spark: SparkSession, folder: str) -> DataFrame:
    return R.speeding(_readings(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded into the seven reading fields, speed as INT."""
    return _readings(spark, folder)


def speeding_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above the speed limit of 75."""
    return _violations(spark, folder)


def speeding_plates(spark: SparkSession, folder: str) -> DataFrame:
    """The plate of every violation, repeats and NULLs kept."""
    return R.speeding_plates(_violations(spark, folder))


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings narrowed to a UTC event time, plate and integer speed."""
    return R.typed_readings(_readings(spark, folder))


def speeding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation joined to every matching registry row."""
    return A.speeding_alerts(_violations(spark, folder), tables.drivers(spark, folder))


def registered_speeders(spark: SparkSession, folder: str) -> DataFrame:
    """Violations with at least one registered owner, one row each."""
    return A.registered_violations(_violations(spark, folder), tables.drivers(spark, folder))


def unregistered_speeders(spark: SparkSession, folder: str) -> DataFrame:
    """Violations no registry row matches, kept aside instead of failing."""
    return A.unregistered_violations(_violations(spark, folder), tables.drivers(spark, folder))


def first_alert_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic alert per speeding plate."""
    return A.first_alert_per_plate(speeding_alerts(spark, folder))


def plate_variant_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Registered plates that unmatched violation plates differ from only in
    case or surrounding white space."""
    return A.plate_variant_matches(_violations(spark, folder), tables.drivers(spark, folder))


def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts as keyed compact JSON, written to the alert output table."""
    out = write_parquet(A.alert_records(speeding_alerts(spark, folder)),
                        workspace(spark, "alert-records"))
    return read_parquet(spark, out)


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable records with a reason, written to their own table."""
    out = write_parquet(R.reading_rejects(tables.reading_records(spark, folder)),
                        workspace(spark, "reading-rejects"))
    return read_parquet(spark, out)


def missed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts owed for violations that the alert log does not have, written now."""
    output = PublishedTable(workspace(spark, "recovered-alerts"), RC.RECOVERED_SCHEMA)
    RC.write_missed_alerts(tables.reading_records(spark, folder), tables.drivers(spark, folder),
                           tables.read_table(spark, folder, "alert_log"), output)
    return output.read(spark).select(*A.ALERT_COLUMNS)


def shard_union(spark: SparkSession, folder: str, shards: list[str] | None = None) -> DataFrame:
    """All shards of the stream, or the named ones, as one input with every record kept.

    The stored table holds all shards, so it is read once.  Live shards with a source of
    their own are joined by :func:`roadwatch.streaming.sources.union_streams`.
    """
    records = tables.reading_records(spark, folder, spread_out=False)
    return records if shards is None else records.where(F.col("shard_id").isin(shards))
