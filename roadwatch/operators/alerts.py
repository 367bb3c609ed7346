"""Joining violations to the driver registry and shaping alerts.

The registry is a dimension table.  Spark broadcasts it when its measured
size is under the broadcast threshold and otherwise plans a sort-merge join,
where adaptive execution splits the partition of a hot plate.  Nothing here
collects rows or loops over plates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.alerts import ALERT_FIELDS, alert_json, content_key
from roadwatch.functions.readings import READING_FIELDS
from roadwatch.functions.text import ascii_upper, strip_whitespace

OWNER_FIELDS = ["first_name", "last_name", "myphone"]
ALERT_COLUMNS = ["record_id"] + ALERT_FIELDS


def registry_owners(drivers: DataFrame) -> DataFrame:
    """Registry rows keyed by plate under the reading's column name.

    A NULL plate can match nothing, so those rows are dropped up front.
    Already-keyed owner rows pass through unchanged.
    """
    if "licenseplate" not in drivers.columns and "licensePlate" in drivers.columns:
        return drivers.select("licensePlate", *OWNER_FIELDS)
    return (drivers.where(F.col("licenseplate").isNotNull())
            .select(F.col("licenseplate").alias("licensePlate"), *OWNER_FIELDS))


def registered_plates(drivers: DataFrame) -> DataFrame:
    """The set of registered plates."""
    return registry_owners(drivers).select("licensePlate").distinct()


def speeding_alerts(violations: DataFrame, drivers: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per pair of violation and matching registry row.

    Plates match exactly; a plate with two owners gives two rows, an
    unregistered plate none, and repeated rows on either side repeat.
    """
    joined = violations.join(registry_owners(drivers), "licensePlate", "inner")
    return joined.select(*(keep or []), *ALERT_COLUMNS)


def spread_alerts(alerts: DataFrame) -> DataFrame:
    """The same alerts, dealt out by record.

    The join leaves all alerts of a plate in one task.  Before costly work on each alert
    they are spread, so that a plate that is read very often does not hold it up.
    """
    return alerts.repartition("record_id")


def registered_violations(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violations with at least one registered owner, each once."""
    cols = violations.columns
    return violations.join(registry_owners(drivers).select("licensePlate"),
                           "licensePlate", "left_semi").select(*cols)


def unregistered_violations(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violations whose plate matches no registry row, NULL plates included."""
    cols = violations.columns
    return violations.join(registry_owners(drivers).select("licensePlate"),
                           "licensePlate", "left_anti").select(*cols)


def first_alert_per_plate(alerts: DataFrame) -> DataFrame:
    """One alert per plate: smallest record_id, then smallest owner fields.

    ``min`` over a struct orders field by field, ascending with NULLs first,
    and aggregates partially before the shuffle, so a plate with a third of
    all alerts still costs one row per map task.
    """
    order = ["record_id"] + OWNER_FIELDS + [f for f in READING_FIELDS if f != "licensePlate"]
    best = alerts.groupBy("licensePlate").agg(F.min(F.struct(*order)).alias("_a"))
    return best.select(*[F.col(f"_a.{c}") if c != "licensePlate" else F.col(c)
                         for c in ALERT_COLUMNS])


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as (key, value): compact JSON and its SHA-256, stable on replay."""
    valued = spread_alerts(alerts).select("record_id", alert_json().alias("value"))
    return valued.select("record_id", content_key(F.col("value")).alias("key"), "value")


def canonical_plate(plate):
    """Plate with surrounding white space removed and ASCII letters upper-cased."""
    return ascii_upper(strip_whitespace(plate))


def plate_variant_matches(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Registered plates that an unmatched violation plate differs from only
    in case or surrounding spaces, with the violation count.

    Violations are counted per plate before the join, so a hot plate is one
    row by the time it meets the registry.
    """
    unmatched = (unregistered_violations(violations, drivers)
                 .where(F.col("licensePlate").isNotNull())
                 .groupBy("licensePlate").agg(F.count(F.lit(1)).alias("violations"))
                 .withColumn("_canon", canonical_plate(F.col("licensePlate"))))
    registry = (registered_plates(drivers)
                .select(F.col("licensePlate").alias("registry_plate"))
                .withColumn("_canon", canonical_plate(F.col("registry_plate"))))
    matched = unmatched.join(registry, "_canon").where(F.col("_canon") != "")
    return matched.select(F.col("licensePlate").alias("reading_plate"),
                          "registry_plate", "violations")
