"""Registry hygiene and grouping: owners, duplicates, phones, households."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.phones import phone_endpoint
from roadwatch.sources.tables import REGISTRY_COLUMNS

REGISTRY_SCHEMA = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)


def multi_owner_plates(drivers: DataFrame) -> DataFrame:
    """Plates with two or more distinct owners (name and phone, NULLs equal)."""
    owner = F.struct("first_name", "last_name", "myphone")
    return (drivers.where(F.col("licenseplate").isNotNull())
            .groupBy("licenseplate")
            .agg(F.countDistinct(owner).alias("owners"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("owners") >= 2))


def registry_duplicates(drivers: DataFrame) -> DataFrame:
    """Rows stored two or more times, NULL equal to NULL, with their copies."""
    return (drivers.groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def plate_ranges(drivers: DataFrame, ranges: int = 16) -> DataFrame:
    """Cut the registry into at most ``ranges`` ranges of plate text with about equally many rows.

    Returns range_no, lower, upper and rows.  A range holds the plates from ``lower`` up to,
    but not including, ``upper``, by the bytes of their text; the first is open below and
    holds the rows without a plate, the last is open above.  A range holds more than its
    share by the rows of one plate at most.  Rows are counted by plate and sorted across
    tasks; only one sum for each sorted part is added up in one place.
    """
    counts = drivers.groupBy("licenseplate").agg(F.count("*").alias("rows"))
    in_order = counts.repartitionByRange("licenseplate").withColumn("_part", F.spark_partition_id()).checkpoint()
    total = in_order.agg(F.sum("rows")).first()[0] or 0
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = in_order.groupBy("_part").agg(F.sum("rows").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy("licenseplate").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_before") + F.coalesce(F.sum("rows").over(within), F.lit(0))
    dealt = in_order.join(F.broadcast(parts), "_part").withColumn(
        "_range", F.floor(place * ranges / F.lit(max(1, total))))
    found = dealt.groupBy("_range").agg(F.min("licenseplate").alias("lower"), F.sum("rows").alias("rows"))
    order = Window.orderBy("_range")
    cut = found.select(F.row_number().over(order).alias("range_no"), "lower",
                       F.lead("lower").over(order).alias("upper"), "rows")
    bounded = cut.withColumn("lower", F.when(F.col("range_no") > 1, F.col("lower")))
    if total:
        return bounded
    return drivers.sparkSession.range(1).selectExpr(
        "1 AS range_no", "CAST(null AS string) AS lower", "CAST(null AS string) AS upper", "0L AS rows")


def updated_registry(drivers: DataFrame, delivery: DataFrame) -> DataFrame:
    """The registry after a wide drives file has been delivered.

    A driver is a plate with a first and last name, compared exactly, nulls equal.  Drivers in
    the delivery have its rows and none of their old ones; all others keep theirs.  Equal rows
    are kept once.  Loading the same delivery again changes nothing.
    """
    driver = ["licenseplate", "first_name", "last_name"]
    delivered = delivery.withColumnsRenamed({"licensePlate": "licenseplate", "phoneNumber": "myphone"}).select(
        *REGISTRY_COLUMNS).distinct()
    renewed = delivered.select(*[F.col(c).alias(f"_{c}") for c in driver]).distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in driver])
    kept = drivers.select(*REGISTRY_COLUMNS).distinct().join(renewed, same, "left_anti")
    return delivered.unionByName(kept)


def phone_endpoints(drivers: DataFrame) -> DataFrame:
    """Each distinct phone text with its SMS endpoint and how many rows hold it."""
    per_phone = drivers.groupBy("myphone").agg(F.count(F.lit(1)).alias("drivers"))
    return (per_phone.withColumn("endpoint", phone_endpoint(F.col("myphone")))
            .select("myphone", "endpoint", F.col("endpoint").isNotNull().alias("valid"), "drivers"))


def owner_groups(drivers: DataFrame) -> DataFrame:
    """Plates linked through shared valid phones, transitively.

    Connected components by iterated minimum-label propagation over the
    plate-phone graph: each round moves labels plate -> phone -> plate and
    then jumps each label to its own label.  Labels are checkpointed every
    round to cut lineage, and rounds continue until no label changes.
    """
    registered = drivers.where(F.col("licenseplate").isNotNull())
    edges = (registered.select(F.col("licenseplate").alias("plate"),
                               phone_endpoint(F.col("myphone")).alias("endpoint"))
             .where(F.col("endpoint").isNotNull()).distinct().checkpoint())
    labels = (registered.select(F.col("licenseplate").alias("plate")).distinct()
              .withColumn("label", F.col("plate")).checkpoint())
    while True:
        phone_label = (edges.join(labels, "plate")
                       .groupBy("endpoint").agg(F.min("label").alias("elabel")))
        offered = (edges.join(phone_label, "endpoint")
                   .groupBy("plate").agg(F.min("elabel").alias("offer")))
        stepped = (labels.join(offered, "plate", "left")
                   .select("plate", F.least("label", F.coalesce("offer", "label")).alias("label")))
        jump = stepped.select(F.col("plate").alias("_p"), F.col("label").alias("_l"))
        jumped = (stepped.join(jump, stepped["label"] == jump["_p"], "left")
                  .select("plate", F.least("label", F.coalesce("_l", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "plate")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_plates"))
    return (labels.join(sizes, "label")
            .select(F.col("plate").alias("licenseplate"), F.col("label").alias("group_id"),
                    "group_plates"))
