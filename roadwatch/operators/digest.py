"""One message for each phone and day, instead of one for each violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.phones import phone_endpoint
from roadwatch.functions.readings import SPEED_LIMIT, event_day
from roadwatch.operators.readings import distinct_readings
from roadwatch.sinks.files import exists

DIGEST_SCHEMA = "day date, endpoint string, violations bigint, plates bigint, max_speed int, message string"
DIGEST_TEMPLATE = "Your vehicles on %s: %d speeding violation(s), top speed %d."


def driver_digests(records: DataFrame, drivers: DataFrame, template: str = DIGEST_TEMPLATE) -> DataFrame:
    """Per phone endpoint and UTC day: violations, distinct plates, top speed and the message.

    Identical payloads count once, and so does a violation whose owners share the phone.
    Violations are summed up by plate and day before they meet the registry, so a plate with
    very many of them is one row a day by then.
    """
    violations = distinct_readings(records, ["iottimestamp", "licensePlate", "speed"], above=SPEED_LIMIT)
    by_plate = (violations.withColumn("day", event_day(F.col("iottimestamp")))
                .where("day is not null and licensePlate is not null").groupBy("licensePlate", "day")
                .agg(F.count("*").alias("violations"), F.max("speed").alias("max_speed")))
    phones = drivers.select(F.col("licenseplate").alias("licensePlate"),
                            phone_endpoint(F.col("myphone")).alias("endpoint")).where("endpoint is not null").distinct()
    sums = by_plate.join(phones, "licensePlate").groupBy("day", "endpoint").agg(
        F.sum("violations").alias("violations"), F.count("*").alias("plates"), F.max("max_speed").alias("max_speed"))
    return sums.withColumn("message", F.format_string(template, F.col("day").cast("string"), "violations", "max_speed"))


def read_digests(spark: SparkSession, outbox: str) -> DataFrame:
    """The digests in the outbox."""
    columns = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
    return spark.read.schema(DIGEST_SCHEMA).parquet(outbox).select(*columns)


def add_digests(digests: DataFrame, outbox: str) -> None:
    """Add the digests of phones and days that the outbox does not have yet.

    A digest once written stays as it is, since it may have been sent.  The outbox is
    divided by day, and only the days at hand are looked up.
    """
    if exists(digests.sparkSession, outbox):
        known = read_digests(digests.sparkSession, outbox).select("day", "endpoint")
        digests = digests.join(known, ["day", "endpoint"], "left_anti")
    digests.write.mode("append").partitionBy("day").parquet(outbox)
