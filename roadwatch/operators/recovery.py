"""Alerts that the detector should have written but never did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.readings import READING_FIELDS
from roadwatch.operators.alerts import ALERT_COLUMNS, registry_owners
from roadwatch.operators.readings import parse_records, speeding
from roadwatch.sinks.published import PublishedTable

RECOVERED_SCHEMA = (
    "record_id long, iottimestamp string, licensePlate string, longitude string, latitude string, city string, "
    "state string, speed int, first_name string, last_name string, myphone string, written_at timestamp")


def missed_alerts(records: DataFrame, drivers: DataFrame, logged: DataFrame) -> DataFrame:
    """One alert per distinct owner for each violation of which ``logged`` names no record.

    Records with identical payloads are one violation, known by the smallest record_id; an
    alert for any of them settles it, also when the plate has several owners.  Violations meet
    the log by record_id, which spreads a plate that has very many of them.
    """
    known = logged.select("record_id").distinct().withColumn("_alerted", F.lit(True))
    marked = speeding(parse_records(records, keep=["payload"])).join(known, "record_id", "left")
    open_violations = (marked.groupBy(F.unhex(F.sha2("payload", 256)).alias("_payload"), *READING_FIELDS)
                       .agg(F.min("record_id").alias("record_id"), F.count("_alerted").alias("_alerts"))
                       .where("_alerts = 0"))
    return open_violations.join(registry_owners(drivers).distinct(), "licensePlate").select(*ALERT_COLUMNS)


def write_missed_alerts(records: DataFrame, drivers: DataFrame, log: DataFrame, output: PublishedTable) -> int:
    """Write the alerts still owed to ``output`` and return its version.

    The output is also the log of what was recovered: an alert and its entry appear in the same
    step, so a run repeated after a failure at any point writes no alert twice.
    """
    recovered = output.read(records.sparkSession)
    logged = log.select("record_id").unionByName(recovered.select("record_id"))
    return output.append(missed_alerts(records, drivers, logged).withColumn("written_at", F.current_timestamp()))
