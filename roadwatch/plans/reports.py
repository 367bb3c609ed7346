"""Reporting jobs over the record table and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.functions.readings import SPEED_LIMIT
from roadwatch.operators import analytics as AN
from roadwatch.operators import latency as LT
from roadwatch.operators import levels as LV
from roadwatch.operators import payloads as P
from roadwatch.operators import readings as R
from roadwatch.operators import risk as RK
from roadwatch.operators import trips as TR
from roadwatch.session import workspace
from roadwatch.sinks.files import read_parquet, write_parquet
from roadwatch.sources import tables


def _records(spark, folder):
    return tables.reading_records(spark, folder)


def _distinct_readings(spark, folder, *columns):
    """``columns`` of the readings, counting records with identical payload bytes once."""
    return R.distinct_readings(_records(spark, folder), list(columns))


def _distinct_violations(spark, folder, *columns):
    return R.distinct_readings(_records(spark, folder), list(columns), above=SPEED_LIMIT)


def violations_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate: violations, top speed, first and last violation time."""
    return AN.violations_per_plate(
        _distinct_violations(spark, folder, "licensePlate", "speed", "iottimestamp"))


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Plates with three or more violations and how often they are registered."""
    return AN.repeat_offenders(_distinct_violations(spark, folder, "licensePlate", "speed"),
                               tables.drivers(spark, folder))


def violations_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Violations and distinct speeding plates per state and city."""
    return AN.violations_by_location(_distinct_violations(spark, folder, "state", "city", "licensePlate"))


def top_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fastest violations, identical payloads counted once."""
    return AN.top_speeds(_distinct_violations(
        spark, folder, "licensePlate", "speed", "iottimestamp", "city", "state"))


def daily_plate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate and UTC day: readings, violations, top and mean speed."""
    return AN.daily_plate_summary(_distinct_readings(spark, folder, "licensePlate", "iottimestamp", "speed"))


def camera_speeding_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: records, valid readings, violations and speeding share."""
    return AN.camera_speeding_rate(R.parse_records(_records(spark, folder), keep=["partition_key"]))


def shard_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: records, payload bytes, arrival range and cameras."""
    return AN.shard_volume(_records(spark, folder))


def late_readings(spark: SparkSession, folder: str, delay_seconds: float = 60.0) -> DataFrame:
    """Readings that arrived more than a delay after they were taken."""
    readings = R.parse_records(_records(spark, folder), keep=["arrival_time"])
    return AN.late_readings(readings, delay_seconds)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and violations per five-unit speed band."""
    return AN.speed_histogram(_distinct_readings(spark, folder, "speed"))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads the stream delivered more than once."""
    return AN.redelivered_payloads(_records(spark, folder))


def deduplicated_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record table with the first delivery of each payload, written out."""
    out = write_parquet(R.first_deliveries(_records(spark, folder)),
                        workspace(spark, "deduplicated-records"))
    return read_parquet(spark, out)


def micro_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second arrival batch: records, rejects, violations and alerts."""
    classified = R.classify_records(_records(spark, folder), keep=["arrival_time"])
    return AN.micro_batch_counts(classified, tables.drivers(spark, folder))


def unregistered_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: unregistered violations and distinct such plates."""
    return AN.unregistered_daily_report(_distinct_violations(spark, folder, "licensePlate", "iottimestamp"),
                                        tables.drivers(spark, folder))


def hourly_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations and distinct plates per event-time hour and state."""
    violations = _distinct_violations(spark, folder, "iottimestamp", "state", "licensePlate")
    return AN.window_violation_counts(violations, "1 hour", by=["state"], with_plates=True)


def sliding_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in one-hour windows sliding every fifteen minutes."""
    return AN.window_violation_counts(_distinct_violations(spark, folder, "iottimestamp"), "1 hour", "15 minutes")


def plate_drive_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each plate's readings grouped into sessions split by 30-minute gaps."""
    return AN.drive_sessions(_distinct_readings(spark, folder, "licensePlate", "iottimestamp", "speed"))


def approx_distinct_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct plates per UTC day."""
    return AN.approx_distinct_plates(R.parse_records(_records(spark, folder)))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate speed percentiles per state."""
    return AN.approx_speed_percentiles(R.parse_records(_records(spark, folder)))


def heavy_hitter_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates carrying at least one percent of all readings."""
    return AN.heavy_hitter_plates(R.parse_records(_records(spark, folder)))


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per shard."""
    readings = R.parse_records(_records(spark, folder), keep=["shard_id", "arrival_time"])
    return AN.arrival_lag_percentiles(readings)


def speeding_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each plate's learned chance of speeding in the week after the data.

    A logistic regression is fit on weekly plate features against whether
    the plate sped the following week, then applied to the last week.  The
    scores are written out, so the model is fit once per run; beside them a
    metrics table records the area under the ROC curve on the last labelled
    week when the model is fit without it.
    """
    root = workspace(spark, "speeding-risk")
    readings = _distinct_readings(spark, folder, "licensePlate", "iottimestamp", "speed")
    features = RK.weekly_features(readings).checkpoint()
    training = RK.labelled(features).checkpoint()
    week, auc, rows = RK.held_out_auc(training)
    metrics = spark.createDataFrame([(week, auc, rows)],
                                    "held_out_week date, auc double, training_rows bigint")
    write_parquet(metrics, f"{root}/metrics")
    out = write_parquet(RK.score_plates(features, training), f"{root}/scores")
    return read_parquet(spark, out)


def violations_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """When speeding happens: readings and violations per UTC hour of day."""
    return AN.violations_by_hour_of_day(_distinct_readings(spark, folder, "iottimestamp", "speed"))


def camera_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and arrival day: records, rejects and violations."""
    classified = R.classify_records(_records(spark, folder), keep=["partition_key", "arrival_time"])
    return AN.camera_daily_volume(classified)


def speed_excess_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Violations grouped by how far over the limit they were."""
    return AN.speed_excess_bands(_distinct_violations(spark, folder, "speed", "licensePlate"))


def plate_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Violations by plate layout; misread plates land in 'other'."""
    return AN.plate_format_mix(_distinct_violations(spark, folder, "licensePlate"))


def camera_p85_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: the 85th percentile speed and the share above the limit."""
    return AN.camera_p85_speeds(R.parse_records(_records(spark, folder), keep=["partition_key"]))


def speeding_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per state and 0.01-degree map cell, for patrol planning."""
    return AN.speeding_hotspots(_distinct_violations(
        spark, folder, "latitude", "longitude", "state", "licensePlate", "speed"))


def shard_redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream shard: the share of records that repeat an earlier payload."""
    return AN.shard_redelivery_rate(_records(spark, folder))


def violation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate: days with a violation and the longest run of such days."""
    return AN.violation_streaks(_distinct_violations(spark, folder, "licensePlate", "iottimestamp"))


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per detector batch: alerts, and seconds from arrival to the alert's write."""
    return LT.alert_latency(tables.read_table(spark, folder, "alert_log"),
                            tables.read_table(spark, folder, "reading_records"))


def impossible_trips(spark: SparkSession, folder: str, max_kmh: float = 250.0) -> DataFrame:
    """Plates read at two places too far apart for the time between: cloned or misread ones."""
    return TR.impossible_trips(_records(spark, folder), max_kmh)


def payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types that the payloads carry, to notice devices whose format has changed."""
    return P.payload_schema(_records(spark, folder))


def camera_speed_levels(spark: SparkSession, folder: str, shrinkage: float = 5.0) -> DataFrame:
    """Cameras that read too high: their level once differences between vehicles are taken out."""
    return LV.camera_levels(LV.camera_plate_sums(_records(spark, folder)), workspace(spark, "camera-levels"), shrinkage)
