"""Parsing stream records into readings, and the reading-level filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.readings import (
    READING_FIELDS, SPEED_LIMIT, event_time, parse_reading, parsed_is_object,
    payload_text, reading_columns)

READING_COLUMNS = ["record_id"] + READING_FIELDS


def _parse(records: DataFrame, keep: list[str], with_text: bool = False) -> DataFrame:
    """Decode and parse each payload exactly once into a struct column ``_r``.

    The parse runs inside an ``inline`` generator.  Filters on the parsed
    fields then stay above it: pushed below a plain projection they would
    each re-parse the payload with a pruned schema.
    """
    text = records.select("record_id", *keep, payload_text(F.col("payload")).alias("_text"))
    inner = [parse_reading(F.col("_text")).alias("_r")]
    if with_text:
        inner.insert(0, F.col("_text").alias("value"))
    return text.select("record_id", *keep, F.inline(F.array(F.struct(*inner))))


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: record_id, the seven reading fields, speed as INT.

    Columns named in ``keep`` (for example ``arrival_time``) are carried along.
    A record whose payload is not a JSON object gives all-NULL fields.
    """
    keep = keep or []
    return _parse(records, keep).select("record_id", *keep, *reading_columns(F.col("_r")))


def speeding(readings: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Readings whose speed is strictly above the limit; NULL speed is not."""
    return readings.where(F.col("speed") > F.lit(limit))


def speeding_plates(violations: DataFrame) -> DataFrame:
    """The plate of every violation, repeats and NULLs kept."""
    return violations.select("record_id", "licensePlate")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Event time as a UTC TIMESTAMP, plate and integer speed."""
    return readings.select("record_id",
                           event_time(F.col("iottimestamp")).alias("event_time"),
                           "licensePlate", "speed")


def classify_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed readings plus the decoded payload text and a reject reason.

    The reason is 'malformed_json' when the payload is not one JSON object,
    'bad_speed' when the speed is NULL, missing or unusable, else NULL.
    """
    keep = keep or []
    parsed = _parse(records, keep, with_text=True)
    out = parsed.select("record_id", *keep, "value", *reading_columns(F.col("_r")),
                        parsed_is_object(F.col("_r")).alias("_obj"))
    reason = (F.when(~F.col("_obj"), F.lit("malformed_json"))
              .when(F.col("speed").isNull(), F.lit("bad_speed")))
    return out.withColumn("reason", reason).drop("_obj")


def reading_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be used, with the decoded payload and a reason."""
    return (classify_records(records)
            .where(F.col("reason").isNotNull())
            .select("record_id", "value", "reason"))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One record per distinct payload: the one with the smallest record_id.

    Grouping on the payload bytes combines copies before the shuffle, so a
    payload delivered many times costs one row per map task.
    """
    first = records.groupBy("payload").agg(
        F.min(F.struct("record_id", "shard_id", "partition_key", "arrival_time")).alias("_f"))
    return first.select("_f.record_id", "_f.shard_id", "_f.partition_key",
                        "_f.arrival_time", "payload")


def distinct_readings(records: DataFrame, columns: list[str] = READING_FIELDS,
                      above: int | None = None) -> DataFrame:
    """record_id and ``columns`` of the readings, counting identical payloads once.

    Identical payloads parse alike, so parsing and the filter on speeds ``above`` a
    limit come first.  Only the payload's hash and the columns are shuffled.
    """
    readings = parse_records(records, keep=["payload"])
    if above is not None:
        readings = speeding(readings, above)
    return (readings.groupBy(F.unhex(F.sha2("payload", 256)).alias("_payload"), *columns)
            .agg(F.min("record_id").alias("record_id")).select("record_id", *columns))
