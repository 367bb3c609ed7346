"""Landing the record stream: every record once, in a table that backfills read.

The table is divided by arrival day.  Payloads are kept as they came, whether they parse
or not.  Spark's file sink records in its log which files belong to the table, and the
checkpoint records what has been read, so a job that is stopped at any point goes on
without losing or repeating a record.  Read the table with Spark, which heeds that log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.sinks.files import exists
from roadwatch.sources.tables import RECORD_SCHEMA
from roadwatch.streaming.sources import RecordSource, read_records

DAY_MICROS = 86_400_000_000


def with_arrival_day(records: DataFrame) -> DataFrame:
    """Add the UTC date of arrival, whatever the session's time zone."""
    day = F.floor(F.unix_micros("arrival_time") / F.lit(DAY_MICROS)).cast("int")
    return records.withColumn("arrival_day", F.date_from_unix_date(day))


def first_start(spark: SparkSession, root: str):
    """The moment when the job under ``root`` first ran, noted at that time."""
    path = os.path.join(root, "_first_start")
    if not exists(spark, path):
        spark.range(1).select(F.current_timestamp().alias("at")).coalesce(1).write.parquet(path)
    return spark.read.parquet(path).first()[0]


def start_landing(spark: SparkSession, source: RecordSource, root: str, start: str = "oldest",
                  available_now: bool = True, processing_time: str = "1 minute"):
    """Start landing a source under ``root``, or go on where an earlier run stopped.

    ``start`` only matters the first time: later runs follow the checkpoint.
    """
    began = first_start(spark, root) if start == "newest" else None
    writer = (with_arrival_day(read_records(spark, source, start, began)).writeStream
              .format("parquet").partitionBy("arrival_day").outputMode("append")
              .option("path", os.path.join(root, "records"))
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed records; a filter on arrival_day reads only those days."""
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("arrival_day", T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(root, "records"))
