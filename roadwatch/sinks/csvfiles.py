"""Headed, quoted CSV files that keep values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quote when needed, double quotes inside quotes, keep surrounding spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = dict(CSV_WRITE_OPTIONS, multiLine="true", mode="PERMISSIVE")


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV whose quoted fields may span lines; empty text is NULL."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in schema.fields])
