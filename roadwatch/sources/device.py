"""Camera CSV files and the wide drives file as Spark reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.functions.csvline import DEVICE_SCHEMA

# The wide drives file: eleven columns in file order, speed an integer.
DRIVES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["first_name", "last_name", "licensePlate", "email", "address", "phoneNumber",
      "longitude", "latitude", "city", "state"]]
    + [T.StructField("speed", T.IntegerType())])


def read_device_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read camera CSV files with the explicit six-column schema.

    Each file's first line is a header; quoted fields may hold commas and
    doubled quotes; white space is kept and missing fields are NULL.
    """
    return (spark.read.schema(DEVICE_SCHEMA)
            .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false", mode="PERMISSIVE")
            .csv(path))
