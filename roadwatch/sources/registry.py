"""The driver registry, read from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import REGISTRY_COLUMNS

REGISTRY_VIEW = "driver_data"


def read_registry_jdbc(spark: SparkSession, url: str, table: str,
                       options: dict[str, str] | None = None,
                       partition_column: str | None = None,
                       lower_bound: int | None = None, upper_bound: int | None = None,
                       num_partitions: int | None = None,
                       predicates: list[str] | None = None) -> DataFrame:
    """Read the registry table over JDBC with caller-supplied options.

    Credentials and driver class come in ``options``.  With a numeric
    ``partition_column`` and its bounds the read is split across
    ``num_partitions`` tasks, each issuing its own range query.  With
    ``predicates`` (see ``text_ranges``) each of them is read by its own task.
    """
    if predicates:
        return _registry_columns(spark.read.jdbc(url, table, predicates=predicates,
                                                 properties=options or {}))
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return _registry_columns(reader.load())


def text_ranges(column: str, bounds: list[str]) -> list[str]:
    """SQL conditions that split a text column at ``bounds``; each row meets exactly one.

    Rows without a value belong to the first range.
    """
    cuts = ["'" + b.replace("'", "''") + "'" for b in sorted(set(bounds))]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def _registry_columns(df: DataFrame) -> DataFrame:
    # Databases differ in the case of the names they report.
    found = {c.lower() for c in df.columns}
    return df.select(*[F.col(c).alias(c) for c in REGISTRY_COLUMNS if c in found])


def expose_registry(drivers: DataFrame, name: str = REGISTRY_VIEW) -> str:
    """Register the registry as a temporary view for SQL and return its name."""
    drivers.createOrReplaceTempView(name)
    return name


def lookup_plate(spark: SparkSession, plate: str | None, view: str = REGISTRY_VIEW) -> DataFrame:
    """Registry rows whose plate equals ``plate`` exactly.

    The plate is bound as a named parameter, so its characters never change
    the query; the equality reaches a JDBC or Parquet scan as a pushed filter.
    """
    return spark.sql(
        f"SELECT first_name, last_name, licenseplate, myphone FROM `{view}` "
        "WHERE licenseplate = :plate",
        args={"plate": plate})
