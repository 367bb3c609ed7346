"""Registry jobs: lookups, snapshots and hygiene reports over the drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import registry as G
from roadwatch.session import workspace
from roadwatch.sinks.files import read_parquet, write_parquet
from roadwatch.sinks.published import PublishedTable
from roadwatch.sources import registry as REG
from roadwatch.sources import tables


def load_registry(spark: SparkSession, folder: str, jdbc: dict | None = None) -> DataFrame:
    """The registry over JDBC when connection settings are given, else the
    registry table of the data folder.

    ``jdbc`` holds ``url`` and ``table`` plus any reader options and the
    optional ``partition_column``, ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` that split the read across tasks.
    """
    if jdbc:
        settings = dict(jdbc)
        url, table = settings.pop("url"), settings.pop("table")
        split = {k: settings.pop(k) for k in
                 ["partition_column", "lower_bound", "upper_bound", "num_partitions"]
                 if k in settings}
        return REG.read_registry_jdbc(spark, url, table, settings, **split)
    return tables.drivers(spark, folder)


def driver_lookup(spark: SparkSession, folder: str, plate: str | None = None,
                  jdbc: dict | None = None) -> DataFrame:
    """Registry rows of one plate, bound as a query parameter."""
    view = REG.expose_registry(load_registry(spark, folder, jdbc))
    return REG.lookup_plate(spark, plate, view)


def registry_snapshot(spark: SparkSession, folder: str, jdbc: dict | None = None) -> DataFrame:
    """The whole registry kept as a Parquet snapshot for joins."""
    out = write_parquet(load_registry(spark, folder, jdbc), workspace(spark, "registry-snapshot"))
    return read_parquet(spark, out)


def registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """A delivered drives file merged into the registry.

    The new registry is published in one step: a detector that loads it meanwhile gets the old
    or the new one whole.
    """
    registry = PublishedTable(workspace(spark, "registry"), G.REGISTRY_SCHEMA)
    registry.replace(load_registry(spark, folder))
    registry.replace(G.updated_registry(registry.read(spark), tables.drive_rows(spark, folder)))
    return registry.read(spark)


def multi_owner_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates registered to more than one distinct owner."""
    return G.multi_owner_plates(tables.drivers(spark, folder))


def registry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows stored more than once."""
    return G.registry_duplicates(tables.drivers(spark, folder))


def phone_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry phone as an SMS endpoint, or marked invalid."""
    return G.phone_endpoints(tables.drivers(spark, folder))


def owner_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Plates grouped into households or fleets through shared phones."""
    out = write_parquet(G.owner_groups(tables.drivers(spark, folder)),
                        workspace(spark, "owner-groups"))
    return read_parquet(spark, out)


def registry_ranges(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """The registry cut into ranges of plate text, and the rows read from each."""
    registry = load_registry(spark, folder)
    bounds = G.plate_ranges(registry, ranges).checkpoint()
    conditions = REG.text_ranges("licenseplate", [r["lower"] for r in bounds.where("range_no > 1").collect()])
    # Each row meets one condition, as when every range is read from a database by its own task.
    read = F.coalesce(*[F.when(F.expr(c), F.lit(i)) for i, c in enumerate(conditions, 1)])
    rows = registry.groupBy(read.alias("range_no")).agg(F.count("*").alias("rows"))
    return bounds.drop("rows").join(rows, "range_no", "left").select(
        "range_no", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows"))
