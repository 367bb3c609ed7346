"""A table on plain files whose changes become visible in one step.

New rows are written to a folder of their own.  One line added to the table's list of
versions then names the folders that hold the table from now on, so a reader sees the
table as it was before or after a change, never a part of it.  A write that fails leaves
the table as it was; its folder is never read.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sinks.files import exists

VERSION_SCHEMA = "version long, folders array<string>"


@dataclass(frozen=True)
class PublishedTable:
    """The table in folder ``root`` with the columns of ``schema``.

    One writer may work at a time, beside any number of readers.  Folders of earlier
    versions stay for readers that began with them, and for the storage's own rules on old files.
    """

    root: str
    schema: str

    def _newest(self, spark: SparkSession) -> tuple[int, list[str]]:
        path = os.path.join(self.root, "_versions")
        if not exists(spark, path):
            return 0, []
        row = spark.read.schema(VERSION_SCHEMA).parquet(path).orderBy(F.desc("version")).first()
        return (row["version"], row["folders"]) if row else (0, [])

    def _publish(self, rows: DataFrame, version: int, beside: list[str]) -> int:
        spark, folder = rows.sparkSession, f"part-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.root, folder))
        spark.createDataFrame([(version, [*beside, folder])], VERSION_SCHEMA).coalesce(1).write.mode(
            "append").parquet(os.path.join(self.root, "_versions"))
        return version

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows``, which may come from the table itself, its whole content; returns the version."""
        return self._publish(rows, self._newest(rows.sparkSession)[0] + 1, [])

    def append(self, rows: DataFrame) -> int:
        """Add ``rows`` to the table; returns the version."""
        version, folders = self._newest(rows.sparkSession)
        return self._publish(rows, version + 1, folders)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest version, empty before the first write."""
        _, folders = self._newest(spark)
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[os.path.join(self.root, f) for f in folders])
