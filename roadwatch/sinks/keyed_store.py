"""A keyed table on plain files: a snapshot, and the batches written since.

Each batch has its own folder, which a retry replaces.  Readers keep the latest row of each
key.  Compaction writes the current rows as a new snapshot and then adds one line to the
store's list of snapshots.  That line also names the batches that the snapshot holds, so
readers change over in one step, and a batch written meanwhile still counts.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sinks.files import exists, remove_folders

BASE_SCHEMA = "version long, folder string, batches array<struct<first:long,last:long>>"


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same numbers in as few ranges as possible."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


@dataclass(frozen=True)
class Base:
    """A snapshot and the ranges of batches that it holds."""

    version: int = 0
    folder: str | None = None
    batches: tuple[tuple[int, int], ...] = ()


@dataclass(frozen=True)
class KeyedStore:
    """The store in folder ``root``.

    The row with the greatest ``order`` is a key's latest and counts whole, nulls included.
    ``unit`` names the batch number in folder names; the rows must not have such a column.
    One compaction may run at a time, beside any number of readers and writers.
    """

    root: str
    key: tuple[str, ...]
    order: str
    unit: str = "batch_id"
    written: dict[int, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch; the same number again replaces it, and must hold the same rows once compacted."""
        folder = os.path.join(self.root, f"{self.unit}={int(batch)}")
        rows.write.mode("overwrite").parquet(folder)
        self.written[int(batch)] = folder

    def latest(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key; keys written often are combined before the shuffle."""
        rest = [c for c in rows.columns if c not in (*self.key, self.order)]
        best = rows.groupBy(*self.key).agg(F.max(F.struct(self.order, *rest)).alias("_latest"))
        return best.select(*[F.col(c) if c in self.key else F.col(f"_latest.{c}") for c in rows.columns])

    def base(self, spark: SparkSession) -> Base:
        """The newest snapshot, or an empty one before the first compaction."""
        path = os.path.join(self.root, "_bases")
        if not exists(spark, path):
            return Base()
        row = spark.read.schema(BASE_SCHEMA).parquet(path).orderBy(F.desc("version")).first()
        # A first compaction that failed may have left the list empty.
        return Base(row["version"], row["folder"], tuple((b["first"], b["last"]) for b in row["batches"])) if row else Base()

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.root)
        except AnalysisException:
            # All batches may have been dropped, or none written yet.
            return None

    def _within(self, ranges: list[tuple[int, int]]):
        found = F.lit(False)
        for first, last in ranges:
            found = found | F.col(self.unit).between(first, last)
        return found

    def _rows(self, spark: SparkSession, base: Base, batches=None) -> DataFrame:
        """Rows of the snapshot and of the batches after it, or of only those in ``batches``."""
        log = self._log(spark)
        if log is not None:
            chosen = self._within(batches) if batches is not None else ~self._within(base.batches)
            log = log.where(chosen).drop(self.unit)
        if base.folder is None:
            if log is None:
                raise ValueError(f"nothing has been written to the store {self.root}")
            return log
        snapshot = spark.read.parquet(base.folder)
        return snapshot if log is None else snapshot.unionByName(log)

    def current(self, spark: SparkSession) -> DataFrame:
        """The current row of each key."""
        return self.latest(self._rows(spark, self.base(spark)))

    def compact(self, spark: SparkSession) -> int:
        """Make the current rows the store's new snapshot and return its version.

        Without new batches nothing changes.  A compaction that fails leaves the store as it was.
        """
        base, log = self.base(spark), self._log(spark)
        new = [] if log is None else [r[0] for r in log.where(~self._within(base.batches)).select(
            F.col(self.unit).cast("long")).distinct().collect()]
        if not new:
            return base.version
        folder = os.path.join(self.root, "_snapshots", uuid.uuid4().hex)
        own = merged_ranges([(n, n) for n in new])
        self.latest(self._rows(spark, base, own)).write.parquet(folder)
        row = (base.version + 1, folder, merged_ranges([*base.batches, *own]))
        spark.createDataFrame([row], BASE_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(self.root, "_bases"))
        return base.version + 1

    def drop_superseded(self, spark: SparkSession) -> list[int]:
        """Delete the batches that the snapshot holds, and return their numbers.

        Only batches that this object wrote are deleted.  Others stay unread, for the
        storage's own rules on old files.
        """
        batches = self.base(spark).batches
        done = [n for n in self.written if any(first <= n <= last for first, last in batches)]
        remove_folders(spark, [self.written.pop(n) for n in done])
        return sorted(done)
