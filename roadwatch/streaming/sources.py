"""Streaming sources: folders of Parquet files, and any other source by its own description."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.sources.tables import RECORD_SCHEMA

#: Bytes of waiting files that one batch takes, at most; a larger file is taken alone.
BATCH_BYTES = 8 << 30

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")
#: Options by which a source begins at its oldest or newest record.
START_OPTIONS = {"kafka": {"oldest": {"startingOffsets": "earliest"}, "newest": {"startingOffsets": "latest"}}}
#: What names a record in sources that have no record number, the same on every reading.
IDENTITIES = {"parquet": ("_metadata.file_path", "_metadata.row_index"),
              "kafka": ("topic", "partition", "offset")}


def _stream_path(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """``path`` as a stream may read it: one file needs a pattern, since streams expect folders."""
    found = spark.read.schema(schema).parquet(path).select("_metadata.file_path").first()
    if found and os.path.basename(found[0]) == os.path.basename(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _stream_reader(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(_stream_path(spark, path, schema))


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered records from Parquet files arriving under ``path``."""
    return _stream_reader(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of any Parquet table, with the schema taken from its files."""
    schema = spark.read.parquet(path).schema
    return _stream_reader(spark, path, schema, max_files_per_trigger)


@dataclass(frozen=True)
class RecordSource:
    """A source of stream records: its format and options, and what its columns are called.

    ``columns`` gives, for each record column, an SQL expression over the source's own.
    Without one for ``record_id``, the number follows from ``identity``: expressions that
    together name a record and are the same on every reading.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    identity: tuple[str, ...] = ()
    schema: T.StructType | None = None

    def record_id(self):
        if "record_id" in self.columns:
            return F.expr(self.columns["record_id"])
        names = self.identity or IDENTITIES.get(self.format)
        if not names:
            raise ValueError(f"name the columns that identify a record of a {self.format} source")
        # 63 bits: among a billion records, two share a number once in 20 times.
        return F.xxhash64(*map(F.expr, names)).bitwiseAND(F.lit((1 << 63) - 1))


def read_records(spark: SparkSession, source: RecordSource, start: str = "oldest",
                 first_start=None) -> DataFrame:
    """The records of any source as a stream, from its oldest or newest record on.

    Files have no start of their own: from the newest on means those written after
    ``first_start``, the moment when the job first ran.
    """
    if start not in ("oldest", "newest"):
        raise ValueError("start must be oldest or newest")
    is_files = source.format in FILE_FORMATS
    if not is_files and source.format not in START_OPTIONS and start == "newest":
        raise ValueError(f"pass the options by which a {source.format} source begins, and start='oldest'")
    options = START_OPTIONS.get(source.format, {}).get(start, {}) | source.options
    reader = spark.readStream.format(source.format).options(**options)
    if source.schema is not None:
        reader = reader.schema(source.schema)
    rows = reader.load()
    if is_files and start == "newest":
        if first_start is None:
            raise ValueError("files are read from the newest on after a first_start")
        rows = rows.where(F.col("_metadata.file_modification_time") > F.lit(first_start))
    others = [F.expr(source.columns.get(f.name, f"`{f.name}`")).cast(f.dataType).alias(f.name)
              for f in RECORD_SCHEMA.fields if f.name != "record_id"]
    return rows.select(source.record_id().cast("long").alias("record_id"), *others)


def file_source(spark: SparkSession, path: str) -> RecordSource:
    """Stored records in Parquet files under ``path``, or in that one file."""
    return RecordSource("parquet", {"path": _stream_path(spark, path, RECORD_SCHEMA),
                                    "maxBytesPerTrigger": str(BATCH_BYTES)},
                        {"record_id": "record_id"}, schema=RECORD_SCHEMA)


def union_streams(shards: list[DataFrame]) -> DataFrame:
    """The streams of several shards as one, every record kept.

    A query over it has one checkpoint, which holds the position in each shard; list the
    shards in the same order after a restart.
    """
    return reduce(DataFrame.unionByName, shards)


def replay_in_order(table: DataFrame, folder: str, order_col: str, chunks: int,
                    run: Callable[[], None] = lambda: None, first: int = 0, last: int | None = None) -> None:
    """Feed a stored table to a stream in order: add a slice to its input folder, run, repeat.

    The ``order_col`` range is cut into ``chunks`` equal slices, of which ``first`` to
    ``last`` (exclusive) are added.  ``run`` starts the stream and waits until it has taken
    all that is there.  Each slice is a filtered scan, written by as many tasks as it has.
    """
    bounds = table.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = (hi - lo) // chunks + 1
    for i in range(first, chunks if last is None else last):
        start, end = lo + i * width, lo + (i + 1) * width
        part = table.where((F.col(order_col) >= start) & (F.col(order_col) < end))
        part.write.mode("append").parquet(folder)
        run()
