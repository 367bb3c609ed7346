"""Idempotent file sinks.

Every write either replaces a whole folder or a folder named for its batch,
so a retried task, stage or micro-batch replaces its own output instead of
adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage it lies."""
    storage, found = _storage(spark, path)
    return storage.exists(found)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders, on whatever storage they lie."""
    for folder in folders:
        storage, found = _storage(spark, folder)
        storage.delete(found, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write (replace) a Parquet table and return its path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one batch inside a batch-partitioned sink."""
    return os.path.join(root, f"batch_id={int(batch_id)}")


def written_batches(spark: SparkSession, root: str) -> set[int]:
    """Numbers of the batches that a batch-partitioned sink holds."""
    storage, found = _storage(spark, root)
    names = [entry.getPath().getName() for entry in storage.listStatus(found)] if storage.exists(found) else []
    return {int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")}


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Replace the output of one batch; a retried batch overwrites itself."""
    return write_parquet(df, batch_path(root, batch_id))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one text line per row (JSON Lines when the column holds JSON)."""
    df.select(column).write.mode("overwrite").text(path)
    return path
