"""Helpers the corpus jobs share: intermediate tables and gapless ranks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import workspace

#: Rows that one task numbers; the count of cells follows from the table's size.
ROWS_PER_CELL = 200_000
#: Rows of texts that a Python worker handles at once.
ROWS_AT_ONCE = 500

_kept: dict[tuple, Any] = {}


def kept_in_worker(build: Callable, *args) -> Any:
    """What ``build`` makes of ``args``, kept in this process for its next tasks.

    Worker processes outlive their jobs.  Only the last such object is kept, so a large one,
    like a tokenizer with the words it has met, takes no memory from the jobs after its own.
    """
    key = (build, *args)
    if key not in _kept:
        _kept.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _kept[key] = build(*args)
    return _kept[key]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from them stays small too."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files, so a lost executor never costs the work before them.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_ranks(df: DataFrame, group: str, order: str, name: str, rows: int) -> DataFrame:
    """Number the rows of every ``group`` gaplessly from 0, in column ``name``.

    Rows of a group are dealt to cells by the hash of ``order`` (an id), numbered
    within their cell, and shifted by the sizes of the cells before it.  A group
    that holds most of the table is thus spread over many tasks.  ``rows`` is the
    table's size, from which the number of cells follows.
    """
    cells = rows // ROWS_PER_CELL + 16
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)))
    sizes = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"), F.col("_cell").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, "_cell").orderBy(order)
    numbered = dealt.withColumn("_place", F.row_number().over(within) - 1)
    joined = numbered.join(
        shifts, numbered[group].eqNullSafe(shifts["_group"]) & (F.col("_cell") == F.col("_of")))
    return (joined.withColumn(name, (F.col("_shift") + F.col("_place")).cast("long"))
            .drop("_cell", "_place", "_group", "_of", "_shift"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
