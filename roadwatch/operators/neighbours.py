"""The row before or after each row of a key, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: list[str], order: list[str], chunk: Column, values: list[str],
                   name: str, following: bool = False) -> DataFrame:
    """Add the struct ``name``: the ``values`` of the row before, or with ``following`` after.

    Rows of a key are ordered by ``order``, which must hold no nulls.  ``chunk`` never falls
    in that order and is never null; each chunk of a key is sorted by its own task.  The row
    at a chunk's edge is copied into the next chunk that the key has, so neighbours are
    found across chunks too.
    """
    chunked = rows.withColumn("_chunk", chunk)
    edge, shift, onward = (F.min, F.lead, F.lag) if following else (F.max, F.lag, F.lead)
    columns = [*order, *(v for v in values if v not in order)]
    edges = chunked.groupBy(*key, "_chunk").agg(edge(F.struct(*columns)).alias("_edge"))
    copied = edges.withColumn("_onward", onward("_chunk").over(Window.partitionBy(*key).orderBy("_chunk"))).where(
        "_onward is not null").select(*key, F.col("_onward").alias("_chunk"), "_edge.*", F.lit(True).alias("_copied"))
    both = chunked.withColumn("_copied", F.lit(False)).unionByName(copied, allowMissingColumns=True)
    within = Window.partitionBy(*key, "_chunk").orderBy(*order)
    return (both.withColumn(name, shift(F.struct(*values)).over(within))
            .where(~F.col("_copied")).drop("_chunk", "_copied"))
