"""Shards of equal bytes, tokens and rows, by vector bin packing.

Documents with equal texts form a group, and a group is placed whole.  Groups are
first gathered into parcels by hash, whose number does not grow with the table; a
group that would outweigh a parcel stands alone.  Only a group that would fill more than
a quarter of a shard is split.
The parcels are placed from the largest on, each in the shard where its sizes have
the largest dot product with the room that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored, with_ranks
from roadwatch.sources.tables import read_table

SHARDS = 8
PARCELS_PER_SHARD = 512
MEASURES = ("size", "tokens", "rows")
#: Bytes count most in the dot product, since they decide how long a shard is read.
WEIGHTS = (4.0, 1.0, 1.0)
#: Parts that a group is split into for each shard's worth that it weighs.
SPLIT = 4
WORD = "[^ \\t-\\r]+"


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes and 1), tokens (words) and a hash of each whole text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))


def place_parcels(parcels: list[tuple[int, tuple[float, ...]]], shards: int) -> dict[int, int]:
    """Shard of each parcel; its sizes are shares of the whole table.

    The room left in a shard may fall below zero; a fuller shard then loses out by more.
    """
    room = [[1.0 / shards] * len(MEASURES) for _ in range(shards)]
    placed = {}
    for parcel, sizes in sorted(parcels, key=lambda p: (-sum(p[1]), p[0])):
        best = max(range(shards), key=lambda s: (sum(w * a * b for w, a, b in zip(WEIGHTS, sizes, room[s])), -s))
        placed[parcel] = best
        room[best] = [a - b for a, b in zip(room[best], sizes)]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's sizes, with its ``shard`` and its gapless ``slot`` there.

    Reads doc_id and text alone; a null text is empty.  Slots follow no meaningful
    order.  Repeated rows each get a slot.
    """
    spark, table = docs.sparkSession, stored(measured(docs), "sizes")
    totals = table.agg(*(F.sum(c).alias(c) for c in ("size", "tokens")), F.count("*").alias("rows")).first()
    whole = {m: float(totals[m] or 1) for m in MEASURES}
    count = shards * PARCELS_PER_SHARD
    share = F.greatest(*(F.col(m) / whole[m] for m in MEASURES))
    # Heavier groups than a parcel's share: at most three times the number of parcels.
    heavy = (table.groupBy("text_hash")
             .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
             .where(share > 1 / count)
             .select("text_hash", F.ceil(share * shards * SPLIT).cast("int").alias("parts")))
    light = F.pmod(F.xxhash64("text_hash", F.lit(1)), F.lit(count))
    alone = F.xxhash64("text_hash", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    parcelled = table.join(F.broadcast(heavy), "text_hash", "left").withColumn(
        "parcel", F.when(F.col("parts").isNull(), light).otherwise(alone)).drop("parts")
    sums = parcelled.groupBy("parcel").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).collect()
    placed = place_parcels([(r["parcel"], tuple(r[m] / whole[m] for m in MEASURES)) for r in sums], shards)
    shard_of = spark.createDataFrame(list(placed.items()), "parcel long, shard int")
    sharded = parcelled.join(F.broadcast(shard_of), "parcel").drop("parcel", "text_hash")
    return with_ranks(sharded, "shard", "doc_id", "slot", totals["rows"])


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose bytes, words and rows are nearly equal."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")
