"""Near-duplicate documents by MinHash.

Documents whose shingle sets are equal form a class, and the class's first document
stands for it.  Signatures are cut into bands, and classes that agree on a band share
a bucket.  Members are first compared with one member of a bucket, over few bands and
then over all; links are confirmed on signatures and then on whole shingle sets, and
join classes into components.  Buckets whose members are still in several components are
then compared in full.  Small ones are listed pair by pair.  Large ones that overlap form
a group, which is cut into blocks; each two blocks meet in one task, which counts the
common shingles of all their members at once and returns only links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.shingles import MinHasher, shingle_sets
from roadwatch.llm.tables import kept_in_worker, small_batches, stored
from roadwatch.sources.tables import read_table

#: A pair at the least similarity shares no band once in 200,000 times.
BANDS, ROWS = 45, 5
LEAST_PERCENT = 75
#: How far a signature's estimate may fall short of the similarity (over 6 deviations).
SIGNATURE_MARGIN = 0.2
#: Buckets of up to so many members are compared pair by pair.
SMALL_BUCKET = 11
#: Large groups are cut into so many blocks, as long as a block's weight stays in these bounds.
BLOCKS, LEAST_BLOCK, LARGEST_BLOCK = 16, 500, 2000
#: A document weighs 1, and a longer one 1 for each so many shingles.
WEIGHT_SHINGLES = 1000
#: Shingles whose holders are multiplied at once.
COLUMNS = 2048
#: Bands that each of the first turns looks at.
FIRST_BANDS = (1, 6, BANDS)
#: Ids that are sent to every task instead of moving the texts; more are joined by key.
BROADCAST_IDS = 1_000_000


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, band keys and signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = kept_in_worker(MinHasher, BANDS, ROWS)
        for batch in small_batches(batches):
            rows = batch.num_rows
            sizes, prints = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            bands, signed = [], []
            for i, found in enumerate(shingle_sets(batch.column("text").to_pylist())):
                sizes[i] = len(found)
                signed.append(b"")
                if len(found):
                    signature = hasher.signature(found)
                    prints[:, i] = found.sum(dtype=np.uint64), (found * found).sum(dtype=np.uint64)
                    bands.append(hasher.band_keys(signature))
                    signed[i] = signature.tobytes()
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
            keys = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, prints.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)), pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print_a long, print_b long, "
              "bands array<long>, signature binary")


def _only(table: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """Rows of ``table`` whose doc_id is in ``ids``."""
    return table.join(F.broadcast(ids) if count <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (u, v) with the ``value`` of both documents."""
    one = table.select(F.col("doc_id").alias("u"), F.col(value).alias("of_u"))
    other = table.select(F.col("doc_id").alias("v"), F.col(value).alias("of_v"))
    return pairs.select("u", "v").join(one, "u").join(other, "v").select("u", "v", "of_u", "of_v")


def _signatures_agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = (LEAST_PERCENT / 100 - SIGNATURE_MARGIN) * BANDS * ROWS
    for batch in batches:
        if batch.num_rows:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32)
                          .reshape(batch.num_rows, -1) for c in ("of_u", "of_v"))
            yield batch.select(["u", "v"]).filter(pa.array((one == other).sum(axis=1) >= least))


def _sets_agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("of_u").to_pylist(), batch.column("of_v").to_pylist()):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * both >= LEAST_PERCENT * (len(one) + len(other) - both))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _shingles(texts: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """The ``pairs`` (u, v) that are similar enough, by signature and then by whole sets."""
    def ids_of(table: DataFrame) -> tuple[DataFrame, int]:
        ids = stored(table.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "ids")
        return ids, ids.count()

    near = _with_both(pairs, _only(signed, *ids_of(pairs)), "signature")
    near = stored(near.mapInArrow(_signatures_agree, "u long, v long"), "near-pairs")
    sets = _shingles(_only(docs.select("doc_id", "text"), *ids_of(near)))
    return stored(_with_both(near, sets, "shingles").mapInArrow(_sets_agree, "u long, v long"),
                  "links")


def _classes(signed: DataFrame) -> DataFrame:
    """doc, n, bands: the first document of each class, its set's size and band keys."""
    return signed.where("doc_id is not null and n_shingles > 0").groupBy("print_a", "print_b").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("one")).select(
        F.col("one.doc_id").alias("doc"), F.col("one.n_shingles").alias("n"), "one.bands")


def _size_allows(one: str, other: str):
    return F.least(one, other) * 100 >= F.greatest(one, other) * LEAST_PERCENT


def _buckets(labelled: DataFrame, bands: int) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets of the first ``bands``, and the buckets that are still split.

    ``labelled`` has doc, n, bands and component.  A bucket is split if its members lie in
    several components; ``first`` is the member whose component is named lowest.
    """
    members = labelled.select(F.explode(F.slice("bands", 1, bands)).alias("band"), "doc", "n", "component")
    split = (members.groupBy("band").agg(
        F.count("*").alias("size"), F.max("component").alias("high"),
        F.min(F.struct("component", "doc", "n")).alias("first"))
        .where("first.component < high").select("band", "size", "first"))
    return members, split


def _pairs_with_first(members: DataFrame, split: DataFrame) -> DataFrame:
    """Pairs (u, v) of each split bucket's first member and those of other components."""
    apart = members.join(split, "band").where(
        (F.col("component") != F.col("first.component")) & _size_allows("n", "first.n"))
    u, v = F.col("first.doc"), F.col("doc")
    return apart.select(F.least(u, v).alias("u"), F.greatest(u, v).alias("v")).distinct()


def _pairs_of_small(members: DataFrame, split: DataFrame) -> DataFrame:
    """All pairs (u, v) across components in the small ones of the split buckets."""
    ahead = F.collect_list(F.struct("doc", "n", "component")).over(
        Window.partitionBy("band").orderBy("doc").rowsBetween(1, SMALL_BUCKET - 1))
    return (members.join(split.where(F.col("size") <= SMALL_BUCKET), "band", "left_semi")
            .withColumn("next", ahead).select("doc", "n", "component", F.explode("next").alias("next"))
            .where((F.col("component") != F.col("next.component")) & _size_allows("n", "next.n"))
            .select(F.least("doc", "next.doc").alias("u"), F.greatest("doc", "next.doc").alias("v"))
            .distinct())


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few (row, column) entries of a matrix that join all that its true entries join."""
    chosen = []
    owner = np.full(linked.shape[1], -1)
    for row in np.flatnonzero(linked.any(axis=1)).tolist():
        columns = np.flatnonzero(linked[row])
        owners, at = np.unique(owner[columns], return_index=True)
        new = columns[owner[columns] < 0]
        chosen += [(row, c) for c in (*new.tolist(), *columns[at[owners >= 0]].tolist())]
        owner[np.isin(owner, owners[owners >= 0])] = row
        owner[new] = row
    return chosen


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links (u, v) across components between the blocks ``low`` and ``high``, by whole sets."""
    doc, component, block, low, high = (
        table.column(c).to_numpy() for c in ("doc", "component", "block", "low", "high"))
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders[shingle] > 1
    # A set that shares too few of its shingles with all others together has no link.
    able = 100 * np.bincount(holder[common], minlength=len(sets)) >= LEAST_PERCENT * sizes
    common &= able[holder]
    holder, shingle = holder[common], np.unique(shingle[common], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    holder, shingle = holder[order], shingle[order]
    one, other = np.flatnonzero(able & (block == low)), np.flatnonzero(able & (block == high))
    both = np.zeros((len(one), len(other)))
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COLUMNS):
        part = slice(*np.searchsorted(shingle, (start, start + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[holder[part], shingle[part] - start] = 1
        both += holds[one] @ holds[other].T
    linked = (100 * both >= LEAST_PERCENT * (sizes[one][:, None] + sizes[other] - both)) & (
        component[one][:, None] != component[other])
    chosen = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
    return pa.table({"u": doc[one[chosen[:, 0]]], "v": doc[other[chosen[:, 1]]]})


def _links_of_large(labelled: DataFrame, members: DataFrame, split: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (u, v) that join all similar members of the large ones of the split buckets.

    Most members of a group may lie in one component.  Its blocks only meet those of
    the other members, so work grows with the square of what is left to join.
    """
    large = split.where(F.col("size") > SMALL_BUCKET).select("band", F.col("first.doc").alias("u"))
    groups = connected_components(members.join(large, "band").select("u", F.col("doc").alias("v")))
    grouped = stored(labelled.join(groups.select(F.col("node").alias("doc"), F.col("component").alias("group")), "doc")
                     .select("doc", "component", "group",
                             F.greatest(F.lit(1.0), F.col("n") / WEIGHT_SHINGLES).alias("weight")), "groups")
    weights = (grouped.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
               .groupBy("group").agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "component")).alias("main")))
    block = F.least(F.greatest(F.col("all") / BLOCKS, F.lit(LEAST_BLOCK)), F.lit(LARGEST_BLOCK))
    cuts = weights.select(
        "group", F.col("main.component").alias("main"), F.ceil(F.col("main.weight") / block).alias("of_main"),
        F.greatest(F.lit(1), F.ceil((F.col("all") - F.col("main.weight")) / block)).alias("of_rest"))
    in_main, dealt = F.col("component") == F.col("main"), F.xxhash64("doc")
    blocks = grouped.join(cuts, "group").select(
        "doc", "component", "group",
        F.when(in_main, F.col("of_rest") + F.pmod(dealt, "of_main")).otherwise(F.pmod(dealt, "of_rest")).alias("block"),
        F.when(in_main, F.col("of_rest")).otherwise(F.col("of_rest") + F.col("of_main")).alias("meets"))
    ids = grouped.select(F.col("doc").alias("doc_id"))
    sets = _shingles(_only(docs.select("doc_id", "text"), ids, ids.count()))
    met = blocks.join(sets, blocks["doc"] == sets["doc_id"]).select(
        "doc", "component", "group", "block", "shingles",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)).alias("other"))
    return stored(met.select("doc", "component", "group", "block", "shingles",
                             F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                  .groupBy("group", "low", "high").applyInArrow(_compare_blocks, "u long, v long"), "links")


def class_components(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """node (first document of a class) and component, for all classes with a link.

    The first turns look at more and more bands: one band joins most of a very large
    group, so that few of its members are left for the others.
    """
    classes = stored(_classes(signed), "classes")
    labelled = classes.withColumn("component", F.col("doc"))
    links = compared = None

    def confirm(pairs: DataFrame) -> None:
        nonlocal links, compared
        if compared is not None:
            pairs = pairs.join(compared, ["u", "v"], "left_anti")
        pairs = stored(pairs.select("u", "v"), "pairs")
        more = confirmed(pairs, docs, signed)
        compared = pairs if compared is None else compared.unionByName(pairs)
        links = more if links is None else links.unionByName(more)

    for bands in FIRST_BANDS:
        confirm(_pairs_with_first(*_buckets(labelled, bands)))
        found = connected_components(links)
        labelled = classes.join(found, classes["doc"] == found["node"], "left").select(
            "doc", "n", "bands", F.coalesce("component", "doc").alias("component"))
    members, split = _buckets(labelled, BANDS)
    split = stored(split, "split-buckets")
    confirm(_pairs_of_small(members, split))
    return connected_components(links.unionByName(_links_of_large(labelled, members, split, docs)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    A component is named for its smallest doc_id, whose document is the one kept.
    Null and empty texts, and texts of white space, link with nothing and are kept.
    Rows without a doc_id link with nothing, and have a null component and are kept.
    """
    signed = stored(signatures(docs), "signatures")
    found = class_components(docs, signed)
    classes = signed.where("doc_id is not null and n_shingles > 0").groupBy(
        "print_a", "print_b").agg(F.min("doc_id").alias("first"))
    named = classes.join(found, classes["first"] == found["node"], "left").select(
        "print_a", "print_b", F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "print_a", "print_b")
            .join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and the one kept of each."""
    return near_duplicates(read_table(spark, folder, "documents"))
