"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed under one leaf
of each tree.  A query looks into all trees through one shared priority queue, in
which the branch with the closest boundary comes next, until it has its leaves.
The vectors found there are ranked by exact distance.  A query that finds too few is
compared with all vectors.

Equal vectors are filed once, with the smallest ids that have them, so a vector held
by very many rows costs no more than another.  Large leaves are dealt to several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored
from roadwatch.sources.tables import read_table

NEIGHBOURS = 10
QUERY_EVERY = 100
#: The forest: its trees, their depth, and the vectors they are fitted on at most.
TREES, DEPTH, SAMPLE = 8, 6, 50_000
#: Small tables get shallower trees, so that a leaf holds about this many vectors.
LEAF_VECTORS = 64
#: Leaves that a query looks into, of all trees together (one in eight of 512).
LEAVES = 64
#: Distinct vectors of a leaf that one task compares.
LEAF_ROWS = 20_000
_MATCH = "query long, item long, score double"


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: ``directions[tree, node]`` and ``limits[tree, node]``."""

    directions: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 5) -> Forest:
        """Split at the median along the widest of a few random pair differences."""
        random = np.random.default_rng(seed)
        width, inner = sample.shape[1], (1 << depth) - 1
        directions, limits = np.zeros((trees, inner, width)), np.zeros((trees, inner))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                own = members.pop(node)
                if len(own):
                    picked = sample[random.choice(own, (2, 8))]
                    lines = picked[0] - picked[1]
                    lines /= np.linalg.norm(lines, axis=1, keepdims=True) + 1e-12
                    spread = (sample[own[:1000]] @ lines.T).var(axis=0)
                    directions[tree, node] = lines[spread.argmax()]
                    at = sample[own] @ directions[tree, node]
                    limits[tree, node] = np.median(at)
                    right = at > limits[tree, node]
                    members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
                else:
                    members[2 * node + 1] = members[2 * node + 2] = own
        return cls(directions, limits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        trees, inner = self.limits.shape
        found = np.empty((len(vectors), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(vectors), np.int64)
            while len(node) and node[0] < inner:
                at = np.einsum("ij,ij->i", vectors, self.directions[tree, node])
                node = 2 * node + 1 + (at > self.limits[tree, node])
            found[:, tree] = node - inner + tree * (inner + 1)
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The leaves to look into, those behind the closest boundaries first."""
        trees, inner = self.limits.shape
        margins = (self.directions @ vector - self.limits).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(trees)], []
        while queue and len(found) < leaves:
            bound, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                far = 4 * node + 3 - near
                heapq.heappush(queue, (max(bound, abs(margin)), tree, far))
                node = near
            found.append(node - inner + tree * (inner + 1))
        return found


def _usable(vector: Column) -> Column:
    """Not null, all components finite, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _compare(queries: pa.Table, items: pa.Table) -> pa.Table:
    """The nearest items of one leaf to each query, by exact distance."""
    rows: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and items.num_rows:
        near, ids = _matrix(items["vector"]), items["item"].to_numpy()
        for query, vector in zip(queries["query"].to_pylist(), _matrix(queries["vector"])):
            score = np.sqrt(((near - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids, score))[:NEIGHBOURS + 1]
            for column, values in zip(rows, ([query] * len(best), ids[best], score[best])):
                column.extend(values)
    return pa.table([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()),
                     pa.array(rows[2], pa.float64())], ["query", "item", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and Euclidean score of each query's nearest vectors found.

    ``vectors`` has vec_id and embedding; other columns are not read.  Rows without an
    id, unusable vectors, and those of another length than most take no part.
    ``neighbours`` is 10 at most.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == length["n"])

    # The smallest ids of each distinct vector: others can never be among the nearest.
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    items = stored(usable.withColumn("_n", F.row_number().over(smallest)).where(
        F.col("_n") <= NEIGHBOURS + 1).groupBy("vector").agg(
        F.min("vec_id").alias("item"), F.collect_set("vec_id").alias("ids")), "distinct-vectors")
    asked = stored(usable.where(is_query).join(items.select("vector", "item"), "vector").select(
        F.col("vec_id").alias("query_id"), F.col("item").alias("query")), "queries")

    sample = items.orderBy(F.xxhash64("item"), "item").select("vector").limit(SAMPLE).toArrow()
    count = items.count()
    depth = min(DEPTH, max(0, (count // LEAF_VECTORS).bit_length() - 1))
    forest = Forest.fit(_matrix(sample["vector"]), depth=depth)
    parts = count // (LEAF_ROWS << depth) + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), batch.column("vector"),
                 pa.array(leaves.tolist(), pa.list_(pa.int64()))], ["item", "vector", "leaves"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [forest.search(v, LEAVES) for v in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), batch.column("vector"),
                 pa.array(leaves, pa.list_(pa.int64()))], ["item", "vector", "leaves"])

    kind = items.schema["vector"].dataType.simpleString()
    schema = f"item long, vector {kind}, leaves array<long>"
    plain = items.select("item", "vector")
    index = plain.mapInArrow(file, schema).select(
        F.explode("leaves").alias("leaf"), F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"),
        "item", "vector")
    wanted = plain.join(asked.select(F.col("query").alias("item")).distinct(), "item", "left_semi")
    probes = wanted.mapInArrow(look, schema).select(
        F.explode("leaves").alias("leaf"), F.col("item").alias("query"), "vector").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    found = stored(probes.groupBy("leaf", "part").cogroup(index.groupBy("leaf", "part")).applyInArrow(
        _compare, _MATCH).distinct(), "found-in-leaves")

    # Queries whose leaves held too few vectors are compared with all of them, block by block.
    enough = found.groupBy("query").count().where(F.col("count") >= min(count, NEIGHBOURS + 1))
    short = wanted.join(enough, wanted["item"] == enough["query"], "left_anti")
    if not short.isEmpty():
        blocks = count // LEAF_ROWS + 1
        asking = short.select(F.col("item").alias("query"), "vector", F.explode(
            F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("part"))
        held = plain.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(blocks)))
        found = found.unionByName(asking.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(
            _compare, _MATCH)).distinct()

    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    listed = found.join(items.select("item", "ids"), "item").select(
        "query", "score", F.explode("ids").alias("vec_id")).withColumn(
        "_n", F.row_number().over(nearest)).where(F.col("_n") <= NEIGHBOURS + 1)
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.join(listed, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"),
                              F.col("vec_id") % QUERY_EVERY == 0)
