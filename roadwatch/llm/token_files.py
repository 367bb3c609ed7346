"""Token ids of a corpus as compact files, in ascending document order.

The files are Parquet tables in one folder.  ``codebook`` holds the length of each
id's canonical Huffman code, built from the counts of the whole corpus.  ``blocks``
holds runs of neighbouring documents that can each be read alone: ids and sizes of
its documents, their bits, and the bit offset of every 128th token, from which
decoding can start.  Part ``k`` of the blocks precedes part ``k + 1``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.huffman import CHECKPOINT_TOKENS, Codebook, Packer, Unpacker
from roadwatch.llm.tables import small_batches
from roadwatch.llm.tokens import text_encoder
from roadwatch.session import workspace
from roadwatch.sources.tables import read_table

#: Tokens after which a block is closed; one longer document makes a longer block.
BLOCK_TOKENS = 100_000
END_OF_TEXT = 2
BLOCK_SCHEMA = ("part int, start long, doc_ids array<long>, tokens array<long>, "
                "sizes array<long>, checkpoints binary, payload binary")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None,
                     kind: str = "<u4") -> DataFrame:
    """doc_id and ids of every whole text, end id last, as numbers of ``kind``."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(x + end, "<u4").astype(kind).tobytes()
                       for x in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def count_ids(encoded: DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id that occurs and its count; their number is bounded by the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in small_batches(batches):
            seen = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            if len(seen) > len(total):
                total = np.pad(total, (0, len(seen) - len(total)))
            total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = (encoded.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").collect())
    return (np.array([r["id"] for r in rows], np.int64), np.array([r["n"] for r in rows], np.int64))


def _bounds(encoded: DataFrame, parts: int) -> np.ndarray:
    """Document ids that split the table into ``parts`` parts of about equal counts."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return np.zeros(0, np.int64)
    found = encoded.select(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0]
    return np.unique(np.array(found or [], np.int64))


def _pack_documents(encoded: DataFrame, book: Codebook, bounds: np.ndarray, kind: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(book)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                piece = batch.slice(start, 100)
                ids = [np.frombuffer(x, kind) for x in piece.column("ids").to_pylist()]
                counts = np.array([len(x) for x in ids], np.int64)
                payload, sizes, offsets = packer.pack(np.concatenate(ids), counts)
                ends, first = np.cumsum(sizes), np.cumsum(counts) - counts
                marks = [offsets[f:f + n:CHECKPOINT_TOKENS].astype("<i8").tobytes()
                         for f, n in zip(first, counts)]
                keys = [(-1 if x is None else x) for x in piece.column("doc_id").to_pylist()]
                parts = np.searchsorted(bounds, keys, side="right")
                parts[[x is None for x in piece.column("doc_id").to_pylist()]] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), piece.column("doc_id"), pa.array(counts),
                     pa.array(marks, pa.binary()),
                     pa.array([payload[e - s:e] for s, e in zip(sizes, ends)], pa.binary())],
                    ["part", "doc_id", "tokens", "checkpoints", "payload"])

    return encoded.mapInArrow(
        pack, "part int, doc_id long, tokens long, checkpoints binary, payload binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted documents of each part into blocks."""
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.binary()),
                        ("payload", pa.binary())])
    part, start, held, count = None, 0, [], 0

    def block() -> pa.RecordBatch:
        ids, tokens, marks, payloads = zip(*held)
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "doc_ids": ids, "tokens": tokens,
            "sizes": [len(p) for p in payloads], "checkpoints": b"".join(marks),
            "payload": b"".join(payloads)}], schema)

    for batch in batches:
        columns = ("part", "doc_id", "tokens", "checkpoints", "payload")
        for of, *document in zip(*(batch.column(c).to_pylist() for c in columns)):
            if held and (of != part or count >= BLOCK_TOKENS):
                yield block()
                start, held, count = start + count, [], 0
            if of != part:
                part, start = of, 0
            held.append(document)
            count += document[1]
    if held:
        yield block()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str,
                      end_id: int | None = END_OF_TEXT) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text) to ``folder``.

    A null text has only its end id; documents without an id come first; repeated
    rows are all written.  Texts are encoded once, into a table that counting and
    packing both read.
    """
    spark = docs.sparkSession
    highest = max(text_encoder(tokenizer).library.get_vocab_size(), end_id or 0)
    kind = "<u2" if highest < 1 << 16 else "<u4"
    path = workspace(spark, "token-ids")
    encode_documents(docs, tokenizer, end_id, kind).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    book = Codebook.of_counts(*count_ids(encoded, kind))
    spark.createDataFrame(list(zip(book.ids.tolist(), book.lengths.tolist())),
                          "id long, length long").coalesce(1).write.parquet(
        os.path.join(folder, "codebook"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = _pack_documents(encoded, book, _bounds(encoded, parts), kind)
    (packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
     .mapInArrow(_blocks, BLOCK_SCHEMA).write.parquet(os.path.join(folder, "blocks")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document."""
    rows = spark.read.parquet(os.path.join(folder, "codebook")).collect()
    book = Codebook(np.array([r["id"] for r in rows], np.int64),
                    np.array([r["length"] for r in rows], np.int64))
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = Unpacker(book)
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                tokens, sizes = np.array(block["tokens"]), np.array(block["sizes"])
                marks = -(-tokens // CHECKPOINT_TOKENS)
                starts = np.repeat((np.cumsum(sizes) - sizes) * 8, marks)
                counts = np.full(len(starts), CHECKPOINT_TOKENS)
                last = np.cumsum(marks)[tokens > 0] - 1
                counts[last] = (tokens[tokens > 0] - 1) % CHECKPOINT_TOKENS + 1
                places = starts + np.frombuffer(block["checkpoints"], "<i8")
                ids = unpacker.unpack(block["payload"], places, counts).astype("<u4").tobytes()
                ends = np.cumsum(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(ends), pa.int32()),
                     pa.array(block["doc_ids"], pa.int64()),
                     pa.array(block["start"] + ends - tokens),
                     pa.array([ids[4 * (e - n):4 * e] for n, e in zip(tokens, ends)], pa.binary())],
                    ["part", "doc_id", "start", "ids"])

    # One row a part: their number is that of the writer's partitions.
    sums = blocks.select("part", F.aggregate("tokens", F.lit(0).cast("long"),
                                             lambda a, n: a + n).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    documents = blocks.mapInArrow(unpack, "part int, doc_id long, start long, ids binary")
    return documents.join(F.broadcast(shifts), "part").select(
        "doc_id", (F.col("start") + F.col("shift")).alias("start"), "ids")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and digest each one's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = workspace(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files, tokenizer)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
