"""Best-fit packing of documents into training sequences of a fixed length.

Documents are sorted by length.  Those of one length are interchangeable, so the
sorted table is held as runs (a length and how many have it), and so are the gaps
left in the sequences.  In each round every document, the longest first, looks for
its successor: the smallest gap that holds it.  Where more documents than gaps
meet, those of lower rank win, and the others look on among wider gaps or in the
next round, when the gaps have been updated.  The rounds need the runs alone, at
most one for each length; ranking and placing the documents is spread over tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.llm.tables import stored, with_ranks
from roadwatch.llm.tokens import text_encoder
from roadwatch.sources.tables import read_table

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 0


@dataclass(frozen=True)
class Placement:
    """Documents of one length, from rank ``first`` on, go to sequences from ``sequence`` on."""

    length: int
    first: int
    sequence: int
    offset: int


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` documents of each length into sequences of ``capacity``.

    Starts with as many sequences as the tokens need at least, and opens more only
    for documents that fit no gap.  Each round gives every gap one document at most.
    """
    left = {n: c for n, c in counts.items() if c and n > 0}
    rank = dict.fromkeys(left, 0)
    placed: list[Placement] = []
    gaps: list[tuple[int, int, int]] = []  # width, first sequence, number of sequences
    opened = 0
    while left:
        updated, matched = [], False
        for length in sorted(left, reverse=True):
            while left[length] and (at := bisect_left(gaps, (length,))) < len(gaps):
                width, sequence, number = gaps.pop(at)
                taken = min(number, left[length])
                placed.append(Placement(length, rank[length], sequence, capacity - width))
                if taken < number:
                    insort(gaps, (width, sequence + taken, number - taken))
                if width > length:
                    updated.append((width - length, sequence, taken))
                rank[length] += taken
                left[length] -= taken
                matched = True
        left = {n: c for n, c in left.items() if c}
        gaps = sorted(gaps + updated)
        if left and not matched:
            fresh = -(-sum(n * c for n, c in left.items()) // capacity)
            gaps.append((capacity, opened, fresh))
            opened += fresh
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "piece_key") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, by its ``length``.

    ``key`` tells rows apart and fixes their ranks.  Lengths lie between 1 and
    ``capacity``.  An empty table stays empty.  ``pieces`` is read twice, so it
    should be a stored table.
    """
    runs = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    counts = {r["length"]: r["n"] for r in runs}
    plan = sorted(best_fit_rounds(counts, capacity), key=lambda p: (p.length, p.first))
    starts = np.array([(p.length << 44) + p.first for p in plan], np.int64)
    first, sequence, offset = (np.array([getattr(p, k) for p in plan], np.int64)
                               for k in ("first", "sequence", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                            for c in ("length", "_rank"))
            at = np.searchsorted(starts, (length << 44) + rank, side="right") - 1
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence[at] + rank - first[at]),
                 pa.array(offset[at])], [*kept, "sequence_id", "offset"])

    ranked = with_ranks(pieces, "length", key, "_rank", sum(counts.values()))
    schema = StructType(pieces.schema.fields[:]).add("sequence_id", "long").add("offset", "long")
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = DOCUMENT_END, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and cut what exceeds ``capacity``.

    The first piece of a cut document takes the remainder, so that the others fill
    whole sequences.  A null text has the end id alone.  ``keep_ids`` adds the ids.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, rows = batch.slice(begin, 500), []
                encoded = encoder.encode(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += end
                    total = len(ids) // 4
                    stops = range((total - 1) % capacity + 1, total + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)],
                    [name for name, _ in fields])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")
    digested = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return digested if keep_ids else digested.drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    ``keep_ids`` adds the piece's token ids (binary: little-endian, 32 bits), from which
    :func:`sequences` builds the sequences themselves.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids).withColumn(
        "piece_key", F.monotonically_increasing_id()), "token-pieces")
    # The ids stay out of the ranking and its shuffles.
    placed = pack(pieces.drop("ids"), capacity)
    if keep_ids:
        placed = placed.join(pieces.select("piece_key", "ids"), "piece_key")
    return placed.drop("piece_key")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, its doc_ids in order, and its joined ids, from pieces that have kept their ids.

    A document that has several pieces in a sequence is named for each.  A sequence is a
    bounded group: its pieces hold at most the capacity they were packed for.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best-fit packing finds."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
