"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and written with
a marker before each part, the middle last.  Neighbouring texts share one learned index
over all of their token boundaries (:mod:`roadwatch.llm.rank_index`), which turns the
drawn ranks into offsets.  All draws follow from the seed and the document's id, so a
lost task gives the same texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.quality import bound
from roadwatch.llm.rank_index import RankIndex
from roadwatch.llm.tokens import groups
from roadwatch.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ROWS = 500


def token_ends(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token boundaries in the joined ``texts``, from 0 on, and the rank of each text's start.

    A token is a word with the white space before it, or the white space that ends a
    text.  One more rank, that of the last text's end, follows the others.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.cumsum([0] + [len(text) for text in texts])
    offsets = np.union1d(np.flatnonzero(white[1:] & ~white[:-1]) + 1, edges)
    return offsets, np.searchsorted(offsets, edges)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def _rearranged(ids: list, texts: list[str], seed: int, infill_percent: int,
                suffix_first_percent: int) -> Iterator[tuple]:
    offsets, firsts = token_ends(texts)
    index = RankIndex.fit(offsets)
    draws = [_draws(seed, doc_id) for doc_id in ids]
    counts = np.diff(firsts)
    cuts = np.sort([[d[0] % (n + 1), d[1] % (n + 1)] for d, n in zip(draws, counts.tolist())], axis=1)
    places = index.offsets_of(firsts[:-1, None] + cuts) - offsets[firsts[:-1]][:, None]
    for doc_id, text, n, draw, (one, two) in zip(ids, texts, counts.tolist(), draws, places.tolist()):
        if not text or draw[2] % 100 >= infill_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            yield doc_id, n, "plain", None, None, text
            continue
        prefix, middle, suffix = text[:one], text[one:two], text[two:]
        if draw[3] % 100 < suffix_first_percent:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        yield doc_id, n, form, one, two - one, output


def fill_in_middle(docs: DataFrame, seed: int = 42, infill_percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every whole text.

    ``infill_percent`` of the texts are rearranged, and of those ``suffix_first_percent``
    start with the suffix (``spm``), the others with the prefix (``psm``).  The rest are
    ``plain``: unchanged, with null lengths.  So are null texts (taken as empty), empty
    ones, and texts that hold a marker.  ``n`` counts tokens; lengths are code points.
    Repeated rows give equal results; all documents without an id share their draws.
    Other columns are not read.
    """
    fields = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
              "middle_chars": pa.int64(), "output": pa.string()}

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = part.column("doc_id").to_pylist()
                for texts in groups([text or "" for text in part.column("text").to_pylist()]):
                    chosen, ids = ids[:len(texts)], ids[len(texts):]
                    rows = _rearranged(chosen, texts, seed, infill_percent, suffix_first_percent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    def joined(parts: Column) -> Column:
        return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
                .otherwise(F.concat(parts[2], parts[3], parts[1])))
    markers = "|".join((PREFIX, SUFFIX, MIDDLE))
    return F.when(form == "plain", output).otherwise(bound(F.split(output, markers), joined))


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text restored."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
