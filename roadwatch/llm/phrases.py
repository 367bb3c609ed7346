"""Words that stand together more often than chance: frequent phrases and their scores.

Frequent phrases are found in two readings of the texts.  The texts form a few equal shards,
and the first reading mines each of them completely: a phrase that is frequent overall must
reach its share of the least count in at least one shard.  The hashes of all phrases that do
are united in one table of bits.  The second reading counts every phrase whose bit is set, in
all texts.  Phrases that only share a bit with a candidate are counted in full as well, so
the least count alone decides, and the results are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.shingles import WORD_FACTORS, mix, run_hashes
from roadwatch.llm.tables import small_batches, stored
from roadwatch.sources.tables import read_table

LONGEST = 5
#: Shards in which phrases must reach their share; their number does not grow with the corpus.
SHARDS = 4
#: Bytes of a phrase's key while shards are mined.
KEY_BYTES = 5
#: Phrases that a task counts at once, and about how many a slice of a shard has.
TASK_PHRASES, SLICE_PHRASES = 2_000_000, 2_000_000
#: Small partitions are read together: one task for so many bytes, but at least so many tasks.
#: A task passes on each frequent phrase once, so fewer and larger tasks shuffle less.
TASK_BYTES, LEAST_TASKS = 128_000_000, 8
#: Characters of a language that are handled at once, and of all languages that a task holds.
TEXT_CHARS, HELD_CHARS = 500_000, 4_000_000
#: The table of candidates has so many bits, whatever the size of the corpus (16 MB).
TABLE_BITS = 1 << 27
BUCKET_BITS = 1 << 15
#: Phrases whose counts a task holds before it passes them on, and how many go out in one batch.
HELD_COUNTS, SENT_COUNTS = 2_000_000, 50_000

#: Signs that part the pieces of a text; no phrase reaches over one.
BREAKS = ".,;:!?\n\x0b\x0c\r"
BLANK, BREAK = 1, 2
SIGN_KINDS = np.zeros(256, np.uint8)
SIGN_KINDS[list(b" \t")] = BLANK
SIGN_KINDS[list(BREAKS.encode())] = BREAK


def _phrase_hashes(words: np.ndarray, length: int, language: str) -> np.ndarray:
    """A hash of the ``length`` words from each word on."""
    whole = max(0, len(words) - length + 1)
    total = np.full(whole, zlib.crc32(language.encode()), np.uint64)
    for k, factor in enumerate(WORD_FACTORS[:length]):
        total += words[k:k + whole] * factor
    return mix(total)


class _Text:
    """The words of some texts: where they are, their hashes, and how far phrases can reach."""

    def __init__(self, texts: list[str]):
        self.data = ("\n".join(texts) + "\n").encode().lower()
        kinds = SIGN_KINDS[np.frombuffer(self.data, np.uint8)]
        self.starts, self.ends, self.hashes = run_hashes(np.frombuffer(self.data, np.uint8), kinds > 0)
        piece = np.cumsum(kinds == BREAK)[self.starts]
        # Words from each one on, itself included, that lie in its piece; at most the longest phrase.
        self.reach = np.ones(len(piece), np.uint8)
        for k in range(1, LONGEST):
            self.reach[:-k] += piece[k:] == piece[:-k]

    def phrase(self, first: int, length: int) -> str:
        found = self.data[self.starts[first]:self.ends[first + length - 1]]
        if b"  " in found or b"\t" in found:
            found = b" ".join(found.split())
        return found.decode()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Text]]:
    """The texts of each language, some hundred thousand characters at a time."""
    texts: dict[str, list[str]] = {}
    chars: Counter[str] = Counter()
    for batch in small_batches(batches):
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(language, []).append(text)
            chars[language] += len(text)
            if chars[language] >= TEXT_CHARS:
                del chars[language]
                yield language, _Text(texts.pop(language))
        if chars.total() >= HELD_CHARS:
            yield from ((language, _Text(own)) for language, own in texts.items())
            texts, chars = {}, Counter()
    yield from ((language, _Text(own)) for language, own in texts.items())


def _as_planes(keys: np.ndarray) -> bytes:
    """Sorted keys with all first bytes together, then all second ones: they compress well so."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    keys = np.zeros((len(planes) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(planes, np.uint8).reshape(KEY_BYTES, -1).T
    return keys.view("<u8").ravel()


def _candidates(texts: DataFrame, size: int, least: int) -> DataFrame:
    """Places in the bit table of all phrases that are frequent in one of the shards.

    A shard is mined by many tasks.  Each counts the phrases of its own texts, cuts their keys
    into slices, and a shard's counts meet slice by slice.  Keys that two phrases share
    only add candidates.
    """
    support = -(-least // SHARDS)
    slices = 1 << (size // (SHARDS * SLICE_PHRASES)).bit_length()
    width = (1 << 8 * KEY_BYTES) // slices
    # No count has to be told from the support once it gets there, so most fit in a byte.
    count_type = np.min_scalar_type(support).newbyteorder("<")

    def sliced(shard: int, held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.minimum(np.diff(firsts, append=len(keys)), support).astype(count_type)
        keys = keys[firsts]
        cuts = np.searchsorted(keys, np.arange(slices + 1, dtype=np.uint64) * np.uint64(width))
        full = np.flatnonzero(np.diff(cuts))
        bounds = [(cuts[i], cuts[i + 1]) for i in full]
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * len(full), pa.int32()), pa.array(full),
             pa.array([_as_planes(keys[a:b]) for a, b in bounds], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary())],
            ["shard", "slice", "keys", "counts"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() % SHARDS, []
        for language, text in _by_language(batches):
            for length in range(1, LONGEST + 1):
                hashes = _phrase_hashes(text.hashes, length, language)
                held.append(hashes[text.reach[:len(hashes)] >= length] >> np.uint64(64 - 8 * KEY_BYTES))
            if sum(map(len, held)) >= TASK_PHRASES:
                yield sliced(shard, held)
        if any(map(len, held)):
            yield sliced(shard, held)

    def frequent(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_from_planes(k) for k in table.column("keys").to_pylist()])
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), count_type)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        chosen = keys[firsts][np.add.reduceat(counts, firsts, dtype=np.int64) >= support]
        return pa.table({"place": np.unique(chosen % np.uint64(TABLE_BITS)).astype(np.int64)})

    return (texts.mapInArrow(mine, "shard int, slice long, keys binary, counts binary")
            .groupBy("shard", "slice").applyInArrow(frequent, "place long"))


def _bit_table(places: DataFrame) -> np.ndarray:
    """The table as bytes, with the bit of each place set."""
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    # Spark's bitmaps number their bits from 1.
    place = F.col("place") + 1
    rows = places.distinct().groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * BUCKET_BITS // 8
        table[start:start + BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


class _Counts:
    """How often each phrase was met, by its hash; its text is cut out once, when it is new.

    With the phrases that a task holds, two share a hash with a probability of one in ten million.
    """

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.counts, self.places = np.zeros((2, 0), np.int64)
        # Languages and phrases in the order in which they were met; ``places`` points to them.
        self.met: list[pa.RecordBatch] = []
        self.words: dict[str, int] = {}

    def add(self, language: str, text: _Text, length: int, firsts: np.ndarray, hashes: np.ndarray) -> None:
        """Count the phrases of ``length`` words that start at the words ``firsts``."""
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        at = np.searchsorted(self.hashes, found)
        known = np.zeros(len(found), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == found[inside]
        self.counts[at[known]] += counts[known]
        new = np.flatnonzero(~known)
        if len(new):
            phrases = [text.phrase(i, length) for i in firsts[first[new]].tolist()]
            places = len(self.hashes) + np.arange(len(new))
            self.hashes = np.insert(self.hashes, at[new], found[new])
            self.counts = np.insert(self.counts, at[new], counts[new])
            self.places = np.insert(self.places, at[new], places)
            self.met.append(pa.RecordBatch.from_arrays(
                [pa.array([language] * len(new)), pa.array(phrases)], ["lang", "phrase"]))

    def rows(self) -> Iterator[pa.RecordBatch]:
        """lang, phrase and n of all phrases, and of the empty one, which stands for all words."""
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(self.words), pa.string()), pa.array([""] * len(self.words), pa.string()),
             pa.array(list(self.words.values()), pa.int64())], ["lang", "phrase", "n"])
        if self.met:
            in_order = np.empty_like(self.counts)
            in_order[self.places] = self.counts
            yield from pa.Table.from_batches(self.met).append_column("n", pa.array(in_order)).combine_chunks(
            ).to_batches(SENT_COUNTS)


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """lang, phrase and n of every phrase of one to five words that occurs ``least`` times.

    A-Z are lower-cased.  Punctuation and line ends part the pieces in which phrases lie,
    blanks and tabs the words; a phrase's words are joined by one blank.  Occurrences may
    overlap.  Each language counts alone; ``und`` stands for null.  The row with the empty
    phrase has the number of all words of its language, however few.  Null and empty texts
    have no words, and repeated rows count each time.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Tasks get their rows by number, so short ones keep what is on its way to them small.
    texts = texts.coalesce(max(LEAST_TASKS, size // TASK_BYTES)).select(
        "lang", F.explode(F.split("text", f"[{BREAKS}]")).alias("text"))
    table = spark.sparkContext.broadcast(_bit_table(_candidates(texts, size, least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = table.value, _Counts()
        for language, text in _by_language(batches):
            held.words[language] = held.words.get(language, 0) + len(text.hashes)
            for length in range(1, LONGEST + 1):
                hashes = _phrase_hashes(text.hashes, length, language)
                place = (hashes >> np.uint64(64 - 8 * KEY_BYTES)) % np.uint64(TABLE_BITS)
                is_set = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                at = np.flatnonzero(is_set.astype(bool) & (text.reach[:len(hashes)] >= length))
                held.add(language, text, length, at, hashes[at])
            if len(held.hashes) >= HELD_COUNTS:
                yield from held.rows()
                held = _Counts()
        yield from held.rows()

    return (texts.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def _joined(words, first, length):
    return F.concat_ws(" ", F.slice(words, first, length))


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of two to five words of each language, by how firmly they hold together.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times, where
    that gives the least score: a thousand times ``a * n / (l * r)``, whole, for ``n`` words in
    all (first such cut).  A phrase is left out if a longer one around it occurs
    ``absorbed_percent`` as often.  Returns lang, rank, phrase, a, l, r, n and score; equal
    scores go by count, then by the bytes of the phrase.  See :func:`phrase_counts` for odd input.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    # A longer phrase occurs no more often than those between, so one word more is enough to ask for.
    size = F.size("words")
    around = phrases.where(size > 2).select("lang", "a", F.explode(F.array(
        _joined("words", F.lit(1), size - 1), _joined("words", F.lit(2), size - 1))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _joined("words", F.lit(1), F.col("cut")).alias("first"),
        _joined("words", F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    of_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    of_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    totals = counts.where("phrase = ''").select("lang", "n")
    score = F.expr("1000 * cast(a as decimal(15, 0)) * cast(n as decimal(17, 0))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(of_first, ["lang", "first"]).join(of_rest, ["lang", "rest"]).join(F.broadcast(totals), "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
