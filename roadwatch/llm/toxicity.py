"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

A text is folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain Latin letters, and punctuation becomes
a single kind of word break.  Lexicon entries are word beginnings (a whole word
is one that ends in a break), so inflected forms match too.  The automaton
reports the longest entry at each place; an exception phrase is a longer entry
without weight, which therefore silences the words inside it.

The lexicon and its weights are learned from labelled documents.  A document's
raw score is the weight of its matches, less what a text of its length collects
by chance, and then normalised by length; a logistic curve turns it into 0 to 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import held_out, kept_in_worker, small_batches, stored
from roadwatch.sources.tables import read_table

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "ı": "i", "ⅼ": "l", "ѵ": "v", "ԛ": "q", "ԝ": "w", "һ": "h",
}
# Digits and signs written in place of letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
                 "@": "a", "$": "s"}
# Characters that end a word, and ones that vanish.
BREAKS = "\t\n\v\f\r.,;:!?\"#%&()*+/<=>[\\]^_`{|}~-–—…«»“”„¿¡ "
INVISIBLE = "­​‌‍⁠﻿'’"
FULL_WIDTH_A = 0xFF41
FOLDING = str.maketrans(
    HOMOGLYPHS | SUBSTITUTIONS | {c: " " for c in BREAKS} | {c: "" for c in INVISIBLE}
    | {chr(FULL_WIDTH_A + i): chr(ord("a") + i) for i in range(26)})

# Everyday phrases that hold an insult without being one.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish",
              "idiot proof", "sore loser")

THRESHOLD = 0.7
#: Labelled documents that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 20_000
STEM_LENGTHS = (4, 5, 6, 7, 8, 10)
#: An entry needs this many toxic documents, and must be this much likelier in them.
LEAST_DOCUMENTS, LEAST_LIFT = 5, 10.0
#: A longer entry is kept beside its own beginning only if it is this much likelier.
LONGER_GAIN = 1.5
MOST_ENTRIES, TOP_WEIGHT = 3_000, 6.0


def fold(text: str | None) -> str:
    """Folded text with a break at both ends; a missing text is empty."""
    return f" {(text or '').lower().translate(FOLDING)} "


def stems(folded: str) -> set[str]:
    """Every entry that the text could support: word beginnings and whole words."""
    found = set()
    for word in set(folded.split()):
        found.update(f" {word[:k]}" for k in STEM_LENGTHS if k < len(word))
        if 2 < len(word) <= 24:
            found.add(f" {word} ")
    return found


def _matcher(entries: tuple[str, ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for entry in entries:
        machine.add_word(entry, entry)
    for phrase in exceptions:
        machine.add_word(" " + phrase.replace(" ", "  "), "")
    machine.make_automaton()
    return machine


@dataclass(frozen=True)
class Lexicon:
    """Entry weights, the chance weight of one word, and the logistic curve."""

    weights: dict[str, float] = field(default_factory=dict)
    chance: float = 0.0
    slope: float = 1.0
    offset: float = -4.0

    def automaton(self, exceptions: Iterable[str] = EXCEPTIONS) -> ahocorasick.Automaton:
        """The matcher; breaks are doubled in texts, so inner ones are here too."""
        return kept_in_worker(_matcher, tuple(self.weights), tuple(exceptions))

    def raw(self, total: float, words: int) -> float:
        return (total - self.chance * words) / math.sqrt(1 + words / 100)

    def probability(self, total: float, words: int) -> float:
        x = self.slope * self.raw(total, words) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))

    def score(self, machine: ahocorasick.Automaton, text: str | None) -> float:
        folded = fold(text)
        total = sum(self.weights[entry] for entry in matches(machine, folded))
        return self.probability(total, len(folded.split()))


def matches(machine: ahocorasick.Automaton, folded: str) -> list[str]:
    """Entries found, the longest at each place, without what exceptions cover."""
    doubled = folded.replace(" ", "  ")  # an entry may end in the break before the next one
    return [entry for _, entry in machine.iter_long(doubled) if entry]


def training_sample(docs: DataFrame, labels: DataFrame,
                    most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out third: text, toxic."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # The chosen ids are bounded by ``most``, so they can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _tally(sample: DataFrame, entries_of, schema: str) -> DataFrame:
    """Sum what ``entries_of`` counts in each batch of (texts, labels)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = entries_of(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
            yield pa.RecordBatch.from_pylist(
                [{"entry": e, "toxic": p, "clean": q} for e, (p, q) in rows.items()],
                pa.schema([("entry", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))
    counted = sample.mapInArrow(count, schema)
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _select_entries(counts: list, toxic: int, clean: int) -> list[str]:
    """Entries much likelier in toxic documents, without longer ones that add nothing."""
    lift = {r["entry"]: (r["toxic"] + 0.05) / (toxic + 1) * (clean + 1) / (r["clean"] + 0.5)
            for r in counts}
    seen = {r["entry"]: r["toxic"] for r in counts}
    kept: dict[str, float] = {}
    for entry in sorted((e for e in lift if lift[e] >= LEAST_LIFT), key=lambda e: (len(e), e)):
        shorter = [entry[:k + 1] for k in STEM_LENGTHS if k + 1 < len(entry.rstrip())]
        if all(lift[entry] >= LONGER_GAIN * kept[s] for s in shorter if s in kept):
            kept[entry] = lift[entry]
    best = sorted(kept, key=lambda e: (-kept[e] * math.log1p(seen[e]), e))
    return best[:MOST_ENTRIES]


def _fit_curve(points: list[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by damped Newton steps."""
    slope, offset = 0.5, -2.0
    for _ in range(60):
        gs, go, ss, so, oo = 0.1 * slope, 0.0, 0.1, 0.0, 0.01
        for x, label in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            w = p * (1 - p)
            gs, go = gs + (p - label) * x, go + p - label
            ss, so, oo = ss + w * x * x, so + w * x, oo + w
        det = ss * oo - so * so
        if det <= 0:
            break
        slope -= max(-1.0, min(1.0, (oo * gs - so * go) / det))
        offset -= max(-2.0, min(2.0, (ss * go - so * gs) / det))
    return max(slope, 0.01), offset


def learn_lexicon(docs: DataFrame, labels: DataFrame,
                  most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn entries, weights and the curve from labelled documents.

    Counting runs on the executors; the driver only sees entries, whose number the
    sample's size bounds.  Without toxic or without clean labels the lexicon is
    empty and every text gets the same low score.
    """
    sample = stored(training_sample(docs, labels, most).repartition(24), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    schema = "entry string, toxic long, clean long"

    def toxic_stems(texts, labels_):
        found = Counter()
        for text in texts:
            found.update(stems(fold(text)))
        return {e: (n, 0) for e, n in found.items()}

    candidates = {r["entry"]: r["toxic"] for r in _tally(
        sample.where("toxic = 1"), toxic_stems, schema)
        .where(F.col("toxic") >= LEAST_DOCUMENTS).collect()}

    def clean_stems(texts, labels_):
        found = Counter()
        for text in texts:
            found.update(stems(fold(text)) & candidates.keys())
        return {e: (0, n) for e, n in found.items()}

    in_clean = {r["entry"]: r["clean"] for r in _tally(
        sample.where("toxic = 0"), clean_stems, schema).collect()}
    entries = _select_entries(
        [{"entry": e, "toxic": n, "clean": in_clean.get(e, 0)} for e, n in candidates.items()],
        toxic, clean)
    plain = Lexicon(dict.fromkeys(entries, 1.0))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = plain.automaton()
        for batch in batches:
            rows = []
            for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                folded = fold(text)
                rows.append({"toxic": label, "words": len(folded.split()),
                             "found": matches(machine, folded)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("toxic", pa.int32()), ("words", pa.int64()), ("found", pa.list_(pa.string()))]))

    seen = sample.mapInArrow(occurrences, "toxic int, words long, found array<string>").collect()
    count = {0: Counter(), 1: Counter()}
    words = {0: 0, 1: 0}
    for row in seen:
        count[row["toxic"]].update(row["found"])
        words[row["toxic"]] += row["words"]
    weights, chance = {}, 0.0
    for entry in entries:
        p = (count[1][entry] + 0.1) / (words[1] + 100)
        q = (count[0][entry] + 0.5) / (words[0] + 500)
        if p > LONGER_GAIN * q:
            weights[entry] = min(TOP_WEIGHT, math.log(p / q))
            chance += (p - q) if count[0][entry] else 0.0
    scale = Lexicon(weights, chance)
    slope, offset = _fit_curve([
        (scale.raw(sum(weights.get(e, 0.0) for e in row["found"]), row["words"]), row["toxic"])
        for row in seen])
    return Lexicon(weights, chance, slope, offset)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score of every document; only those two columns are read and returned.

    A null or empty text has no match and so a low score; repeated rows each get theirs.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            values = [lexicon.score(machine, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array(
                [lexicon.score(machine, t) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, learned from the ``labels`` table."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
