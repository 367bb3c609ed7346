"""Quality rules: readable threshold rules, learned from labelled documents.

Measures of a text are plain column expressions.  A decision list is learned by
sequential covering: a rule grows by the threshold that best separates low-quality
documents, is pruned on documents it has not seen, and what it covers is set aside
before the next one.  The list becomes one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import held_out, stored
from roadwatch.sources.tables import read_table

BLANKS = " \\t-\\r"  # ASCII white space, in a pattern's brackets
WINDOW_WORDS = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

#: Labelled documents that the rules are learned from, at most.
TRAINING_DOCUMENTS = 20_000
CUTS = 24
MOST_RULES, MOST_CONDITIONS = 12, 4
#: A rule must be right this often on documents kept for pruning, and cover this many.
LEAST_PRECISION, LEAST_COVER = 0.95, 4


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more in the text."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n"),
            (i + WINDOW_WORDS).alias("end")), lambda a: a["n"])

    def places(ordered: Column) -> Column:
        following = F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0)))
        pairs = F.zip_with(ordered, following, lambda a, b: F.when(
            a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def count(windows: Column) -> Column:
        numbered = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
            .otherwise(covered(bound(F.sort_array(numbered), places)))

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW_WORDS + 1
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)))

    hashed = bound(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) < WINDOW_WORDS, F.lit(0).cast("long")).otherwise(bound(hashed, count))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))

    def signs(kind: str) -> Column:
        return F.char_length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")

    return F.struct(
        bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"))).alias("words"),
        F.char_length(F.regexp_replace(text, f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
        signs("#*$%&|<>").alias("n_symbols"), signs("\\p{Lu}").alias("n_capitals"),
        signs("!?").alias("n_marks"),
        bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .alias("n_dup_lines"), F.size(lines).cast("long").alias("n_lines"))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    words = m["words"]
    return (words["n_words"] < LEAST_WORDS) | (
        100 * words["n_repeat_words"] > MOST_REPEATED_PERCENT * words["n_words"])


def features(m: Column) -> dict[str, Column]:
    """What rules may test: sizes and shares, 0 where a text has no words."""
    words, chars = F.greatest(m["words"]["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    return {
        "words": m["words"]["n_words"].cast("double"), "chars_per_word": m["word_chars"] / words,
        "symbols_per_char": m["n_symbols"] / chars, "capitals_per_char": m["n_capitals"] / chars,
        "marks_per_word": m["n_marks"] / words, "symbols_per_word": m["n_symbols"] / words,
        "repeated_share": m["words"]["n_repeat_words"] / words,
        "distinct_share": m["words"]["n_distinct_words"] / words,
        "duplicate_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def kept_by(rules: list[Rule], m: Column) -> Column:
    """False for the first rule that holds, true if none does."""
    values, verdict = features(m), None
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.holds(values)
        verdict = (F if verdict is None else verdict).when(holds, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


@dataclass(frozen=True)
class Cell:
    """Labelled documents that lie between the same cuts in every feature."""

    bins: tuple[int, ...]
    pruning: bool
    bad: int
    good: int


def _covers(cell: Cell, rule: list[tuple[int, bool, int]]) -> bool:
    return all((cell.bins[f] > b) == above for f, above, b in rule)


def _totals(cells: list[Cell], rule: list) -> tuple[int, int]:
    inside = [c for c in cells if _covers(c, rule)]
    return sum(c.bad for c in inside), sum(c.good for c in inside)


def _grow(cells: list[Cell], sizes: list[int]) -> list[tuple[int, bool, int]]:
    """Add the threshold of highest information gain until no good document is covered."""
    rule: list[tuple[int, bool, int]] = []
    while len(rule) < MOST_CONDITIONS:
        inside = [c for c in cells if _covers(c, rule)]
        bad, good = sum(c.bad for c in inside), sum(c.good for c in inside)
        if not bad or not good:
            break
        best, step = 0.0, None
        for f, size in enumerate(sizes):
            tally = [[0, 0] for _ in range(size + 1)]
            for c in inside:
                tally[c.bins[f]][0] += c.bad
                tally[c.bins[f]][1] += c.good
            low_bad = low_good = 0
            for b in range(size):
                low_bad, low_good = low_bad + tally[b][0], low_good + tally[b][1]
                for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    gain = p * (math.log2((p + 1e-9) / (p + n + 1e-9)) - math.log2(bad / (bad + good)))
                    if p and gain > best + 1e-9:
                        best, step = gain, (f, above, b)
        if step is None:
            break
        rule.append(step)
    return rule


def _prune(cells: list[Cell], rule: list) -> list:
    """Drop last conditions while documents not used for growing speak for it."""
    def worth(part: list) -> float:
        bad, good = _totals(cells, part)
        return (bad - good) / (bad + good) if bad + good else -1.0
    best = rule
    for size in range(len(rule) - 1, 0, -1):
        if worth(rule[:size]) >= worth(best):
            best = rule[:size]
    return best


def cover(cells: list[Cell], names: list[str], cuts: dict[str, list[float]]) -> list[Rule]:
    """Learn rules one after the other, each on what the ones before leave."""
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        grown = _grow([c for c in cells if not c.pruning], [len(cuts[n]) for n in names])
        if not grown:
            break
        rule = _prune([c for c in cells if c.pruning], grown)
        bad, good = _totals(cells, rule)
        if bad < LEAST_COVER or bad < LEAST_PRECISION * (bad + good):
            break
        # A value lies above bin b if it exceeds cut b.
        rules.append(tuple(Condition(names[f], above, cuts[names[f]][b]) for f, above, b in rule))
        cells = [c for c in cells if not _covers(c, rule)]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[Rule]:
    """Rules that tell documents labelled 0 in ``quality``, outside the held-out third.

    Spark measures the chosen documents and counts them by cell; the driver sees
    those counts only.  Without both labels there are no rules.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # The chosen ids are bounded by ``most``, so they can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = texts.select("doc_id", "bad", F.inline(F.array(F.struct(measures(F.col("text")).alias("m")))))
    values = features(F.col("m"))
    names = list(values)
    table = stored(measured.where(~base_failed(F.col("m"))).select(
        "bad", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("pruning"),
        *(v.alias(n) for n, v in values.items())), "quality-sample")
    shares = [(i + 0.5) / CUTS for i in range(CUTS)]
    found = table.groupBy("bad").agg(*(F.percentile_approx(n, shares).alias(n) for n in names)).collect()
    if len(found) < 2:
        return []
    seen = {n: sorted({x for row in found for x in row[n]}) for n in names}
    cuts = {n: [(a + b) / 2 for a, b in zip(x, x[1:])] for n, x in seen.items()}

    def bin_of(name: str) -> Column:
        limits = F.array(*map(F.lit, cuts[name])).cast("array<double>")
        return F.size(F.filter(limits, lambda c: c < F.col(name))).alias(name)

    counted = table.select("bad", "pruning", *map(bin_of, names)).groupBy("pruning", *names).agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    return cover([Cell(tuple(r[n] for n in names), r["pruning"], r["bad"], r["good"])
                  for r in counted], names, cuts)


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base limits and the rules, with all their columns."""
    return docs.where(bound(measures(F.col("text")), lambda m: ~base_failed(m) & kept_by(rules, m)))


def quality_verdicts(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The counts of every document, whether it fails the base limits, and the verdict.

    Reads doc_id and text alone.  Null and empty texts have no words and fail.
    """
    measured = docs.select("doc_id", F.inline(F.array(F.struct(measures(F.col("text")).alias("m")))))
    m = F.col("m")
    failed = base_failed(m)
    return measured.select(
        "doc_id", m["words"]["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & kept_by(rules, m)).alias("kept"))


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and quality verdict, by rules learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return quality_verdicts(docs, learn_rules(docs, read_table(spark, folder, "labels")))
