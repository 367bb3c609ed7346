"""Phrases, fill-in-middle texts and personal data against plain versions on small rows."""

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import infill, personal_data, phrases, rank_index

WHITE = "\x20\x09-\x0D"


@pytest.mark.parametrize("error", [0, 3, 120])
def test_rank_index_gives_every_offset(error):
    random = np.random.default_rng(4)
    for steps in (random.integers(1, 12, 5000), np.ones(3000, int), random.choice([1, 100_000], 400), [0, 0, 7], []):
        offsets = np.concatenate(([0], np.cumsum(steps))).astype(np.int64)
        index = rank_index.RankIndex.fit(offsets, error)
        assert (index.offsets_of(np.arange(len(offsets))) == offsets).all()
        assert len(index.firsts) <= len(offsets)


# Made-up texts: markers, white space at either end, letters beyond ASCII, a very long one.
INFILL_TEXTS = ["", None, " ", "one", " one  two\n", "a <P> b", "café \U0001f600 noir\t", "x y " * 300_000,
                "<", "<S", "P> <P", "same", "same", *(f"w{i} " * (i % 7) for i in range(120))]


def test_infill_cuts_at_tokens_and_restores_texts(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(INFILL_TEXTS)] + [(None, "no id", "x", 2)],
                                 "doc_id long, text string, form string, n int")
    made = infill.fill_in_middle(docs)
    rows = {r["doc_id"]: r for r in made.withColumn(
        "restored", infill.restored_text(F.col("output"), F.col("form"))).collect()}
    assert len(rows) == len(INFILL_TEXTS) + 1 and rows[None]["restored"] == "no id"
    forms = Counter()
    for i, text in enumerate(INFILL_TEXTS):
        row, text = rows[i], text or ""
        tokens = re.findall(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+", text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        one, two = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:one]), "".join(tokens[one:two]), "".join(tokens[two:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["restored"]) == (len(tokens), text)
        assert tuple(row[c] for c in ("form", "prefix_chars", "middle_chars", "output")) == want
        forms[want[0]] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 3


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain_spans(text):
    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit() and c.isascii()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: s[0])


def test_base_spans_match_plain_patterns():
    random = np.random.default_rng(6)
    # Made-up texts of the signs that the patterns are about.
    texts = ["".join(random.choice(list("ab@@..12345+-() _%"), 60)) for _ in range(5000)]
    texts += ["".join(random.choice(list("0123456789 -"), 40)) for _ in range(2000)]
    for text in texts:
        got = [s[:3] for s in personal_data.personal_spans(text) if s[2] in BASE_PATTERNS]
        assert got == _plain_spans(text), text


# Made-up data: invented numbers with valid check digits, and ones that only look like it.
@pytest.mark.parametrize("text, kinds", [
    ("pay DE89 3704 0044 0532 0130 00 now", ["iban"]), ("pay DE88370400440532013000 now", []),
    ('token = "40de95a46bc1f0aa77d3e8b2"', ["secret"]), ("commit 40de95a46bc1f0aa77d3e8b2 is older", []),
    ("SSN: 123-45-6789", ["social_number"]), ("part 123-45-6789", []), ("ssn 000-45-6789", []),
    ("call (202) 555-0143 today", ["local_phone"]), ("lot 202-555-0143", []),
    ("born on 1980-02-03", ["birth_date"]), ("since 1980-02-03", []),
    ("Call +1 (202) 555-0143", ["phone"]), ("card 4111 1111 1111 1111", ["card"])])
def test_further_kinds_need_checks_or_context(text, kinds):
    assert [s[2] for s in personal_data.personal_spans(text)] == kinds


def test_personal_data_of_odd_rows(spark):
    # Made-up rows; the long ones hold runs that a careless pattern would read again and again.
    texts = ["", None, "\U0001f600 me@a.example", "1" * 300_000, "a" * 300_000 + "@", "1.999." * 50_000, "+1" + " " * 200_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "again")],
                                 "doc_id long, text string, spans string")
    rows = sorted(personal_data.find_personal_data(docs, with_text=True).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], [(s["start"], s["end"]) for s in r["spans"]]) for r in rows if r["spans"]] == [(2, [(2, 14)])] * 2
    assert rows[1]["masked"] is None and rows[2]["masked"] == "\U0001f600 [email]"


def test_personal_data_digests(spark, tmp_path):
    # Made-up rows: one kind twice, a further kind, and none.
    texts = ["a@b.example c@d.example 10.0.0.1", "token 40de95a46bc1f0aa77d3e8b2 +1 202 555 0143", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = sorted(tuple(r) for r in personal_data.personal_data_digests(spark, str(tmp_path)).collect())
    spans = ["email:0:11,email:12:23,ip:24:32", "secret:6:30,phone:31:46", ""]
    base = [spans[0], "phone:31:46", ""]
    counts = [(2, 1, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert rows == [(i, *counts[i], hashlib.sha256(base[i].encode()).hexdigest(), spans[i]) for i in range(3)]


def _plain_collocations(rows, least, best):
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    result = []
    for lang, own in counts.items():
        chosen = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in chosen.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in chosen.items()):
                continue
            score, cut = min((1000 * a * words[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        result += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result)


def test_collocations_match_plain_counts(spark, monkeypatch):
    random = np.random.default_rng(8)
    # Made-up texts over few words, so that many phrases repeat, tie and contain each other.
    signs = np.array(["New", "york", "city", "a", "été", "a,", "b.", "c\n", "\t d", "", "e"])
    rows = [(" ".join(random.choice(signs, random.integers(0, 60))), random.choice(["en", "fr"])) for _ in range(300)]
    rows += [("in spite of it " * 40, None), (None, "en"), ("", "de"), ("x y " * 9, "und")] + rows[:20]
    docs = spark.createDataFrame([(t, None if l is None else str(l), 1) for t, l in rows], "text string, lang string, n int")
    for size in (phrases.TASK_PHRASES, 500):
        monkeypatch.setattr(phrases, "TASK_PHRASES", size)
        monkeypatch.setattr(phrases, "SLICE_PHRASES", size)
        got = sorted(tuple(r) for r in phrases.collocations(docs, least=12, best=30).collect())
        assert got == _plain_collocations(rows, 12, 30)


def test_a_large_batch_of_texts_is_read_in_small_parts():
    # Made-up texts, 60 MB in one batch.
    rows = 10_000
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr"] * (rows // 2)), pa.array(["word " * 1200] * rows)], ["lang", "text"])
    words = Counter()
    tracemalloc.start()
    try:
        for language, text in phrases._by_language(iter([batch])):
            words[language] += len(text.hashes)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == {"en": 600 * rows, "fr": 600 * rows}
    assert most < batch.nbytes


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert infill.fill_in_middle(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
