"""Filters, deduplication, shards and search against plain versions on small rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import (
    licences, near_duplicates, nearest, quality, sharding, toxicity, url_rules)

# Made-up texts: a long one, near and exact copies, short ones and odd ones.
LONG = " ".join(f"word{i % 97} and{i % 13}" for i in range(200))
TEXTS = [LONG, LONG.upper(), LONG + " tail", LONG.replace("word5 ", "other "), "a b c", "A b  c", "a b d",
         "", None, " \n\t", "x" * 5000, "one two three four five six", "same line\nsame line\nsame line"]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, band string, n int")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_brute_force(spark):
    sets = []
    for text in TEXTS:
        words = _words(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 75 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(_docs(spark)).collect()}
    assert [got[i]["component_id"] for i in group] == [group[i] for i in group]
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == group
    assert [got[i]["n_shingles"] for i in range(len(TEXTS))] == list(map(len, sets))


def test_near_duplicates_in_a_large_group_on_one_template(spark):
    # Made-up texts: 294 common words and 50 own ones, so any two have a similarity of
    # 290 / 390.  Ten pairs also share the first four own words: 294 / 386.
    common = " ".join(f"common{i}" for i in range(294))
    texts = [" ".join([common, *(f"own{i % 1990 if k < 4 else i}x{k}" for k in range(50))])
             for i in range(2000)]
    got = near_duplicates.near_duplicates(_docs(spark, texts)).where("not kept").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1990 + i: i for i in range(10)}


def test_spanning_links_join_what_the_matrix_joins():
    random = np.random.default_rng(5)
    for share in (0.02, 0.05, 0.3):
        linked = random.random((40, 30)) < share
        groups = []
        for entries in (np.argwhere(linked).tolist(), near_duplicates.spanning_links(linked)):
            group = list(range(70))
            for row, column in entries:
                assert linked[row, column]
                old, new = group[row], group[40 + column]
                group = [min(old, new) if g in (old, new) else g for g in group]
            groups.append(group)
        assert groups[0] == groups[1]


def test_quality_counts_match_plain_counts(spark):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(_docs(spark), []).collect()}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_rules_and_lexicon_hold_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right = Counter((r["toxic"], r["predicted"]) for r in scored.collect())
    assert right[1, 1] >= 0.85 * (right[1, 0] + right[1, 1])
    assert right[0, 1] <= 0.01 * (right[0, 0] + right[0, 1])
    judged = quality.quality_documents(spark, folder).where("not base_failed").join(labels, "doc_id")
    kept = Counter((r["quality"], r["kept"]) for r in judged.collect())
    assert kept[0, False] >= 0.9 * (kept[0, False] + kept[0, True])
    assert kept[1, False] <= 0.01 * (kept[1, False] + kept[1, True])


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({" trash": 6.0, " idiot ": 6.0})
    machine = lexicon.automaton()
    found = [toxicity.matches(machine, toxicity.fold(t)) for t in (
        "An 1d\u0456\u043et!", "the trash can", "trashy", "idiotic", "", None)]
    assert found == [[" idiot "], [], [" trash"], [], [], []]


def test_shards_keep_groups_and_number_slots(spark):
    rows = sharding.assign_shards(_docs(spark, [f"text {i % 40}" for i in range(400)] + [None, ""])).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == 402 and len({(r["text_crc32"], r["shard"]) for r in rows}) == 41
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) <= 1.3 * min(sizes)


def test_url_rules(spark):
    # Made-up addresses.
    urls = ["http://Sub.Example.org/es/x?q", "http://example.org/en/12", "http://notexample.org/en/1",
            "https://a.com/de/", "https://cheap-pills.example.com/en/1", "nothing", None, "x://com",
            "http://a.net/cart/checkouts/1", "http://a.net/basket/checkout"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(
        pages, url_rules.SITE_RULES + url_rules.PATTERN_RULES).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"),
                   3: ("com/de/", "block"), 4: ("cheap pills", "block"), 5: (None, "allow"),
                   6: (None, "allow"), 7: (None, "allow"), 8: ("shopping basket", "block"),
                   9: ("shopping basket", "block")}


def test_nearest_neighbours_of_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = [v.tolist() for v in random.normal(size=(60, 8))]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(60 + i, vectors[0]) for i in range(30)]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0, None] * 4), (104, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    equal = sorted(r["vec_id"] for r in got if r["query_id"] == 70)
    assert equal == [0, 60, 61, 62, 63, 64, 65, 66, 67, 68]
    assert {r["query_id"] for r in got} == set(range(0, 90, 10))
    assert all(r["vec_id"] < 100 for r in got)


def _plain_neighbours(vectors, query):
    scores = sorted((float(np.sqrt(((np.array(v, np.float64) - np.array(vectors[query], np.float64)) ** 2).sum())), i)
                    for i, v in enumerate(vectors) if i != query)
    return [i for _, i in scores[:10]]


@pytest.mark.parametrize("count", [1, 2, 12, 30, 200])
def test_small_tables_have_all_neighbours(spark, count):
    # Multiples of a half are exact in single precision; the last vectors lie on one line.
    random = np.random.default_rng(count)
    vectors = [(random.integers(1, 200, 6) / 2).tolist() for _ in range(count * 2 // 3)]
    vectors += [[float(i + 1), 0.0, 0.0, 0.0, 0.0, 0.0] for i in range(count - len(vectors))]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {}
    for r in sorted(nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {q: _plain_neighbours(vectors, q) for q in range(0, count, 10) if count > 1}


def test_recall_of_nearest_neighbours(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").toArrow()
    ids, matrix = rows["vec_id"].to_numpy(), np.array(rows["embedding"].to_pylist(), np.float64)
    got = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_embeddings(spark, folder).collect()}
    hits = asked = 0
    for place in np.flatnonzero(ids % 100 == 0):
        score = np.sqrt(((matrix - matrix[place]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, score))] if i != ids[place]][:10]
        hits += sum((ids[place], i) in got for i in best)
        asked += len(best)
    assert hits >= 0.9 * asked


def test_licence_notices(spark):
    docs = _docs(spark, ["text\nReleased under the MIT License.", "All rights reserved.", "plain", None, "",
                         "You need a driving licence to rent a car."])
    found = licences.licence_notices(docs, licences.train_licence_model(docs)).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {
        0: "mit", 1: "all-rights-reserved", 2: "unknown", 3: "unknown", 4: "unknown", 5: "unknown"}


def test_licence_notices_without_the_word_licence(spark):
    # Made-up notices.
    docs = _docs(spark, ["Text is available under CC BY-SA 4.0.", "plain\nContent under CC BY 4.0.",
                         "Released under CC BY-NC 4.0.", "The work was done under the bridge.", "plain"])
    model = licences.train_licence_model(docs)
    found = licences.licence_notices(docs, model).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {
        0: "cc-by-sa", 1: "cc-by", 2: "cc-by-nc", 3: "unknown", 4: "unknown"}


def test_licences_of_sentences_kept_out_of_training(spark):
    # Made-up notices and sentences; none is among the examples that the model learns from.
    cases = {
        "This file is part of a library under the GNU Lesser General Public License, version 2.1.": "lgpl",
        "This software is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This software is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "The server is licensed under the GNU Affero General Public License.": "agpl",
        "SPDX-License-Identifier: MIT": "mit", "Photos are licensed under CC BY-ND 4.0.": "cc-by-nd",
        "Everything here is released under the Mozilla Public License 2.0.": "mpl-2.0",
        "The museum reserved all rights to the photograph.": "unknown",
        "He never read the MIT License.": "unknown", "Her licence was taken away by the police.": "unknown",
        "The general public was released from the terms.": "unknown", "long text " * 50_000: "unknown"}
    docs = _docs(spark, [*cases, *cases])
    found = licences.licence_notices(docs, licences.train_licence_model(docs)).collect()
    texts = [*cases, *cases]
    wrong = {texts[r["doc_id"]][:90]: (r["family"], r["probability"]) for r in found
             if r["family"] != cases[texts[r["doc_id"]]]}
    assert not wrong and len(found) == len(texts)
    assert all(r["confirmed"] for r in found if r["family"] in ("gpl-2.0", "gpl-3.0", "mpl-2.0"))


def test_the_licence_filter_drops_only_what_no_family_can_win():
    weights = {"cc": (0.0, 3.0), "by": (0.0, 0.5), "cc by": (0.0, 2.0), "under": (0.0, 1.0), "the": (1.0, 0.0)}
    assert licences.LicenceModel(("unknown", "cc-by"), (2.0, 0.0), weights).telling_words() == ["cc"]
    assert licences.LicenceModel(("unknown", "cc-by"), (1.0, 0.0), weights).telling_words() == ["cc", "under"]
    assert licences.LicenceModel(("unknown", "cc-by"), (0.0, 1.0), weights).telling_words() == []


def test_empty_tables(spark):
    docs = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels)).count() == 0
    assert quality.drop_low_quality(docs, quality.learn_rules(docs, labels)).count() == 0
    assert sharding.assign_shards(docs).count() == 0
