"""Token ids, token files, packing and the merge automaton against the tokenizer library."""

import os
import random
import weakref
import zlib

import numpy as np
import pytest
import tokenizers

from roadwatch.llm import bpe, huffman, packing, token_files
from roadwatch.llm.shingles import MinHasher
from roadwatch.llm.tables import kept_in_worker
from roadwatch.llm.tokens import text_encoder
from roadwatch.session import workspace

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts with odd white space, special tokens and mixed scripts.
ODD = ["", None, "  a  b\n\n c\t\td \n", "x" * 300, "a\u3000b\x1cc", "<|endoftext|> hi  <|endoftext|>x",
       "it's 'sfoo ''s 12345 'll", "ab\u0301 \u0130 \u03a3\u03c2 \u6f22\u5b57", "a" + " b" * 3000]


def _library(path, texts):
    return tokenizers.Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)


def _random_texts():
    random.seed(3)
    signs = " \n\t'sdtabA1.,!\u00e9\u0301\xa0eeaoin"
    return ["".join(random.choices(signs, k=random.randint(1, 40))) for _ in range(3000)]


def test_encoder_gives_the_library_s_ids():
    texts = ODD + _random_texts()
    want = [np.array(e.ids, "<u4").tobytes() for e in _library(BYTES, texts)]
    assert list(text_encoder(BYTES).encode(texts)) == want


def test_a_worker_keeps_only_the_last_job_s_tools():
    encoder = weakref.ref(text_encoder(BYTES))
    assert encoder() is text_encoder(BYTES)
    hasher = kept_in_worker(MinHasher, 2, 3)
    assert kept_in_worker(MinHasher, 2, 3) is hasher
    assert encoder() is None


def test_automaton_encodes_and_decodes_as_the_library():
    texts = ODD + _random_texts()
    library = tokenizers.Tokenizer.from_file(WORDS)
    encoder = bpe.word_encoder(WORDS)
    for text, ids, want in zip(texts, encoder.encode(texts), _library(WORDS, texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text
        assert encoder.decode([ids]).to_pylist() == [library.decode(want.ids, skip_special_tokens=False)]


def test_stored_ids_are_decoded(spark):
    rows = [*enumerate(ODD), (None, "no id"), (3, ODD[3])]
    folder = workspace(spark, "test-ids")
    bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), WORDS).write.parquet(folder)
    # A row without ids, as a join could leave it.
    encoded = spark.read.parquet(folder).unionByName(spark.createDataFrame([(99, None)], "doc_id long, ids binary"))
    library = tokenizers.Tokenizer.from_file(WORDS)
    want = [(i, library.decode(e.ids, skip_special_tokens=False))
            for (i, _), e in zip(rows, _library(WORDS, [t for _, t in rows]))]
    got = [(r["doc_id"], r["text"]) for r in bpe.decode_ids(encoded, WORDS).collect()]
    assert sorted(got, key=str) == sorted([*want, (99, "")], key=str)


@pytest.mark.parametrize("vocabulary", [1, 2, 3000])
def test_huffman_round_trip(vocabulary):
    random_ids = np.random.default_rng(1).integers(0, vocabulary, 5000)
    book = huffman.Codebook.of_counts(*np.unique(random_ids, return_counts=True))
    payload, sizes, _ = huffman.Packer(book).pack(random_ids, np.array([len(random_ids)]))
    assert len(payload) == sizes[0]
    out = huffman.Unpacker(book).unpack(payload, np.array([0]), np.array([len(random_ids)]))
    assert (out == random_ids).all()


def test_token_files_keep_order_and_ids(spark):
    rows = [(i * 7 % 11, t, "clash") for i, t in enumerate(ODD)] + [(None, "no id", "clash"), (3, "twice", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    folder = workspace(spark, "test-tokens")
    token_files.write_token_files(docs, folder, BYTES)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x or 0))
    want = sorted(np.array([*e.ids, 2], "<u4").tobytes() for e in _library(BYTES, [r[1] for r in rows]))
    assert sorted(bytes(r["ids"]) for r in got) == want
    starts = np.cumsum([0] + [len(r["ids"]) // 4 for r in got])[:-1]
    assert [r["start"] for r in got] == starts.tolist()


def test_packing_fills_sequences_without_gaps(spark):
    docs = spark.createDataFrame(list(enumerate(ODD * 4)), "doc_id long, text string")
    rows = packing.pack_documents(docs, BYTES, capacity=64).collect()
    ids = {i: np.array([*e.ids, 0], "<u4") for i, e in enumerate(_library(BYTES, ODD * 4))}
    filled = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
    assert max(filled.values()) <= 64
    assert sum(filled.values()) == sum(map(len, ids.values()))
    assert len(filled) <= -(-sum(filled.values()) // 64) + 1


def test_sequences_join_the_ids_of_their_pieces(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    packed = workspace(spark, "test-packed")
    packing.pack_documents(docs, BYTES, capacity=64, keep_ids=True).write.parquet(packed)
    pieces = spark.read.parquet(packed)
    got = {r["sequence_id"]: r for r in packing.sequences(pieces).collect()}
    whole = {i: np.array([*e.ids, 0], "<u4").tobytes() for i, e in enumerate(_library(BYTES, ODD))}
    for r in pieces.collect():
        piece = whole[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]
        sequence = got[r["sequence_id"]]
        assert r["ids"] == piece and r["doc_id"] in sequence["doc_ids"]
        assert sequence["ids"][4 * r["offset"]:4 * (r["offset"] + r["length"])] == piece
    assert sum(len(r["ids"]) for r in got.values()) == sum(map(len, whole.values()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = workspace(spark, "test-empty")
    token_files.write_token_files(docs, folder, BYTES)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack_documents(docs, BYTES).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(docs, WORDS), WORDS).count() == 0
