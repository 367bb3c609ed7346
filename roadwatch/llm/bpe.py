"""Byte-pair encoding by an automaton compiled from the merge list.

The automaton reads tokens: an arc leads from the state after one token to the state
after the next, and exists only where the two may stand side by side.  It starts
with one state that takes every symbol.  The merges are then built in, in order, each
by one gadget for ``left + right -> joined``:

* ``joined`` gets arcs wherever ``left`` has one, and leads where ``right`` leads then;
* the state after ``left`` loses its arc for ``right``.

So each word has exactly one path, and that path is its encoding.  The full table
would have a cell for every pair of tokens.  A state is therefore kept as its layers:
the tokens whose cuts it carries, each with the merge from which on later cuts no
longer reach it.  Cells of the table are filled from these when first used.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import small_batches
from roadwatch.llm.tokens import WHITE, WordTable, groups, pack_ids, slices
from roadwatch.sources.tables import read_table

WORDS = re.compile(f"[^{WHITE}]+")
# How the tokenizer splits lower-case words of printable ASCII signs.
PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
NEVER = 1 << 60
WORD_END = "\0"
MOST_ARCS, MOST_PIECES = 1_000_000, 200_000


class MergeAutomaton:
    """The token automaton of an ordered merge list over a vocabulary of ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        made = {left + right for left, right in merges}
        # After a token: whose cuts hold there.  Before it: whose cuts forbid its arc.
        self.after = {i: ((i, NEVER),) for token, i in vocabulary.items() if token not in made}
        self.before = dict(self.after)
        self.cuts: dict[tuple[int, int], int] = {}
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, *(vocabulary[t] for t in (left, right, left + right)))
        self.arcs: dict[tuple[int, int], bool] = {}
        # Beginnings of tokens, with the id where one is a token itself.
        self.spelling: dict[str, int] = {}
        for token, i in vocabulary.items():
            for end in range(1, len(token)):
                self.spelling.setdefault(token[:end], -1)
            self.spelling[token] = i
        self.length = {i: len(token) for token, i in vocabulary.items()}
        self.shorter = {i: next((self.spelling[token[:end]] for end in range(len(token) - 1, 0, -1)
                                 if self.spelling[token[:end]] >= 0), -1)
                        for token, i in vocabulary.items()}

    def _add_gadget(self, step: int, left: int, right: int, joined: int) -> None:
        if joined in self.after:
            raise ValueError(f"two merges make token {joined}")

        def until_now(layers):
            return tuple((token, min(end, step)) for token, end in layers)

        self.after[joined] = ((joined, NEVER), *until_now(self.after[right]))
        self.before[joined] = ((joined, NEVER), *until_now(self.before[left]))
        self.cuts[left, right] = step

    def has_arc(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last``: a cell of the table, filled when first used."""
        known = self.arcs.get((last, token))
        if known is None:
            known = not any(
                (cut := self.cuts.get((a, b), NEVER)) < end_a and cut <= end_b and cut < NEVER
                for a, end_a in self.after[last] for b, end_b in self.before[token])
            if len(self.arcs) >= MOST_ARCS:
                self.arcs.clear()
            self.arcs[last, token] = known
        return known

    def _longest(self, word: str, start: int) -> int:
        best = -1
        for stop in range(start + 1, len(word) + 1):
            found = self.spelling.get(word[start:stop])
            if found is None:
                break
            if found >= 0:
                best = found
        return best

    def path(self, word: str) -> list[int]:
        """The arcs that spell ``word``.

        Tries the longest token at each place first.  Each place is reached by one path
        at most, so stepping back from dead ends never repeats work.
        """
        arcs, place, size = [], 0, len(word)
        while place < size:
            token = self._longest(word, place)
            while token < 0 or (arcs and not self.has_arc(arcs[-1], token)):
                if token < 0:
                    if not arcs:
                        raise ValueError(f"no path spells {word!r}")
                    token = arcs.pop()
                    place -= self.length[token]
                token = self.shorter[token]
            arcs.append(token)
            place += self.length[token]
        return arcs


class WordEncoder:
    """Encodes and decodes by a word-end BPE tokenizer file without merges at run time.

    The file's own normaliser and splitter prepare the words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = tokenizers.Tokenizer.from_file(path)
        self.end = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(
            {self._closed(token): i for token, i in model["vocab"].items()},
            [(self._closed(left), self._closed(right)) for left, right in merges])
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        labels = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.labels = pa.array([labels.get(i, "") for i in range(max(labels) + 1)], pa.large_string())
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.table = WordTable(WORDS, lambda words: [self._translate(w) for w in words])
        self.pieces: dict[str, bytes] = {}
        # The short way for ASCII words holds for this splitting rule alone.
        self.plain = self._splits_plainly()

    def _splits_plainly(self) -> bool:
        self.plain = False
        sample = "It's 'LL we'Re A1b22, (x)--y's!? don't#a_b 'sd"
        return all(self._split(word) == PLAIN_PIECES.findall(word.lower())
                   for word in sample.split())

    def _closed(self, token: str) -> str:
        """The token with one sign for the end of a word."""
        ends = self.end and token.endswith(self.end) and token != self.end
        return token[:-len(self.end)] + WORD_END if ends else token

    def _spell(self, piece: str) -> bytes:
        """Ids of one split piece."""
        known = self.pieces.get(piece)
        if known is None:
            ids = self.automaton.path(piece + WORD_END if self.end else piece)
            known = pack_ids(ids)
            if len(self.pieces) >= MOST_PIECES:
                self.pieces.clear()
            self.pieces[piece] = known
        return known

    def _split(self, text: str) -> list[str]:
        """The pieces of a text without blanks, in the alphabet of the vocabulary."""
        if self.plain and text.isascii() and text.isprintable():
            return PLAIN_PIECES.findall(text.lower())
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _translate(self, word: str) -> bytes:
        """Ids of what stands between two blanks."""
        ids = []
        for part in self.cut.split(word) if self.cut and "<|" in word else [word]:
            if part in self.special:
                ids.append(pack_ids([self.special[part]]))
            else:
                ids.extend(map(self._spell, self._split(part)))
        return b"".join(ids)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids (little-endian, 32 bits) of each text; a null one has none."""
        for group in groups([text or "" for text in texts]):
            parts = group if len(group) > 1 else list(slices(group[0]))
            found = map(b"".join, self.table.look_up(parts))
            yield from found if len(group) > 1 else [b"".join(found)]

    def decode(self, encoded: list[bytes | None]) -> pa.Array:
        """For the ids of each text, the labels of their arcs, special tokens included."""
        encoded = [ids or b"" for ids in encoded]
        labels = self.labels.take(pa.array(np.frombuffer(b"".join(encoded), "<u4")))
        ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(ends, labels), pa.scalar(" ", pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, compiled once in each worker process."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (binary: little-endian, 32 bits) of every whole text of ``docs``.

    Null and empty texts have no ids.  Repeated rows and null doc_ids are kept, each with its
    own row; other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in small_batches(batches):
            ids = list(encoder.encode(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and the text that the ids stand for, of every row of ``encoded``.

    ``encoded`` is what :func:`encode_texts` returns, or a stored table of it.  The text is
    the tokens' labels with a blank between them.  Null ids stand for an empty text, and an id
    outside the vocabulary is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in small_batches(batches):
            texts = encoder.decode(part.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = decode_ids(encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
