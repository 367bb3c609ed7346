"""Token ids of whole texts, by a byte-level BPE tokenizer file.

White space always separates such a tokenizer's words, so a text's ids are those
of its words, one after the other.  Each task keeps the ids of the words that it
has met, and the library only encodes new ones.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import tokenizers

from roadwatch.llm.tables import kept_in_worker

# White space as the tokenizers' own patterns understand it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# ASCII signs that always begin a new piece after a letter or digit; an apostrophe may not.
SIGNS = "!-&(-/:-@\\[-`{-~"
# Letters and digits up to a sign or blank, other words whole, each with the blank before
# it, or white space up to the last one of a run.
WORDS = re.compile(f" ?[^\\W_]++(?=[{SIGNS}{WHITE}]|\\Z)| ?[^{WHITE}]+"
                   f"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
BETWEEN_WORDS = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")

# Byte-level vocabularies write bytes that do not print as characters from 256 on.
UNPRINTED = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = "".join(chr(256 + UNPRINTED.index(b) if b in UNPRINTED else b) for b in range(256))

ID_PACKERS = [struct.Struct(f"<{n}I").pack for n in range(16)]

SLICE_CHARS = 1_000_000
MOST_WORDS = 500_000
LONGEST_KEPT = 60


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in parts of about ``size``, cut between words where it can be."""
    start = 0
    while len(text) - start > size and (cut := BETWEEN_WORDS.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def groups(texts: list[str], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Neighbouring texts together, of about ``size`` characters; a longer one is alone."""
    group, chars = [], 0
    for text in texts:
        if group and chars + len(text) > size:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group


class WordTable:
    """What ``translate`` makes of each word, kept for up to ``most`` words."""

    def __init__(self, words: re.Pattern, translate: Callable[[list[str]], list],
                 most: int = MOST_WORDS):
        self.words, self.translate, self.most = words, translate, most
        self.known: dict = {}

    def look_up(self, texts: list[str]) -> list[list]:
        """The translations of each text's words, in order."""
        found = [self.words.findall(text) for text in texts]
        results = [list(map(self.known.get, words)) for words in found]
        new = {w for words, got in zip(found, results) if None in got
               for w, known in zip(words, got) if known is None}
        if new:
            fresh = dict(zip(new, self.translate(list(new))))
            for words, got in zip(found, results):
                if None in got:
                    got[:] = [fresh[w] if known is None else known for w, known in zip(words, got)]
            if len(self.known) + len(fresh) > self.most:
                # Begin afresh: the words in use now come back at once.
                self.known.clear()
            self.known.update((word, got) for word, got in fresh.items() if len(word) <= LONGEST_KEPT)
        return results


def _byte_signs(word: str) -> str:
    """The word's bytes in the alphabet of byte-level vocabularies."""
    return word.encode().decode("latin-1").translate(BYTE_SIGNS)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return ID_PACKERS[len(ids)](*ids) if len(ids) < len(ID_PACKERS) else struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the library does."""

    def __init__(self, path: str):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder().values()
        self.added = [token.content for token in added]
        self.line_end = self._ids("\n")
        self.model = self.library.model
        # Words of letters can go straight to the model if the file's rules keep them whole.
        self.keeps_letters = self.library.normalizer is None and [
            piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(" \xe9t\xe9")
        ] == [_byte_signs(" \xe9t\xe9")]
        self.table = WordTable(WORDS, self._encode_words)

    def _ids(self, text: str) -> np.ndarray:
        encoded = self.library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode new words: those of letters one by one, the others in one call."""
        known = self._encode_letters(words) if self.keeps_letters else {}
        # A line end keeps neighbours apart.
        joined = [w for w in words if w not in known and not w.isspace()]
        ids = self._ids("\n".join(joined))
        ends = np.flatnonzero(ids == self.line_end[0]) * 4
        raw = ids.tobytes()
        cuts = zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)])
        known.update(zip(joined, (raw[a:b] for a, b in cuts)))
        return [known[w] if w in known else self._ids(w).tobytes() for w in words]

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those of the ``words`` that are all letters, perhaps with a blank before them."""
        known, blank, tokenize = {}, BYTE_SIGNS[32], self.model.tokenize
        for word in words:
            letters = word[1:] if word[0] == " " else word
            if letters.isalpha():
                if not word.isascii():
                    signs = _byte_signs(word)
                else:
                    signs = blank + letters if letters is not word else word
                known[word] = pack_ids([token.id for token in tokenize(signs)])
        return known

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; a missing text is empty."""
        for group in groups([text or "" for text in texts]):
            if len(group) == 1 or any(token in text for token in self.added for text in group):
                yield from map(self._encode_alone, group)
            else:
                yield from map(b"".join, self.table.look_up(group))

    def _encode_alone(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._ids(text).tobytes()
        return b"".join(b"".join(self.table.look_up([part])[0]) for part in slices(text))


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept in each worker process while its job runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept_in_worker(TextEncoder, path)
