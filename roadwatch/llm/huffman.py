"""Canonical, length-limited Huffman codes over token ids, packed and unpacked in bulk."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LONGEST_CODE = 16
#: Tokens between two bit offsets in a payload; decoding starts at each of them.
CHECKPOINT_TOKENS = 128


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths up to ``longest`` for ascending ``counts`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    longest = max(longest, int(n - 1).bit_length())
    level, leaf = counts.astype(np.float64), np.ones(n, dtype=bool)
    leaves = [leaf]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([counts, pairs])
        order = np.argsort(merged, kind="stable")
        level, leaf = merged[order], order < n
        leaves.append(leaf)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Each used id with the length of its code; the codes follow from the lengths."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Codebook:
        order = np.lexsort((ids, counts))
        lengths = code_lengths(counts[order])
        by_code = np.lexsort((ids[order], lengths))
        return cls(ids[order][by_code].astype(np.int64), lengths[by_code])

    @property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    def codes(self) -> np.ndarray:
        """Canonical codes: counted up in order, and shifted where they get longer."""
        steps = np.left_shift(1, self.width - self.lengths)
        return (np.cumsum(steps) - steps) >> (self.width - self.lengths)


class Packer:
    """Writes runs of ids as bits; every run starts at a whole byte."""

    def __init__(self, book: Codebook):
        size = int(book.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[book.ids], self.length[book.ids] = book.codes().astype(np.uint64), book.lengths

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of all runs, bytes of each run, and each token's bit offset in its run."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        firsts = np.cumsum(counts) - counts
        bits = np.concatenate(([0], ends))
        run_start = bits[firsts]
        sizes = (bits[firsts + counts] - run_start + 7) // 8
        byte_start = np.cumsum(sizes) - sizes
        offsets = ends - lengths - np.repeat(run_start, counts)
        places = offsets + np.repeat(byte_start * 8, counts)
        words = np.zeros(int(sizes.sum()) // 4 + 2, np.uint64)
        if len(ids):
            word = places >> 5
            moved = self.code[ids] << (64 - (places & 31) - lengths).astype(np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            at = word[starts]
            words[at] += np.add.reduceat(moved >> np.uint64(32), starts)
            words[at + 1] += np.add.reduceat(moved & np.uint64(0xFFFFFFFF), starts)
        return words.astype(">u4").tobytes()[: int(sizes.sum())], sizes, offsets


class Unpacker:
    """Reads ids back: one table look-up a token, at many checkpoints side by side."""

    def __init__(self, book: Codebook):
        self.width = book.width
        spans = np.left_shift(1, self.width - book.lengths)
        self.ids = np.zeros(1 << self.width, np.int64)
        self.lengths = np.ones(1 << self.width, np.int64)
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(book.ids, spans)
        self.lengths[:filled] = np.repeat(book.lengths, spans)

    def unpack(self, payload: bytes, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts`` ids from each bit offset of ``places``, one after the other."""
        if not len(places):
            return np.zeros(0, np.int64)
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        last, steps = len(window) - 1, int(counts.max())
        at, found = places.astype(np.int64).copy(), np.empty((len(places), steps), np.int64)
        for step in range(steps):
            seen = window[np.minimum(at >> 3, last)] >> (32 - self.width - (at & 7))
            seen &= (1 << self.width) - 1
            found[:, step] = self.ids[seen]
            at += self.lengths[seen]
        return found[np.arange(steps) < counts[:, None]]
