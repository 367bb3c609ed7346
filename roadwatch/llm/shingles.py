"""Sets of five-word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
GROUP_BYTES = 250_000
_RANDOM = np.random.default_rng(20_240_501)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = int(_RANDOM.integers(1 << 40, 1 << 62)) | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WORD_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def run_hashes(signs: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of bytes; ``apart`` marks the bytes between runs.

    The last byte must be such a one.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([True], apart))))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(19, len(signs).bit_length())
    sums = np.concatenate(([np.uint64(0)], np.cumsum(
        BYTE_VALUES[signs] * _powers(BASE, size)[:len(signs)])))
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, size)[starts])


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``, which ends in white space."""
    signs = np.frombuffer(data, np.uint8)
    starts, _, hashes = run_hashes(signs, (signs == 32) | ((signs >= 9) & (signs <= 13)))
    return starts, hashes


def _batches(texts: list[str | None]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode().lower() + b"\n")
        size += len(batch[-1])
        if size >= GROUP_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A-Z are lower-cased, and ASCII white space parts the words.  A text of one to
    four words has one shingle, all of it; one without words has none.
    """
    for batch in _batches(texts):
        starts, hashes = _word_hashes(b"".join(batch))
        stops = np.searchsorted(starts, np.cumsum([len(b) for b in batch]))
        whole = max(0, len(hashes) - SHINGLE_WORDS + 1)
        rolled = np.zeros(whole, np.uint64)
        for k, factor in enumerate(WORD_FACTORS):
            rolled += hashes[k:k + whole] * factor
        rolled = mix(rolled)
        first = 0
        for stop in stops.tolist():
            words = stop - first
            if words >= SHINGLE_WORDS:
                yield np.unique(rolled[first:stop - SHINGLE_WORDS + 1])
            elif words:
                few = (hashes[first:stop] * WORD_FACTORS[:words]).sum(dtype=np.uint64)
                yield mix(np.array([few + np.uint64(words)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
            first = stop


class MinHasher:
    """Minima of many multiply-shift hashes, and the band keys made from them."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        self.shifts = random.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)
        self.keys = random.integers(0, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
        self.salts = random.integers(0, 1 << 63, bands, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        folded = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(folded), 2048):
            hashed = self.factors * folded[start:start + 2048]
            hashed += self.shifts
            np.minimum(least, hashed.min(axis=1), out=least)
        return least

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        rows = signature.reshape(self.bands, self.rows).astype(np.uint64)
        return mix((mix(rows + np.uint64(1)) * self.keys).sum(axis=1, dtype=np.uint64)
                   + self.salts).view(np.int64)
