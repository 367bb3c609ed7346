"""A learned index from ranks to offsets: straight segments and small corrections.

A growing sequence, such as the places where the tokens of a text end, is close to
a straight line over long runs.  Each segment predicts the offsets of its ranks to
within a fixed error, and a byte for each rank holds what the prediction misses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Most that a segment may miss an offset by; with rounding it still fits a signed byte.
LARGEST_ERROR = 120
FIRST_WINDOW = 512


def _longest_segment(offsets: np.ndarray, first: int, error: int) -> tuple[int, float]:
    """Where the longest segment from rank ``first`` ends, and its slope.

    Each further point narrows the slopes that keep all points within ``error``;
    the segment ends before the point that leaves none.
    """
    window = FIRST_WINDOW
    while True:
        rise = offsets[first + 1:first + 1 + window] - offsets[first]
        steps = np.arange(1, len(rise) + 1)
        least = np.maximum.accumulate((rise - error) / steps)
        most = np.minimum.accumulate((rise + error) / steps)
        fits = int(np.argmax(least > most)) if len(rise) and least[-1] > most[-1] else len(rise)
        if fits < len(rise) or first + 1 + len(rise) == len(offsets):
            slope = (least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0
            return first + 1 + fits, float(slope)
        window *= 4


@dataclass(frozen=True)
class RankIndex:
    """First rank, offset and slope of each segment, and the correction of each rank."""

    firsts: np.ndarray
    starts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = LARGEST_ERROR) -> RankIndex:
        """Index ``offsets``, whole numbers that never fall."""
        if not 0 <= error <= LARGEST_ERROR:
            raise ValueError(f"error must lie between 0 and {LARGEST_ERROR}")
        firsts, slopes, first = [], [], 0
        while first < len(offsets):
            end, slope = _longest_segment(offsets, first, error)
            firsts.append(first)
            slopes.append(slope)
            first = end
        firsts, slopes = np.array(firsts, np.int64), np.array(slopes)
        index = cls(firsts, offsets[firsts], slopes, np.zeros(len(offsets), np.int8))
        missed = offsets - index.offsets_of(np.arange(len(offsets)))
        return cls(firsts, index.starts, slopes, missed.astype(np.int8))

    def offsets_of(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of each rank: its segment's prediction, corrected."""
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        rise = np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)
        return self.starts[segment] + rise + self.residuals[ranks]
