"""Find the maximal scoring segments in a sequence of scores.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
"""

from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    """A segment with the prefix sums at its start (``low``) and end (``high``).

    ``lower`` is the index of the nearest earlier candidate with a smaller ``low``, or -1 if none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, total)`` for every maximal scoring segment, in order, in linear time.

    The maximal segments are the highest-scoring segment and, recursively, those to its left and
    right. Each has a positive total and no non-empty prefix or suffix that sums to zero or less.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_CandidateSegment] = []
    for i, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = i, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.low < low:
                if prev.high >= high:
                    break
                start, low = prev.start, prev.low
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_CandidateSegment(start, i + 1, low, high, prev_idx))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
