"""Find all maximal-scoring segments of a sequence in linear time.

Based on Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences"
(ISMB 1999).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range [`start`, `end`) and the sum of its scores."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    """A candidate segment with the prefix sums before (`low`) and after (`high`) it.

    `lower` is the index of the nearest earlier candidate with a smaller `low`, or -1 if none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, the top positive ones on either side.

    Each positive score starts a candidate. It is merged with all candidates back to the nearest
    one that starts at a lower prefix sum, provided it also ends at a higher prefix sum than that one.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_CandidateSegment] = []
    lows = prefix_sums[positive_indices].tolist()
    highs = prefix_sums[positive_indices + 1].tolist()
    for index, low, high in zip(positive_indices.tolist(), lows, highs):
        start, prev_index = index, len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.low < low:
                if prev.high >= high:
                    break
                start, low = prev.start, prev.low
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(_CandidateSegment(start, index + 1, low, high, prev_index))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]
