"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums at its start (`low`) and end (`high`).

    `lower` is the index of the nearest preceding candidate with a smaller `low`, or -1 if none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and total score of each maximal scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side
    of it. Segments are non-overlapping and ordered by position. Ties go to the shorter segment.
    """
    indices = np.flatnonzero(scores > 0)
    if not len(indices):
        return []
    prefix_sums = np.insert(np.cumsum(scores), 0, 0)
    stack: list[_Candidate] = []
    steps = zip(
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
        strict=True,
    )
    for index, low, high in steps:
        start, prev = index, len(stack) - 1
        while True:
            while prev >= 0 and stack[prev].low >= low:
                prev = stack[prev].lower
            if prev < 0 or stack[prev].high >= high:
                break
            to_merge = stack[prev]
            del stack[prev:]
            start = to_merge.start
            low = to_merge.low
            prev = to_merge.lower
        stack.append(_Candidate(start, index + 1, low, high, prev))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in stack
    ]
