"""Find all maximal-scoring segments of a sequence in linear time.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate that starts at a lower prefix sum, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, sum)`` for each maximal-scoring segment with a positive sum.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = prefix_sums[i]
        total_after = prefix_sums[i + 1]
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total_after:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        candidates.append(
            _Candidate(start, i + 1, total_before, total_after, lower_index)
        )
    return [
        (segment.start, segment.stop, float(segment.total_after - segment.total_before))
        for segment in candidates
    ]
