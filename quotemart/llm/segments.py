"""Find all maximal scoring segments of a sequence in linear time.

The algorithm is from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (1999).
"""

from __future__ import annotations

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal segment, from left to right.

    The highest-scoring segment is maximal, as are, recursively, the highest-scoring segments on
    either side of it. Only positive scores are visited; the rest contribute via the prefix sums.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry holds its first and last index, the prefix sums before and after it, and a pointer
    # to the nearest earlier entry with a lower starting sum. These pointers keep the scan linear.
    segments: list[tuple[int, int, float, float, int]] = []
    start_sums = prefix_sums[positive_indices].tolist()
    end_sums = prefix_sums[positive_indices + 1].tolist()
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(), start_sums, end_sums
    ):
        first, prev_idx = last, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= start_sum:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((first, last, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]
