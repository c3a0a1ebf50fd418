"""Suffix sorting by bucket-pointer refinement.

The method is from Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction"
(2007). Suffixes are first bucketed by their leading bytes, and each has a pointer to its bucket. A
bucket is refined by sorting its suffixes on the bucket pointers at a fixed offset. Pointers are
updated in place, so each refinement also improves the sort keys of all buckets processed later.
"""

from __future__ import annotations

import numpy as np

from quotemart.llm.arrays import (
    find_equal_runs,
    sliding_uint64,
    slice_by_budget,
    concat_ranges,
)

GRAM_BYTES = 8

_SUFFIXES_AT_ONCE = 1 << 14


def gram_offsets(length: int) -> list[int]:
    """Return the start offsets of the grams covering ``length`` bytes. The last two may overlap."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all positions in ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    The data is treated as zero-padded past its last byte.
    """
    grams = sliding_uint64(data)[:-1].byteswap()
    suffixes = np.argsort(grams)
    starts, sizes = find_equal_runs(grams[suffixes])
    pointers = np.full(len(data) + depth, -1)
    pointers[suffixes] = np.repeat(starts, sizes)

    def refine_buckets(indices: np.ndarray, offset: int) -> np.ndarray:
        """Refine the buckets at these suffix array indices and return the indices still tied."""
        members = suffixes[indices]
        keys = pointers[members] * (len(data) + 1) + pointers[members + offset]
        order = np.argsort(keys)
        run_starts, counts = find_equal_runs(keys[order])
        suffixes[indices] = members = members[order]
        pointers[members] = np.repeat(indices[run_starts], counts)
        return indices[np.repeat(counts > 1, counts)]

    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for buckets in slice_by_budget(sizes, _SUFFIXES_AT_ONCE):
        tied, offset = concat_ranges(starts[buckets], sizes[buckets]), GRAM_BYTES
        while len(tied) and offset < depth:
            tied, offset = refine_buckets(tied, offset), offset + GRAM_BYTES
    return suffixes


def find_equal_prefix_runs(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the start index of each run of sorted ``suffixes`` sharing a ``length``-byte prefix."""
    uint64s = sliding_uint64(data)
    matches = np.arange(1, len(suffixes))
    for offset in gram_offsets(length):
        matches = matches[
            uint64s[suffixes[matches] + offset]
            == uint64s[suffixes[matches - 1] + offset]
        ]
    return np.delete(np.arange(len(suffixes)), matches)
