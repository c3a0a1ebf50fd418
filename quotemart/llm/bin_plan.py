"""Bin packing on a length histogram, with time and space costs that depend only on bin capacity.

Items of equal length are interchangeable, as are bins with the same contents. Both are handled in
bulk, so a plan for a trillion items is no larger than one for a million.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``per_bin`` items of size ``length`` to each of ``bins`` consecutive bins.

    Item ranks start at ``first_rank`` and bin ids at ``first_bin``. Within each bin, the items are
    contiguous starting at ``offset``.
    """

    length: int
    first_rank: int
    per_bin: int
    first_bin: int
    bins: int
    offset: int


def _find_dominant_items(
    sorted_lengths: list[int], free_space: int
) -> list[int] | None:
    """Return up to two of the ascending ``sorted_lengths`` that are dominant for ``free_space``.

    One set dominates another if the other's items can be partitioned into subsets that are each no
    longer than a distinct item of the first. Returns None if dominance could not be proven.
    """
    candidates = sorted_lengths[: bisect_right(sorted_lengths, free_space)]
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[0] + candidates[1] > free_space
    ):
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    largest = candidates[-1]
    num_pairable = bisect_right(
        candidates, free_space - candidates[-1], hi=len(candidates) - 1
    )
    second = candidates[num_pairable - 1] if num_pairable else 0
    for i in range(num_pairable, len(candidates) - 1):
        best_pair_index = bisect_right(candidates, free_space - candidates[i]) - 1
        if best_pair_index <= i:
            break
        if candidates[i] + candidates[best_pair_index] > largest:
            return None
    return [largest, second] if second else [largest]


def reduce_instance(counts: Mapping[int, int], capacity: int) -> tuple[list, Counter]:
    """Reduce the problem by fixing bins of up to three items that occur in some optimal packing.

    Implements the reduction from Martello and Toth, "Lower Bounds and Reduction Procedures for the
    Bin Packing Problem" (1990). Removing items only removes alternatives, so a dominant set is
    repeated until its items run out. Returns (contents, bin count) pairs and the remaining items.
    """
    remaining, fixed_bins, prev_num_fixed = +Counter(counts), [], -1
    while prev_num_fixed < len(fixed_bins):
        prev_num_fixed, items = len(fixed_bins), None
        for length in sorted(remaining, reverse=True):
            while length in remaining:
                # Dominance checks involve at most four items, so four of each length are enough.
                items = items or [
                    size
                    for size in sorted(remaining)
                    for _ in range(min(remaining[size], 4))
                ]
                index = bisect_left(items, length)
                dominant_items = _find_dominant_items(
                    items[:index] + items[index + 1 :], capacity - length
                )
                if dominant_items is None:
                    break
                contents = Counter([length, *dominant_items])
                num_bins = min(
                    remaining[size] // count for size, count in contents.items()
                )
                fixed_bins.append((contents, num_bins))
                remaining -= Counter(
                    {size: count * num_bins for size, count in contents.items()}
                )
                items = None
    return fixed_bins, remaining


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` items of each length: dominant sets first, then best-fit decreasing.

    Bin ids and the item ranks within each length are zero-based.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    placements = []
    placed_counts = Counter()
    next_bin = 0

    def add_placement(
        length: int, per_bin: int, first_bin: int, num_bins: int, free_space: int
    ) -> int:
        offset = capacity - free_space
        placements.append(
            Placement(
                length, placed_counts[length], per_bin, first_bin, num_bins, offset
            )
        )
        placed_counts[length] += per_bin * num_bins
        return free_space - per_bin * length

    fixed_bins, remaining = reduce_instance(counts, capacity)
    for contents, num_bins in fixed_bins:
        free_space = capacity
        for length, per_bin in contents.items():
            free_space = add_placement(length, per_bin, next_bin, num_bins, free_space)
        next_bin += num_bins

    # Runs of identical bins as (free space, first bin, bin count), sorted by free space. A bin that
    # receives an item becomes the best fit for the next, so it gets as many as fit in one step.
    bin_runs: list[tuple[int, int, int]] = []
    for length in sorted(remaining, reverse=True):
        while num_unplaced := counts[length] - placed_counts[length]:
            best_fit_index = bisect_left(bin_runs, (length,))
            if best_fit_index < len(bin_runs):
                free_space, first_bin, available_bins = bin_runs.pop(best_fit_index)
            else:
                free_space, first_bin, available_bins = (
                    capacity,
                    next_bin,
                    -(-num_unplaced // (capacity // length)),
                )
                next_bin += available_bins
            per_bin = min(free_space // length, num_unplaced)
            num_bins = min(available_bins, num_unplaced // per_bin)
            insort(
                bin_runs,
                (
                    add_placement(length, per_bin, first_bin, num_bins, free_space),
                    first_bin,
                    num_bins,
                ),
            )
            if num_bins < available_bins:
                insort(
                    bin_runs,
                    (free_space, first_bin + num_bins, available_bins - num_bins),
                )
    return placements
