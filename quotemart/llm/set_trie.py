"""A trie of sorted sets, with a batched Jaccard similarity join of probe sets against it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from quotemart.llm.arrays import counts_to_offsets, counts_to_run_ids

# Probes are batched so that the element-by-probe membership matrix has at most this many cells.
_MAX_CELLS = 1 << 25


@dataclass
class _Node:
    """A trie node.

    ``path`` is the edge label from the parent, and ``sets`` holds the indices of the sets that end
    here. The remaining fields describe the subtree.
    """

    path: np.ndarray
    sets: list[int]
    longest_rest: int
    smallest_size: int
    children: list[_Node] = field(default_factory=list)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Return whether ``100 * intersection >= percent * union``, using integer arithmetic."""
    return (100 + percent) * overlap >= percent * (size + other_size)


class SetTrie:
    """A path-compressed trie of sets of small integers, each sorted in ascending order.

    Common prefixes are stored once, and non-branching chains are collapsed into a single node.
    A set's size may exceed its stored length, as elements known to be unique to it can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        )
        lengths = np.array([len(sets[i]) for i in order])
        lcp = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)], int
        )
        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(sets), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            range_lcp = lcp[low : high - 1]
            depth = int(range_lcp.min(initial=lengths[low]))
            children_start = low + int(np.count_nonzero(lengths[low:high] == depth))
            node = _Node(
                path=sets[order[low]][parent_depth:depth],
                sets=order[low:children_start].tolist(),
                longest_rest=int(lengths[low:high].max()) - depth,
                smallest_size=int(sizes[order[low:high]].min()),
            )
            siblings.append(node)
            split_points = [
                low,
                *(low + 1 + np.flatnonzero(range_lcp == depth)).tolist(),
                high,
            ]
            stack += [
                (node.children, a, b, depth)
                for a, b in pairwise(split_points)
                if a >= children_start
            ]

    def join(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        universe_size: int,
        percent: int,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(stored set index, matching probe indices, overlaps)`` tuples.

        Probes traverse the trie together, and a path's overlap is computed once and shared by all
        sets below it. A probe is pruned when it could not reach the threshold even if its remaining
        elements matched the subtree's longest suffix. Elements must be less than ``universe_size``.
        """
        batch_size = max(1, _MAX_CELLS // universe_size)
        for offset in range(0, len(probes), batch_size):
            batch = slice(offset, offset + batch_size)
            matches = self._descend(probes[batch], sizes[batch], universe_size, percent)
            yield from (
                (set_idx, offset + probe_indices, overlaps)
                for set_idx, probe_indices, overlaps in matches
            )

    def _descend(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        universe_size: int,
        percent: int,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        lengths = np.array([len(probe) for probe in probes])
        elements = np.concatenate(probes)
        probe_indices = counts_to_run_ids(lengths)
        ends = counts_to_offsets(lengths)[1:]
        membership = np.zeros((universe_size, len(probes)), np.uint8)
        membership[elements, probe_indices] = 1
        sorted_keys = probe_indices * universe_size + elements

        stack = [
            (root, np.arange(len(probes)), np.zeros_like(lengths))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.path):
                overlap = (
                    overlap + membership[node.path].sum(axis=0, dtype=np.int32)[active]
                )
                suffix_starts = np.searchsorted(
                    sorted_keys, active * universe_size + node.path[-1], "right"
                )
                max_overlap = overlap + np.minimum(
                    ends[active] - suffix_starts, node.longest_rest
                )
                is_candidate = meets_jaccard_threshold(
                    max_overlap, sizes[active], node.smallest_size, percent
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_idx in node.sets:
                    is_match = meets_jaccard_threshold(
                        overlap, sizes[active], self._sizes[set_idx], percent
                    )
                    yield set_idx, active[is_match], overlap[is_match]
                stack += [(child, active, overlap) for child in node.children]
