"""An automaton that counts the tokens of a greedy longest-match tokenization in linear time.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary
trie has no edge for the next byte, a *failure link* leads to the node for the suffix that remains
after popping the longest matching tokens off the front. Only the number of popped tokens is stored,
so the input is scanned without backtracking and tokens are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, 2

# With fewer active words than this, a vectorized step is slower than a scalar loop.
_MIN_VECTORIZED_WORDS = 24


class LongestMatchAutomaton:
    """Two byte-level tries: one for word-initial tokens and one for continuation tokens.

    Nodes are numbered breadth-first and in byte order, so a node's children are contiguous and can
    be located from a bitmap of its outgoing edges.
    """

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]):
        vocab = {(_WORD_START, token) for token in initial}
        vocab |= {(_INSIDE_WORD, token) for token in continuing}
        prefixes = {
            (n, root, token[:n])
            for root, token in vocab
            for n in range(1, len(token) + 1)
        }
        nodes = {(root, b""): root for root in (_WORD_START, _INSIDE_WORD, _DEAD_END)}
        edges: dict[tuple[int, int], int] = {}
        fail_links, fail_pops = [_DEAD_END] * 3, [0] * 3
        for _, root, prefix in sorted(prefixes):
            parent = nodes[root, prefix[:-1]]
            byte = prefix[-1]
            edges[parent, byte] = nodes[root, prefix] = len(fail_links)
            if (root, prefix) in vocab:
                link, pop_count = _INSIDE_WORD, 1
            else:
                link = fail_links[parent]
                pop_count = fail_pops[parent]
                while link != _DEAD_END and (link, byte) not in edges:
                    link, pop_count = fail_links[link], pop_count + fail_pops[link]
                link = edges.get((link, byte), _DEAD_END)
            fail_links.append(link)
            fail_pops.append(pop_count)

        final_pops = [-1, 0, -1]
        for link, pop_count in zip(fail_links[3:], fail_pops[3:]):
            final_pops.append(
                pop_count + final_pops[link] if final_pops[link] >= 0 else -1
            )
        self._links, self._pops, self._closing = np.array(
            [fail_links, fail_pops, final_pops], np.int32
        )

        parents, labels = np.array(list(edges), np.int64).reshape(-1, 2).T
        self._bitmaps = np.zeros(8 * len(fail_links), np.uint32)
        np.bitwise_or.at(
            self._bitmaps, 8 * parents + labels // 32, np.uint32(1 << labels % 32)
        )
        child_counts = np.bitwise_count(self._bitmaps).astype(np.int32)
        self._first_child = 3 + np.cumsum(child_counts, dtype=np.int32) - child_counts

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each non-empty word, or 0 if it cannot be tokenized.

        Words are processed in lockstep, each following one edge or one failure link per step.
        """
        nodes, pop_counts = np.zeros((2, len(offsets) - 1), np.int64)
        words, positions, ends = np.arange(len(nodes)), offsets[:-1], offsets[1:]
        states, counts = nodes.copy(), pop_counts.copy()
        while len(words) >= _MIN_VECTORIZED_WORDS:
            byte = data[positions]
            bitmap_index = 8 * states + (byte >> 5)
            bit = np.uint32(1) << (byte & 31)
            bitmap = self._bitmaps[bitmap_index]
            has_edge = bitmap & bit != 0
            child = self._first_child[bitmap_index] + np.bitwise_count(bitmap & bit - 1)
            counts += self._pops[states] * ~has_edge
            states = np.where(has_edge, child, self._links[states]).astype(np.int64)
            positions = positions + has_edge
            done = (positions == ends) | (states == _DEAD_END)
            nodes[words[done]], pop_counts[words[done]] = states[done], counts[done]
            active = np.flatnonzero(~done)
            words, positions, ends, states, counts = (
                x[active] for x in (words, positions, ends, states, counts)
            )
        for word, position, end, node, count in zip(
            words, positions, ends, states.tolist(), counts.tolist()
        ):
            nodes[word], pop_counts[word] = self._follow(
                data[position:end].tobytes(), node, count
            )
        final_pops = self._closing[nodes]
        return np.where(final_pops >= 0, pop_counts + final_pops, 0)

    def _follow(self, suffix: bytes, node: int, pop_count: int) -> tuple[int, int]:
        """Run the automaton over one word's remaining bytes; return the node and pop count."""
        tables = self._bitmaps, self._first_child, self._links, self._pops
        bitmaps, first_child, fail_links, fail_pops = map(memoryview, tables)
        for byte in suffix:
            bitmap_offset, bit = byte >> 5, 1 << (byte & 31)
            while not (bitmap := bitmaps[8 * node + bitmap_offset]) & bit:
                if node == _DEAD_END:
                    return node, pop_count
                node, pop_count = fail_links[node], pop_count + fail_pops[node]
            node = (
                first_child[8 * node + bitmap_offset] + (bitmap & bit - 1).bit_count()
            )
        return node, pop_count
