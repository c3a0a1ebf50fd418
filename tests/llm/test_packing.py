from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm import queries
from quotemart.llm.bin_plan import plan_bins, reduce_instance
from quotemart.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    next_states = {tuple(sorted((*rooms, capacity - items[0])))}
    for i, residual in enumerate(rooms):
        if residual >= items[0]:
            next_states.add(
                tuple(sorted((*rooms[:i], residual - items[0], *rooms[i + 1 :])))
            )
    return min(fewest_bins(items[1:], capacity, state) for state in next_states)


def count_best_fit_bins(items, capacity):
    residuals = []
    for item in sorted(items, reverse=True):
        best_fit = min(
            (residual for residual in residuals if residual >= item), default=None
        )
        if best_fit is not None:
            residuals.remove(best_fit)
        residuals.append((capacity if best_fit is None else best_fit) - item)
    return len(residuals)


def assert_gapless(slots, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count.

    ``slots`` are ``(sequence_id, offset, length)`` tuples.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def expected_chunks(rows, token_ids, capacity):
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(2, 20), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_instance(Counter(items), 24)
    fixed_items = [
        size
        for contents, num_bins in fixed_bins
        for size in [*contents.elements()] * num_bins
    ]
    assert Counter(fixed_items) + remaining == Counter(items)
    extra_bins = fewest_bins(tuple(sorted(remaining.elements(), reverse=True)), 24)
    assert sum(num_bins for _, num_bins in fixed_bins) + extra_bins == fewest_bins(
        tuple(sorted(items)[::-1]), 24
    )


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed_bins, remaining = reduce_instance(
        {99: 5, 70: 2, 30: 2, 50: 1, 26: 1, 22: 1}, 100
    )
    assert [
        (sorted(contents.elements()), num_bins) for contents, num_bins in fixed_bins
    ] == [
        ([99], 5),
        ([30, 70], 2),
        ([22, 26, 50], 1),
    ]
    assert not remaining


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_bulk_plan_matches_per_item_best_fit_decreasing(counts):
    slots, ranks = [], []
    for placement in plan_bins(counts, 40):
        for i in range(placement.bins * placement.per_bin):
            bin_index, slot_index = divmod(i, placement.per_bin)
            offset = placement.offset + slot_index * placement.length
            slots.append((placement.first_bin + bin_index, offset, placement.length))
            ranks.append((placement.length, placement.first_rank + i))
    assert sorted(ranks) == [
        (size, n) for size in sorted(counts) for n in range(counts[size])
    ]
    fixed_bins, remaining = reduce_instance(counts, 40)
    expected = sum(num_bins for _, num_bins in fixed_bins) + count_best_fit_bins(
        remaining.elements(), 40
    )
    assert assert_gapless(slots, 40) == expected


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(9)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 1025)}
    assert len(plan_bins(counts, 1024)) < 10_000


def test_packing_preserves_token_ids_for_edge_case_rows(spark, encoder, token_ids):
    rng = random.Random(10)
    rows = [(n, generate_text(rng, rng.randint(1, 40))) for n in range(80)]
    rows += [(99, generate_text(rng, 9_000)), *make_edge_case_rows()]
    chunks_df = split_into_pieces(documents(spark, rows), encoder, 64)
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "7 AS size", "8 AS position", "9 AS offset"), 64
    )
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        expected_chunks(rows, token_ids, 64)
    )
    assert {(row["size"], row.position) for row in actual} == {(7, 8)}
    assert_gapless([(row.sequence_id, row.offset, row.length) for row in actual], 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="lengths must be"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"),
            64,
        )


def test_query_sequence_count_is_near_lower_bound(
    spark, sample_dir, sample_rows, token_ids
):
    actual = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_chunks(sample_rows, token_ids, 1024)
    assert sorted(row[:5] for row in actual) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    num_sequences = assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in actual], 1024
    )
    lengths = [row.length for row in actual]
    assert (
        num_sequences <= count_best_fit_bins(lengths, 1024) < 1.01 * sum(lengths) / 1024
    )
