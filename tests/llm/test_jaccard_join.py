from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm import queries
from quotemart.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from quotemart.llm.set_trie import SetTrie
from quotemart.llm.tiles import assign_to_tiles
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    brute_force_jaccard_pairs,
    connected_components,
    make_edge_case_rows,
    generate_text,
    shingles,
    collect_sorted_tuples,
)

small_sets = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


def expected_components(rows):
    edges = (pair[:2] for pair in brute_force_jaccard_pairs(rows))
    component_ids = connected_components((doc_id for doc_id, _ in rows), edges)
    return sort_rows(
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in rows
    )


def make_near_duplicate_rows():
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)) for _ in range(50)
    ]
    frequent_text = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 3)) for _ in range(60)
    ]
    chain_words = [f"w{i}" for i in range(200)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 120, 10)]
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (12, 10, 8)]
    texts += ["Short TEXT", "short\ttext", "short text more", "ÀB", "àb"]
    texts += [long_text, apply_random_edits(rng, long_text, 99)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None)
@given(small_sets, small_sets, st.sampled_from([30, 50, 75, 100]), st.integers(0, 2))
def test_trie_join_matches_brute_force(indexed_sets, probe_sets, percent, num_omitted):
    def to_arrays(sets):
        sizes = [len(members) + num_omitted * (i % 2) for i, members in enumerate(sets)]
        return [np.array(sorted(members)) for members in sets], np.array(sizes)

    (_, indexed_sizes), (_, probe_sizes) = to_arrays(indexed_sets), to_arrays(
        probe_sets
    )
    matches = SetTrie(*to_arrays(indexed_sets)).join(
        *to_arrays(probe_sets), 10, percent
    )
    assert {
        (a, b, n)
        for a, probe_ids, overlaps in matches
        for b, n in zip(probe_ids, overlaps)
    } == {
        (a, b, n)
        for a, set_a in enumerate(indexed_sets)
        for b, set_b in enumerate(probe_sets)
        if 100 * (n := len(set_a & set_b))
        >= percent * (indexed_sizes[a] + probe_sizes[b] - n)
    }


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 20_000, "block_weight": 900}], ids=str
)
def test_components_match_brute_force(spark, options):
    rows = make_near_duplicate_rows()
    components_df = JaccardJoin(documents(spark, rows), **options).components()
    assert collect_sorted_tuples(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(rows)


def test_pairs_and_exact_duplicates_match_brute_force(spark):
    rows = [
        row for row in make_near_duplicate_rows() if row[0] is not None and row[0] >= 0
    ]
    join = JaccardJoin(documents(spark, rows), width=3, percent=60, block_weight=9_000)
    similar_pairs = brute_force_jaccard_pairs(rows, width=3, percent=60)
    exact_pairs = (
        (a, b) for a, b, intersection, union in similar_pairs if intersection == union
    )
    canonical_ids = connected_components((doc_id for doc_id, _ in rows), exact_pairs)
    assert dict(join.copies().collect()) == {
        a: b for a, b in canonical_ids.items() if a != b
    }
    assert collect_sorted_tuples(join.pairs(), "*") == sorted(
        pair
        for pair in similar_pairs
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair[:2])
    )


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = queries.ngram_jaccard_join(spark, sample_dir)
    assert collect_sorted_tuples(result_df, "*") == expected_components(sample_rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(4), 100)
    rows = [
        (7, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (9, "other"),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, [*rows, (None, text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "place") == [
        (doc_id, "place") for doc_id in (1, 2, 3, 9, None)
    ]


def test_tiles_cover_cross_cluster_pairs_once_and_limit_replication_of_largest_cluster(
    spark,
):
    members = [(0, i, 0 if i < 200 else i, 1) for i in range(215)]
    members += [(1, i, 5, 1) for i in range(50)]
    df = spark.createDataFrame(members, "group long, id long, clan long, weight long")
    tiled_rows = assign_to_tiles(df, 10).collect()
    pair_counts = Counter()
    for a, b in combinations(sorted(tiled_rows, key=lambda row: row.id), 2):
        same_tile = (a.low_block, a.high_block) == (b.low_block, b.high_block)
        if (
            same_tile
            and a.clan != b.clan
            and {a.block, b.block} == {a.low_block, a.high_block}
        ):
            pair_counts[a.id, b.id] += 1
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(215), 2) if b >= 200
    )
    assert sum(row.id < 200 for row in tiled_rows) == 2 * 200
