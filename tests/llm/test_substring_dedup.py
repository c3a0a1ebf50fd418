from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm import queries, suffix_sort
from quotemart.llm.substring_dedup import (
    find_repeated_substrings,
    remove_repeated_substrings,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    expected_removal_masks,
    collect_sorted_tuples,
)


def compute_expected_removals(rows, length=50):
    return sort_rows(
        (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", mask)],
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
        for doc_id, data, mask in expected_removal_masks(rows, length)
    )


def make_rows_with_duplicates():
    rng = random.Random(1)
    texts, passage = [
        generate_text(rng, rng.randint(5, 200)) for _ in range(60)
    ], generate_text(rng, 60)
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 6)) for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(50)
    ]
    texts += [
        f"<{n}>{passage.encode()[:n].decode(errors='ignore')}|" for n in range(46, 54)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "ba" * 26,
        "q" * 30,
        "q" * 30,
        generate_text(rng, 30_000) + passage,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"aaaaaaaaaaa"]), max_size=60
    )
)
def test_suffix_array_is_sorted_to_requested_depth(parts):
    text = b"".join(parts)
    suffix_array = suffix_sort.build_suffix_array(
        np.frombuffer(text, np.uint8), 27
    ).tolist()
    prefixes = [(text + bytes(27))[start : start + 27] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


def test_suffix_array_is_correct_when_later_batches_read_updated_ranks(monkeypatch):
    monkeypatch.setattr(suffix_sort, "_SUFFIXES_AT_ONCE", 1)
    rng = random.Random(2)
    text = b"".join(rng.choices([b"abababababab", b"aaaaaaaaaaaaaaa", b"c"], k=200))
    suffix_array = suffix_sort.build_suffix_array(
        np.frombuffer(text, np.uint8), len(text)
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 9_000, "crowded": 3}, {"length": 8}, {"length": 77}],
    ids=str,
)
def test_removed_spans_match_brute_force(spark, options):
    rows = make_rows_with_duplicates()
    result_df = find_repeated_substrings(documents(spark, rows), **options)
    expected = compute_expected_removals(rows, options.get("length", 50))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_bytes", "spans", "kept")
        == expected
    )


def test_query_matches_brute_force_and_scans_input_once(spark, sample_dir, sample_rows):
    result_df = queries.suffix_array_dedup(spark, sample_dir)
    assert sort_rows(map(tuple, result_df.collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_expected_removals(
            sample_rows
        )
    ]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet") == 1


def test_removal_preserves_valid_utf8_and_schema(spark):
    shared = "x" * 48
    rows = [
        (1, f"é{shared}é"),
        (2, f"a ĩ{shared}è z"),
        (3, f" é{shared}é "),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_substrings(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (1, f"é{shared}é", 50, "kept"),
        (2, "a  z", 4, "kept"),
        (4, None, 0, "kept"),
        (5, "", 0, "kept"),
    ]


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
