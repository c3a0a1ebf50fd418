from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm import queries
from quotemart.llm.learning import sample_labels as choose_labels
from quotemart.llm.segments import find_maximal_segments
from quotemart.llm.toxicity import STEM_LENGTHS, fit_toxicity, score_toxicity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# Invented words that stand in for insults.
SLURS = ["grok", "zärp", "blurf", "snib"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_segments(scores, low, high):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    bounds = combinations(range(low, high + 1), 2)
    spans = [(sum(scores[a:b]), a - b, a, b) for a, b in bounds]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best_segment = (start, end - 1, total)
    return [
        *find_max_scoring_segments(scores, low, start),
        best_segment,
        *find_max_scoring_segments(scores, end, high),
    ]


def make_text_with_slurs(rng, num_words):
    words = generate_text(rng, num_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(SLURS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (n, make_text_with_slurs(rng, 60) if n % 5 == 0 else generate_text(rng, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (10_000, 0),
        (10_001, None),
    ]
    docs_df = documents(spark, [*rows, *make_edge_case_rows()])
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


@settings(deadline=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_classifies_unseen_texts_and_does_not_flag_edge_cases(spark, model):
    rng = random.Random(7)
    rows = [
        (n, make_text_with_slurs(rng, 80) if n < 30 else generate_text(rng, 80))
        for n in range(130)
    ] + make_edge_case_rows()
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(0 < row.score < 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(30))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(8)
    passages = ["GROK, zärp—snib blurf", "snib ka ZÄRP!! grok"]
    text = f"{generate_text(rng, 50_000)} “{passages[0]}” {generate_text(rng, 50_000)} {passages[1]}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5


@pytest.mark.parametrize(("stem_letters", "flagged"), [(STEM_LENGTHS, [1]), ((), [])])
def test_stemming_detects_unseen_inflections(spark, stem_letters, flagged):
    # Each toxic example uses unique inflections of the same invented insult.
    rng = random.Random(9)
    toxic_ids = range(0, 200, 5)
    insults = {n: f"snib zärpel{n}en zärpel{n}te" for n in toxic_ids}
    rows = [(n, f"{generate_text(rng, 60)} {insults.get(n, '')}") for n in range(200)]
    labels_df = spark.createDataFrame(
        [(n, int(n in toxic_ids)) for n in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, rows), labels_df, stem_letters=stem_letters)
    unseen_rows = [
        (1, f"{generate_text(rng, 60)} zärpelig zärpelst zärpelnd"),
        (2, f"{generate_text(rng, 60)} zärt"),
    ]
    scored = score_toxicity(documents(spark, unseen_rows), model).collect()
    assert [row.doc_id for row in scored if row.score >= 0.5] == flagged


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_model_fitted_without_labels_flags_nothing(spark, rows):
    docs_df = documents(spark, rows)
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    ).collect()
    assert [row.score < 0.5 and not row.passages for row in scored] == [True] * len(
        rows
    )


def test_label_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (6, 0),
    ]
    labels_df = spark.createDataFrame(rows, LABELS_SCHEMA)
    assert dict(choose_labels(labels_df, "toxic", 10).collect()) == {1: 1, 5: 0, 6: 0}
    assert choose_labels(labels_df, "toxic", 2).count() == 2


def test_query_is_accurate_on_held_out_labels(
    spark, sample_dir, sample_rows, sample_labels
):
    scored = queries.toxicity(spark, sample_dir).collect()
    assert len(scored) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    held_out = [row for row in scored if row.held_out and row.doc_id in sample_labels]
    assert (
        np.mean(
            [row.predicted == sample_labels[row.doc_id]["toxic"] for row in held_out]
        )
        > 0.93
    )
