from __future__ import annotations

import random

import numpy as np
import pytest

from quotemart.llm import queries
from quotemart.llm.learning import fit_logistic
from quotemart.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    parse_host_and_path,
    with_site_priors,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORED_DOCS_SCHEMA = "host string, path string, text_score double"


def compute_path_priors(spark, rows):
    grouped = with_site_priors(spark.createDataFrame(rows, SCORED_DOCS_SCHEMA)).groupBy(
        "host", "path"
    )
    return {
        (host, path): prior for host, path, prior in grouped.avg("path_prior").collect()
    }


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(0).standard_normal((500, 2))
    probabilities = 1 / (1 + np.exp(1 - features @ [2.0, -0.5]))
    intercept, weights = fit_logistic(
        features, 100 * probabilities, np.full(500, 100), penalty=0.01
    )
    assert [intercept, *weights] == pytest.approx([-1, 2, -0.5], abs=1e-3)


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    rng = random.Random(15)
    rates = {f"host{n}": (n + 1) / 21 for n in range(20)}
    rows = [
        (host, f"path{n % 4}", float(rng.random() < rate))
        for host, rate in rates.items()
        for n in range(200)
    ]
    rows += [
        ("host0", "new", 1.0),
        ("lone", "x", 0.0),
        (None, "x", 0.0),
        (None, "x", 0.0),
    ]
    priors = compute_path_priors(spark, rows + [("small", None, 0.0)] * 3)
    assert (
        priors["lone", "x"]
        == pytest.approx(priors[None, "x"])
        == pytest.approx(0.5, abs=0.03)
    )
    assert priors["host0", "new"] < 0.1 < priors["small", None] < 0.45
    assert priors["host19", "path1"] > 0.9


def test_priors_shrink_to_global_rate_when_sites_differ_only_by_noise(spark):
    rng = random.Random(16)
    rows = [
        (f"h{n % 300}", f"p{n % 7 % 2}", float(rng.random() < 0.8))
        for n in range(3_000)
    ]
    assert all(
        abs(prior - 0.8) < 0.1 for prior in compute_path_priors(spark, rows).values()
    )


def test_site_prior_only_changes_prediction_for_borderline_text(spark):
    rng, rows, labels = random.Random(17), [], []

    def make_noisy_text(noise_ratio):
        # Simulate low-quality text by appending a symbol to this fraction of the words.
        words = generate_text(rng, 100).split(" ")
        return " ".join(
            word + "#" * (n < noise_ratio * len(words)) for n, word in enumerate(words)
        )

    for n in range(600):
        is_high_quality = rng.random() < (0.97 if n % 12 < 6 else 0.03)
        noise_ratio = rng.uniform(0, 0.55) if is_high_quality else rng.uniform(0.45, 1)
        rows.append(
            (
                n,
                make_noisy_text(noise_ratio),
                "en",
                f"https://WWW.site{n % 12}.example/news/{n}?x=1",
            )
        )
        labels.append((n, int(is_high_quality)))
    borderline_text = make_noisy_text(0.5)
    clean_text = make_noisy_text(0)
    for doc_id, text, site in (
        (-1, borderline_text, 0),
        (-2, borderline_text, 11),
        (-3, clean_text, 11),
    ):
        rows.append((doc_id, text, "en", f"http://site{site}.example/news/a.html"))
    docs_df = documents(spark, [*rows, (-4, clean_text, "en", "not a url")])
    scored_df = classify_quality(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        *parse_host_and_path("source"),
    )
    assert collect_sorted_tuples(
        scored_df.filter("doc_id < 0"), "doc_id", "host", "path", "kept"
    ) == [
        (-4, None, None, True),
        (-3, "site11.example", "news", True),
        (-2, "site11.example", "news", False),
        (-1, "site0.example", "news", True),
    ]


def test_drops_only_blank_texts_when_labels_are_insufficient(spark):
    rows = [
        (doc_id, text, None, None if len(text or "") % 2 else "s")
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(-5, 1), (-4, None), (None, 0), (777, 0)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(docs_df, labels_df, "source", "lang")
    assert filtered_df.dtypes == docs_df.dtypes
    non_blank_rows = (row[:2] for row in rows if WORD_PATTERN.search(row[1] or ""))
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        non_blank_rows
    )


def test_held_out_accuracy(spark, sample_dir, sample_labels):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0"), queries.HOST, queries.PATH
    )
    held_out = [
        row
        for row in scored_df.collect()
        if row.doc_id % 2 and row.doc_id in sample_labels
    ]
    assert (
        np.mean([row.kept == sample_labels[row.doc_id]["quality"] for row in held_out])
        > 0.97
    )


def test_query_scores_every_document(spark, sample_dir, sample_rows):
    scored_rows = queries.quality_classifier(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(
        doc_id for doc_id, _ in sample_rows
    )
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored_rows
    )
