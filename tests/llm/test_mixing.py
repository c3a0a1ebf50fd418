from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from quotemart.llm import queries
from quotemart.llm.mixing import DataMixture, cycling_weights, listed_weights
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def exact_targets(sizes, weights, max_epochs=3):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        scale = Fraction(remaining_budget, sum(weights[source] for source in uncapped))
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def check_source_allocations(allocations, rows):
    """Validate ``allocations`` and return each source's error relative to its target.

    ``rows`` are the input ``(doc_id, text, source)`` tuples.
    """
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = exact_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    assert Counter((row.doc_id, row["size"]) for row in allocations) == Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in rows
    )
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    relative_errors = []
    for row in allocations:
        rows_by_source[source_by_id[row.doc_id]].append(row)
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(
            row.target == pytest.approx(float(targets[source])) for row in source_rows
        )
        assert all(
            row.taken == row.copies * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row["size"] for row in source_rows) / 2
        relative_errors.append(abs_error / max(targets[source], 1))
    return relative_errors


@pytest.fixture(scope="module")
def rows():
    """Build documents with a skewed source distribution.

    Includes a dominant source, small sources that hit the epoch cap in successive iterations,
    a source with no words, and null and non-ASCII source names.
    """
    rng = random.Random(14)
    counts = {
        "B": 2,
        "a": 900,
        "b": 25,
        "hot": 130,
        "é": 60,
        "\uffff": 100,
        "🙂": 200,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        (n, "w " * rng.randint(1, 90), "en", source) for n, source in enumerate(sources)
    ]
    records += [(-1, None, None, "silent"), (-2, "w " * 9_000, "en", "a")]
    return [
        *records,
        *((doc_id, text, "en", "a") for doc_id, text in make_edge_case_rows()),
    ]


def test_sources_reach_capped_targets_and_documents_match_allocations(spark, rows):
    docs_df = documents(spark, rows)
    mixture = DataMixture(docs_df, cycling_weights([5, 2, 1]))
    allocations = mixture.allotments().collect()
    check_source_allocations(
        allocations, [(doc_id, text, source) for doc_id, text, _, source in rows]
    )
    assert mixture.plan.filter("epochs = 3").count() >= 3

    expected_counts = Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert mixture.documents().dtypes == docs_df.dtypes
    assert (
        Counter(row.doc_id for row in mixture.documents().select("doc_id").collect())
        == expected_counts
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def get_copy_counts(input_rows, partitions, seed):
        mixture = DataMixture(
            documents(spark, input_rows, partitions),
            cycling_weights([5, 2, 1]),
            seed=seed,
        )
        return collect_sorted_tuples(mixture.allotments(), "doc_id", "copies")

    assert (
        get_copy_counts(rows[::-1], 1, seed=1)
        == get_copy_counts(rows, 5, seed=1)
        != get_copy_counts(rows, 5, seed=2)
    )


def test_unlisted_sources_are_excluded_even_if_budget_is_not_met(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "small"), (2, "w " * 99, "en", "unlisted")]
    )
    weights_df = spark.createDataFrame([("small", 1.0)], "source string, weight double")
    allocations_df = DataMixture(
        docs_df, listed_weights(weights_df), max_epochs=4
    ).allotments()
    assert collect_sorted_tuples(allocations_df, "doc_id", "target", "taken") == [
        (1, 8.0, 8),
        (2, 0.0, 0),
    ]


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    allocations = queries.source_mixing(spark, sample_dir).collect()
    relative_errors = check_source_allocations(
        allocations, list(zip(*table.to_pydict().values()))
    )
    assert sum(relative_errors) / len(relative_errors) < 0.01
