from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotemart.llm import queries
from quotemart.llm.quality_rules import (
    RULES,
    QualityRule,
    RuleProfile,
    apply_quality_rules,
    order_rules,
    run_cascade,
    profile_rules,
)
from quotemart.llm.signals import SIGNALS, LazySignals
from quotemart.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

text_fragments = st.sampled_from("a ,b ,a b\n,\n, ,É#,12,!,X.,longerword,\r".split(","))


def compute_reference_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_sentence_marks": len(re.findall("[.,;:?]", text)),
        "n_exclamations": text.count("!"),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echoes": sum(a == b for a, b in pairwise(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_letterless": sum(
            word.isascii() and not re.search("[A-Za-z]", word) for word in words
        ),
    }


def passes_quality_rules(text):
    signals = compute_reference_signals(text)
    return not any(rule.rejects(signals) for rule in RULES)


@settings(deadline=None)
@example([text or "" for text in EDGE_CASE_TEXTS])
@given(
    st.lists(st.lists(text_fragments, max_size=40).map("".join), min_size=1, max_size=5)
)
def test_signals_match_reference_implementation(texts):
    signals = LazySignals(TextBatch(pa.array(texts)))
    actual = [{name: signals[name][i] for name in SIGNALS} for i in range(len(texts))]
    assert actual == [compute_reference_signals(text) for text in texts]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, None)
        for name in ("slow", "shadowed", "idle", "best", "second")
    ]
    failed = np.array([[1, 1, 0, 1, 0], [1, 0, 0, 0, 1], [0, 0, 0, 0, 0]], bool)
    profile = RuleProfile(
        np.array([500.0, 1.5, 1.0, 1.0, 2.0]), failed, np.array([50, 10, 40])
    )
    names = [rule.name for rule in order_rules(rules, profile)]
    assert names == ["best", "second", "idle", "shadowed", "slow"]


def test_profile_measures_cost_and_selectivity(spark):
    rules = [
        QualityRule(
            "costly", lambda signals: signals["n_words"] + 0 * sum(range(10**6)) < 5
        ),
        QualityRule("cheap", lambda signals: signals["n_words"] < 3),
    ]
    profile = profile_rules(
        documents(spark, [(size, "w " * size) for size in range(20)]), rules
    )
    assert (profile.rows @ profile.failed).tolist() == [5, 3]
    assert [rule.name for rule in order_rules(rules, profile)] == ["cheap", "costly"]


def test_cascade_short_circuits_on_rejected_texts(spark):
    rules = [
        QualityRule("short", lambda signals: signals["n_words"] < 3),
        QualityRule(
            "saw_short",
            lambda signals: np.full(len(signals.texts), min(signals["word_chars"]) < 3),
        ),
    ]
    docs_df = documents(spark, [(size, "w " * size) for size in range(5)], partitions=1)
    rejection_reasons = collect_sorted_tuples(
        run_cascade(docs_df, rules), "doc_id", "rejected_by"
    )
    assert rejection_reasons == [
        (0, "short"),
        (1, "short"),
        (2, "short"),
        (3, None),
        (4, None),
    ]


def test_edge_case_results_are_independent_of_rule_order(spark):
    rng = random.Random(5)
    # Mix synthetic low-quality texts with clean texts of normal and very large size.
    low_quality_texts = [
        generate_text(rng, 80).upper(),
        generate_text(rng, 80).replace(" ", "### "),
        "buy now " * 50,
    ]
    rows = [
        *enumerate(
            [generate_text(rng, 100), generate_text(rng, 200_000), *low_quality_texts]
        ),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = sort_rows((doc_id, passes_quality_rules(text)) for doc_id, text in rows)
    assert [passes_quality_rules(text) for _, text in rows[:5]] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        collect_sorted_tuples(
            apply_quality_rules(docs_df, sample_rows=10), "doc_id", "kept"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(run_cascade(docs_df, RULES[::-1]), "doc_id", "kept")
        == expected
    )
    assert apply_quality_rules(documents(spark, []), report=BASE_SIGNALS).isEmpty()


def test_query_matches_reference_and_rejects_low_quality_texts(
    spark, sample_dir, sample_rows, sample_labels
):
    expected = []
    for doc_id, text in sample_rows:
        signals = compute_reference_signals(text)
        failed = (
            signals["n_words"] < 10
            or 100 * signals["n_repeat_words"] > 20 * signals["n_words"]
        )
        expected.append(
            (
                doc_id,
                *(signals[name] for name in BASE_SIGNALS),
                failed,
                not failed and passes_quality_rules(text),
            )
        )
    assert collect_sorted_tuples(
        queries.quality_rules(spark, sample_dir), "*"
    ) == sort_rows(expected)
    eval_rows = [row for row in expected if row[0] in sample_labels and not row[-2]]
    assert (
        np.mean([row[-1] == sample_labels[row[0]]["quality"] for row in eval_rows])
        > 0.97
    )
