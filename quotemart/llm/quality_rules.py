"""Heuristic quality rules, run as a short-circuit cascade.

Each rule is first profiled on a sample to measure its runtime and rejections. Rules then run in
order of rejections per second, each only on the documents that passed all earlier rules. The order
affects the cost and which rule a rejection is attributed to, but never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import to_list_array
from quotemart.llm.signals import LazySignals
from quotemart.llm.texts import TextBatch, select_id_and_text, chunk_batches

SAMPLE_ROWS = 2_000


class QualityRule(NamedTuple):
    """A named rule whose ``rejects`` maps a batch's signals to a boolean mask of failing texts."""

    name: str
    rejects: Callable[[LazySignals], np.ndarray]


class RuleProfile(NamedTuple):
    """Profiling results: ``rows[i]`` sampled rows fail exactly the rules set in ``failed[i]``."""

    seconds: np.ndarray
    failed: np.ndarray
    rows: np.ndarray


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int, at_least: int = 1
) -> QualityRule:
    """Build a rule on the ratio of two signals.

    It rejects texts where ``numerator`` exceeds ``max_percent`` percent of ``denominator`` and is
    ``at_least`` or more.
    """
    return QualityRule(
        name,
        lambda signals: (100 * signals[numerator] > max_percent * signals[denominator])
        & (signals[numerator] >= at_least),
    )


MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

RULES = (
    QualityRule("too_few_words", lambda signals: signals["n_words"] < MIN_WORDS),
    make_ratio_rule(
        "repeated_passages", "n_repeat_words", "n_words", MAX_REPEAT_PERCENT
    ),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 30, at_least=3),
    make_ratio_rule("echoed_words", "n_echoes", "n_words", 30, at_least=5),
    make_ratio_rule("one_word_dominates", "top_word_count", "n_words", 30, at_least=20),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10, at_least=3),
    make_ratio_rule("letterless_words", "n_letterless", "n_words", 30, at_least=5),
    make_ratio_rule("shouting", "n_capitals", "word_chars", 40),
    make_ratio_rule("long_words", "word_chars", "n_words", 1500),
    make_ratio_rule("short_words", "n_words", "word_chars", 50),
)


def _compute_signals(chunk: pa.RecordBatch, report: Sequence[str]) -> LazySignals:
    signals = LazySignals(TextBatch(chunk["text"]))
    return LazySignals(signals.texts, {name: signals[name] for name in report})


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Profile every rule on the executors, using a sample of about ``sample_rows`` documents.

    The signals in ``report`` are computed for all documents anyway, so they are excluded from the
    rule timings.
    """

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            precomputed = _compute_signals(chunk, report)
            seconds = []
            failed = []
            for rule in rules:
                signals = precomputed.select(np.ones(len(chunk), bool))
                start_time = time.thread_time()
                failed.append(rule.rejects(signals))
                seconds.append((time.thread_time() - start_time) / len(chunk))
            list_lengths = np.full(len(chunk), len(rules))
            yield pa.record_batch(
                {
                    "failed": to_list_array(
                        np.array(failed, bool).T.ravel(), list_lengths
                    ),
                    "seconds": to_list_array(
                        np.tile(seconds, len(chunk)), list_lengths
                    ),
                }
            )

    text_df = select_id_and_text(docs)
    sample_df = text_df.sample(min(1.0, sample_rows / max(text_df.count(), 1)), seed=0)
    seconds_per_rule = F.array(
        *(F.sum(F.col("seconds")[rule_idx]) for rule_idx in range(len(rules)))
    )
    outcomes = (
        sample_df.mapInArrow(
            profile_batches, "failed array<boolean>, seconds array<double>"
        )
        .groupBy("failed")
        .agg(F.count("*").alias("rows"), seconds_per_rule.alias("seconds"))
        .collect()
    )
    shape = len(outcomes), len(rules)
    return RuleProfile(
        seconds=np.array([row.seconds for row in outcomes], float)
        .reshape(shape)
        .sum(axis=0),
        failed=np.array([row.failed for row in outcomes], bool).reshape(shape),
        rows=np.array([row.rows for row in outcomes], np.int64),
    )


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile
) -> list[QualityRule]:
    """Greedily order rules by rejections per second on the sample rows not yet rejected.

    Rejection counts are smoothed by adding 0.5, so rules that reject nothing are ordered by cost.
    """
    pending = list(range(len(rules)))
    remaining_counts = profile.rows
    ordered = []
    while pending:
        rejections_per_second = (remaining_counts @ profile.failed + 0.5) / np.maximum(
            profile.seconds, 1e-9
        )
        best_idx = max(pending, key=rejections_per_second.__getitem__)
        pending.remove(best_idx)
        ordered.append(rules[best_idx])
        remaining_counts = remaining_counts * ~profile.failed[:, best_idx]
    return ordered


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order, in one pass and without a shuffle."""
    rule_names = [rule.name for rule in rules]

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            signals = _compute_signals(chunk, report)
            result = {"doc_id": chunk["doc_id"], **signals}
            remaining_rows = np.arange(len(chunk))
            failed_rule_idx = np.full(len(chunk), len(rules))
            for rule_idx, rule in enumerate(rules):
                rejected = rule.rejects(signals)
                failed_rule_idx[remaining_rows[rejected]] = rule_idx
                if rejected.all():
                    break
                if rejected.any():
                    remaining_rows = remaining_rows[~rejected]
                    signals = signals.select(~rejected)
            result["kept"] = failed_rule_idx == len(rules)
            result["rejected_by"] = pa.array([*rule_names, None], pa.string()).take(
                failed_rule_idx
            )
            yield pa.record_batch(result)

    signal_fields = "".join(f"{name} long, " for name in report)
    schema = f"doc_id long, {signal_fields}kept boolean, rejected_by string"
    return select_id_and_text(docs).mapInArrow(evaluate_batches, schema)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the signals in ``report``, ``kept`` and ``rejected_by`` per input row.

    ``rejected_by`` is the first rule in the cascade that rejects the text, or null. Null text is
    treated as empty, so it has too few words. Each row is evaluated independently on its full text,
    regardless of its id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    profile = profile_rules(docs, rules, report, sample_rows)
    return run_cascade(docs, order_rules(rules, profile), report)
