"""A document quality classifier with empirical Bayes priors for host and path.

A logistic regression on text features estimates each document's probability of being high quality.
Averaging those probabilities gives a global rate, a rate per host and a rate per path within a
host. Each rate is shrunk towards its parent by a beta prior whose strength is estimated from the
between-host or between-path variance. A document's posterior combines its text score with the
leave-one-out rate of its path, which avoids double counting and gives a host's only page the global
prior.

The text is scanned once. All later steps aggregate and join a narrow table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import numbers
from quotemart.llm.learning import MAX_LABELS, fit_logistic, sample_labels, sigmoid
from quotemart.llm.screening import split_by_bitmap_filter
from quotemart.llm.signals import LazySignals
from quotemart.llm.texts import TextBatch, column, select_id_and_text, chunk_batches
from quotemart.operators.merge import prepare_skew_join_lookup, null_safe_join
from quotemart.storage.scratch import materialize

# Feature name -> (numerator signal, denominator signal).
RATIO_FEATURES = {
    "symbols": ("n_symbols", "n_words"),
    "sentence_marks": ("n_sentence_marks", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "word_density": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "top_word": ("top_word_count", "n_words"),
    "letterless": ("n_letterless", "n_words"),
}
FEATURES = [*RATIO_FEATURES, "brevity"]

_RIDGE_PENALTY = 0.02
_RATE_MARGIN = 1e-4
_WEAKEST, _STRONGEST = 1.0, 1e9


class TextModel(NamedTuple):
    """A linear model of the text features, with the base-rate log-odds of its training set."""

    intercept: float
    weights: tuple[float, ...]
    base_log_odds: float

    def log_odds(self) -> Column:
        terms = (F.col(name) * weight for name, weight in zip(FEATURES, self.weights))
        return sum(terms, F.lit(self.intercept))


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first directory; null if malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _with_site_keys(
    docs: DataFrame, host: Column | str, path: Column | str, *extra_cols: Column
) -> DataFrame:
    """Add ``host``, ``path`` and a ``text_hash`` that distinguishes rows with the same id."""
    host, path = (column(key) if isinstance(key, str) else key for key in (host, path))
    keys = host.cast("string").alias("host"), path.cast("string").alias("path")
    return select_id_and_text(docs, *keys, *extra_cols).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute features in [0, 1]. Adding 2 to each denominator smooths ratios for short texts."""
    for chunk in chunk_batches(batches):
        signals = LazySignals(TextBatch(chunk["text"]))
        ratios = [
            np.minimum(signals[numerator] / (signals[denominator] + 2), 1)
            for numerator, denominator in RATIO_FEATURES.values()
        ]
        features = np.array([*ratios, 1 / np.log2(signals["n_words"] + 2)], np.float32)
        keys = {name: chunk[name] for name in ("doc_id", "host", "path", "text_hash")}
        yield pa.record_batch(
            {**keys, "n_words": signals["n_words"], **dict(zip(FEATURES, features))}
        )


def _fit_text_model(
    features_df: DataFrame, labels: DataFrame, max_labels: int
) -> TextModel:
    non_blank = features_df.filter("n_words > 0")
    matched_labels = labels.join(non_blank.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(sample_labels(matched_labels, "quality", max_labels))
    examples = (
        non_blank.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(*(F.max(name).alias(name) for name in FEATURES))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = numbers(examples["label"]).astype(float)
    if not 0 < targets.sum() < len(targets):
        return TextModel(0.0, (0.0,) * len(FEATURES), 0.0)
    features = np.column_stack([numbers(examples[name]) for name in FEATURES]).astype(
        float
    )
    means = features.mean(axis=0)
    intercept, weights = fit_logistic(
        features - means, targets, np.ones(len(targets)), _RIDGE_PENALTY
    )
    base_log_odds = math.log(targets.sum() / (len(targets) - targets.sum()))
    return TextModel(
        float(intercept - means @ weights), tuple(weights.tolist()), base_log_odds
    )


def _prior_strength(rate: float, variance: float) -> float:
    """Return the pseudo-count of a beta distribution with mean ``rate`` and given ``variance``."""
    strength = rate * (1 - rate) / variance - 1 if variance > 0 else _STRONGEST
    return min(max(strength, _WEAKEST), _STRONGEST)


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the prior strengths for hosts and paths.

    Uses method-of-moments estimates from a nested ANOVA with unequal group sizes.
    """
    n = F.col("host_n").cast("double")
    score_sum = F.col("host_good")
    sums = host_stats.agg(
        F.count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum(n).alias("n"),
        F.sum(score_sum).alias("good"),
        F.sum(score_sum * score_sum / n).alias("by_host"),
        F.sum("by_path").alias("by_path"),
        F.sum(n * n).alias("host_squares"),
        F.sum("path_squares").alias("path_squares"),
        F.sum(F.col("path_squares") / n).alias("nested"),
    ).first()
    if not sums.hosts:
        return 0.5, _STRONGEST, _STRONGEST
    rate = sums.good / sums.n
    between_path_var = 0.0
    between_host_var = 0.0
    within_var = (sums.good - sums.by_path + rate * (1 - rate)) / (
        sums.n - sums.paths + 1
    )
    if sums.paths > sums.hosts:
        excess = sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var
        between_path_var = max(excess / (sums.n - sums.nested), 0.0)
    if sums.hosts > 1:
        excess = sums.by_host - sums.good * rate - (sums.hosts - 1) * within_var
        excess -= (sums.nested - sums.path_squares / sums.n) * between_path_var
        between_host_var = excess / (sums.n - sums.host_squares / sums.n)
    return (
        rate,
        _prior_strength(rate, between_host_var),
        _prior_strength(rate, between_path_var),
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with ``host``, ``path`` and ``text_score``.

    ``host_prior`` is the posterior quality rate over the host's other paths. It serves as the prior
    for ``path_prior``, the posterior rate over the path's other rows. Rows with a null host are not
    pooled and get the global rate; a null path is treated like any other path.
    """
    path_stats = scored.groupBy("host", "path").agg(
        F.count("*").alias("path_n"), F.sum("text_score").alias("path_good")
    )
    path_stats = materialize(path_stats, "paths")
    n = F.col("path_n").cast("double")
    score_sum = F.col("path_good")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"),
        F.sum(score_sum).alias("host_good"),
        F.count("*").alias("paths"),
        F.sum(score_sum * score_sum / n).alias("by_path"),
        F.sum(n * n).alias("path_squares"),
    )
    rate, host_strength, path_strength = _estimate_priors(host_stats)

    # The path prior strength bounds the effective sample size any one path contributes to its host.
    weight = (path_strength + 1) / (path_strength + n)
    weighted_host_stats = path_stats.groupBy("host").agg(
        F.sum(weight * n).alias("host_n"), F.sum(weight * score_sum).alias("host_good")
    )
    host_weight = F.col("host_n") - weight * n + host_strength
    host_prior = (
        F.col("host_good") - weight * score_sum + host_strength * rate
    ) / host_weight
    # A path's prior variance combines uncertainty in the host rate with the between-path variance.
    strength = host_weight * path_strength / (host_weight + path_strength + 1)
    site_priors = path_stats.join(
        prepare_skew_join_lookup(weighted_host_stats), "host"
    ).select(
        *path_stats.columns, host_prior.alias("host_prior"), strength.alias("strength")
    )
    leave_one_out_sum = score_sum - F.col("text_score")
    prior_sum = F.col("strength") * F.col("host_prior")
    path_prior = (leave_one_out_sum + prior_sum) / (n - 1 + F.col("strength"))
    return null_safe_join(
        scored, materialize(site_priors, "sites"), ["host", "path"], "left"
    ).select(
        *scored.columns,
        F.coalesce("host_prior", F.lit(rate)).alias("host_prior"),
        F.coalesce(path_prior, F.lit(rate)).alias("path_prior"),
    )


def _score_documents(
    keyed_docs: DataFrame, labels: DataFrame, threshold: float, max_labels: int
) -> DataFrame:
    key_schema = "doc_id long, host string, path string, text_hash long, n_words long"
    schema = ", ".join([key_schema, *(f"{name} float" for name in FEATURES)])
    features_df = materialize(
        keyed_docs.mapInArrow(_extract_features, schema), "features"
    )
    model = _fit_text_model(features_df, labels, max_labels)

    non_blank = (
        features_df.filter("n_words > 0")
        .withColumn("log_odds", model.log_odds())
        .drop(*FEATURES)
    )
    with_priors = with_site_priors(
        non_blank.withColumn("text_score", sigmoid(F.col("log_odds")))
    )
    prior = F.least(
        F.greatest("path_prior", F.lit(_RATE_MARGIN)), F.lit(1 - _RATE_MARGIN)
    )
    posterior = sigmoid(
        F.col("log_odds") - model.base_log_odds + F.log(prior / (1 - prior))
    )
    scored = with_priors.withColumns(
        {"score": posterior, "kept": F.round(posterior, 9) >= threshold}
    )
    blank_defaults = {
        "text_score": F.lit(0.0),
        "score": F.lit(0.0),
        "kept": F.lit(False),
    }
    blank = (
        features_df.filter("n_words = 0").drop(*FEATURES).withColumns(blank_defaults)
    )
    return scored.unionByName(blank, allowMissingColumns=True)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Score every row of ``docs``, training on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``, ``host``, ``path``, ``text_score``, ``host_prior``, ``path_prior``, the
    posterior ``score``, and ``kept``, which is true if the score is at least ``threshold``. The
    regression is fitted on at most ``max_labels`` labelled documents, while the rates are computed
    over all non-blank documents.

    A null or blank text scores 0, has null priors and is not kept. If the labels do not include
    both classes, no model is fitted and every non-blank text scores 0.5. Rows with a null or
    duplicate id are scored normally. Other columns are ignored.
    """
    predictions = _score_documents(
        _with_site_keys(docs, host, path), labels, threshold, max_labels
    )
    return predictions.select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`classify_quality` keeps, preserving all columns."""
    join_keys = ["doc_id", "text_hash", "host", "path"]
    rows = _with_site_keys(
        docs, host, path, F.struct(*map(column, docs.columns)).alias("row")
    )
    predictions = _score_documents(rows.drop("row"), labels, threshold, max_labels)
    rejected = materialize(
        predictions.filter(~F.col("kept")).select(*join_keys), "rejected"
    )
    accepted, maybe_rejected = split_by_bitmap_filter(rows, rejected)
    return accepted.union(
        null_safe_join(maybe_rejected, rejected, join_keys, "left_anti")
    ).select("row.*")
