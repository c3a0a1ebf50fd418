"""Utilities shared by the two classifiers: bounded label sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 100_000


def sample_labels(labels: DataFrame, name: str, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` rows of ``doc_id`` and ``label``, deterministically by id hash.

    Drops rows with a null id or whose ``name`` column is neither 0 nor 1, as well as ids with
    conflicting labels. Repeated identical labels for an id are deduplicated.
    """
    label = F.col(name).cast("double")
    valid = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    by_id = valid.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    consistent = by_id.agg(F.avg(label).alias("label")).filter("label IN (0, 1)")
    sampled = consistent.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return sampled.withColumn("label", F.col("label").cast("int"))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a binomial logistic regression and return its intercept and weights.

    Each row of ``features`` has ``positives`` successes out of ``totals`` trials. Damped Newton
    steps minimise the log loss plus a ridge ``penalty``. The intercept is also lightly regularised,
    so that empty or single-class input still gives a finite result.
    """
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.array([0.01, *[penalty] * features.shape[1]])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(len(ridge))
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (totals * probs - positives) + ridge * weights
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return float(weights[0]), weights[1:]
