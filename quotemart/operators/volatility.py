"""Volatility models trained on price bars.

Each model is fitted to a summary whose size does not depend on the number of bars: a histogram
for the regimes, a moment matrix for the forecast. Spark computes the summary and applies the
model, so a fit takes one pass and needs no random initialization.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.exact import TICKS_PER_UNIT, sum_ticks
from quotemart.operators.indicators import (
    TRADING_DAYS_PER_MONTH,
    symbol_window,
    with_indicators,
)
from quotemart.storage.scratch import materialize

_INITIAL_BIN_WIDTH = 2.0**-7
_MIN_BIN_WIDTH = 2.0**-55
_BIN_REFINEMENT_FACTOR = 2.0**-4
# At or below this ratio of within-bin to clustering cost, the cost is at most 1.17 times optimal.
_MAX_WITHIN_BIN_COST_RATIO = 0.005


@dataclass(frozen=True)
class _Histogram:
    count: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, value: Column, bin_width: float) -> _Histogram:
        # Average as decimal so the result does not depend on task completion order.
        mean = F.avg(value.cast("decimal(18,15)")).cast("double")
        bins_df = df.groupBy(F.floor(value / bin_width)).agg(
            F.count("*"), mean, F.min(value), F.max(value)
        )
        _, count, mean, low, high = (
            np.array(sorted(bins_df.collect()), dtype=float).reshape(-1, 5).T
        )
        return cls(count, mean.clip(low, high), low, high)

    def best_runs(self, num_clusters: int) -> list[slice]:
        """Split the bins into contiguous clusters that minimize the within-cluster sum of squares."""
        num_bins = len(self.count)
        cost = np.full((num_clusters + 1, num_bins + 1), np.inf)
        cost[0, 0] = 0.0
        best_start = np.zeros((num_clusters + 1, num_bins + 1), dtype=int)
        for end in range(1, num_bins + 1):
            count, offset = self.count[:end], self.mean[:end] - self.mean[end - 1]
            n, sums, square_sums = (
                np.cumsum((count * offset**k)[::-1])[::-1] for k in range(3)
            )
            candidate_costs = cost[:-1, :end] + (square_sums - sums * sums / n)
            best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
                axis=1
            ), candidate_costs.min(axis=1)
        boundaries = [num_bins]
        for cluster in range(min(num_clusters, num_bins), 0, -1):
            boundaries.insert(0, best_start[cluster, boundaries[0]])
        return [slice(*bounds) for bounds in pairwise(boundaries)]

    def centre(self, cluster: slice) -> float:
        means = self.mean[cluster]
        return float(
            np.average(means, weights=self.count[cluster]).clip(means[0], means[-1])
        )


def fit_kmeans_centroids(
    df: DataFrame, value: Column, num_clusters: int
) -> list[float]:
    """Return the k-means centroids of ``value`` in ascending order.

    Absolute values must be below 1000. Fewer than ``num_clusters`` centroids are returned if there
    are too few distinct values.

    One-dimensional k-means can be solved exactly on a histogram. The bins are narrowed until the
    within-bin cost is negligible relative to the clustering cost.
    """
    bin_width = _INITIAL_BIN_WIDTH
    while True:
        hist = _Histogram.of(df, value, bin_width)
        clusters = hist.best_runs(num_clusters)
        cost = sum(
            hist.count[cluster] @ (hist.mean[cluster] - hist.centre(cluster)) ** 2
            for cluster in clusters
        )
        within_bin_cost_bound = hist.count @ (hist.high - hist.low) ** 2 / 4
        if (
            within_bin_cost_bound <= _MAX_WITHIN_BIN_COST_RATIO * cost
            or bin_width <= _MIN_BIN_WIDTH
        ):
            return [hist.centre(cluster) for cluster in clusters]
        bin_width *= _BIN_REFINEMENT_FACTOR


def volatility_regimes(bars: DataFrame, num_regimes: int = 3) -> DataFrame:
    """Cluster each symbol's quarters into market-wide log volatility regimes; 1 is the lowest."""
    trade_date = F.col("trade_date")
    avg_volatility = F.try_divide(
        sum_ticks("volatility_20").cast("double"),
        F.count("volatility_20") * TICKS_PER_UNIT,
    )
    quarterly_df = (
        with_indicators(bars)
        .groupBy(
            "symbol",
            F.year(trade_date).alias("year_num"),
            F.quarter(trade_date).alias("quarter_num"),
        )
        .agg(avg_volatility.alias("avg_volatility"))
        .filter(F.col("avg_volatility") > 0)
    )
    quarterly_df = materialize(quarterly_df, "quarterly-volatility")
    log_volatility = F.ln("avg_volatility")
    centroids = fit_kmeans_centroids(quarterly_df, log_volatility, num_regimes)
    above_boundary_flags = (
        (log_volatility > (low + high) / 2).cast("int")
        for low, high in pairwise(centroids)
    )
    centroid = F.try_element_at(F.lit(centroids).cast("array<double>"), F.col("regime"))
    return quarterly_df.withColumn(
        "regime", sum(above_boundary_flags, F.lit(1))
    ).withColumn("centre", centroid)


def _forecast_features() -> dict[str, Column]:
    """Return the forecast features, using only the current and earlier bars.

    Weekly, monthly and expanding means of log-scaled absolute returns distinguish sustained
    volatility from a one-off jump, such as a stock split, that inflates the standard deviation.
    """
    log_volatility = F.log1p("volatility_20")
    log_abs_return = F.log1p(F.abs("daily_return_pct"))
    window = symbol_window()
    return {
        "level": log_volatility,
        "week_move": F.avg(log_abs_return).over(window.rowsBetween(-4, 0)),
        "month_move": F.avg(log_abs_return).over(
            window.rowsBetween(1 - TRADING_DAYS_PER_MONTH, 0)
        ),
        "usual_move": F.avg(log_abs_return).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }


def fit_linear_regression(
    df: DataFrame, features: list[Column], target: Column
) -> Column | None:
    """Fit a least-squares model and return its prediction column, or ``None`` if ``df`` is empty."""
    terms = [F.lit(1.0), *features]
    moment_aggs = (F.avg(left * right) for left in terms for right in (*terms, target))
    moments = df.agg(F.array(*moment_aggs)).first()[0]
    if moments[0] is None:
        return None
    normal_equations = np.array(moments).reshape(len(terms), -1)
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )[0]
    return sum(term * round(float(weight), 9) for term, weight in zip(terms, weights))


def volatility_forecast(
    bars: DataFrame, cutoff: date, horizon: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Return forecast and actual volatility ``horizon`` bars ahead, for bars on or after ``cutoff``.

    The model is linear in ``ln(1 + volatility)`` and is trained only on labels known before
    ``cutoff``. With no training data, the forecast falls back to the current volatility.
    """
    features = _forecast_features()
    label_cols = {
        "actual": F.lead("volatility_20", horizon).over(symbol_window()),
        "known_on": F.lead("trade_date", horizon).over(symbol_window()),
    }
    samples_df = (
        with_indicators(bars)
        .withColumns(features | label_cols)
        .select("symbol", "trade_date", "volatility_20", *label_cols, *features)
        .dropna(subset=["volatility_20", "actual"])
        .fillna(0.0, subset=list(features))
    )
    samples_df = materialize(samples_df, "volatility-samples")
    train_df = samples_df.filter(F.col("known_on") < cutoff)
    prediction = fit_linear_regression(
        train_df, [F.col(name) for name in features], F.log1p("actual")
    )
    forecast = F.col("volatility_20")
    if prediction is not None:
        # The upper bound is only there to prevent overflow in expm1.
        forecast = F.expm1(F.least(F.greatest(prediction, F.lit(0.0)), F.lit(700.0)))
    return samples_df.filter(F.col("trade_date") >= cutoff).select(
        "symbol", "trade_date", "volatility_20", "actual", forecast.alias("forecast")
    )
