"""Estimate each site's cutoff between ward and intensive monitoring from its bimodal rates."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, log, var_pop

from wardspan.models.newton import linear_predictor
from wardspan.operators.frames import small_frame
from wardspan.reports.thresholds import RATE
from wardspan.sources.scratch import working_copy

MIN_RATE_COUNT = 20
MIN_VARIANCE = 0.01


class _Mixtures(NamedTuple):
    """Per-site Gaussian mixtures with tied variance; ``weights`` and ``means`` are (site, 2)."""

    weights: np.ndarray
    means: np.ndarray
    variance: np.ndarray

    def log_odds_line(self) -> np.ndarray:
        """Return the intercept and slope of the second component's posterior log odds."""
        slope = (self.means[:, 1] - self.means[:, 0]) / self.variance
        prior_log_odds = np.log(self.weights[:, 1] / self.weights[:, 0])
        return np.column_stack(
            [prior_log_odds - slope * self.means.mean(axis=1), slope]
        )


def site_rate_mixture(markers: DataFrame, n_iterations: int = 50) -> DataFrame:
    """Estimate each site's typical low and high rates, intensive share and cutoff rate.

    A two-component Gaussian mixture with tied variance is fitted to the log of the positive rates
    by expectation-maximization. Each iteration runs one aggregation for all sites. A site with
    fewer than ``MIN_RATE_COUNT`` rates, or with only one distinct value, gets nulls.
    """
    log_rates = markers.select("src_name", log(RATE).alias("x"))
    moments = log_rates.groupBy("src_name").agg(
        count("x").alias("n"),
        avg("x").alias("mean"),
        var_pop("x").alias("variance"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    sites = sorted(moments.collect())
    eligible_sites = [
        site for site in sites if site.n >= MIN_RATE_COUNT and site.varies
    ]
    estimates = (
        _summarize_mixtures(_fit_mixtures(log_rates, eligible_sites, n_iterations))
        if eligible_sites
        else []
    )
    by_site = {
        site.src_name: estimate for site, estimate in zip(eligible_sites, estimates)
    }
    return small_frame(
        markers.sparkSession,
        [
            (site.src_name, site.n, *by_site.get(site.src_name, [None] * 4))
            for site in sites
        ],
        "src_name int, n bigint, low_rate double, high_rate double,"
        " high_share double, cutoff_rate double",
    )


def _fit_mixtures(
    log_rates: DataFrame, sites: list[Row], n_iterations: int
) -> _Mixtures:
    mean, variance = np.array([(site.mean, site.variance) for site in sites]).T
    mixtures = _Mixtures(
        np.full((len(sites), 2), 0.5),
        mean[:, None] + np.sqrt(variance)[:, None] * [-1, 1],
        np.maximum(variance, MIN_VARIANCE),
    )
    site_idx = (
        array_position(lit([site.src_name for site in sites]), col("src_name")) - 1
    )
    indexed = (
        log_rates.select(site_idx.cast("int").alias("model"), "x")
        .filter("model >= 0")
        .dropna()
    )
    with working_copy(indexed.groupBy("model", "x").count()) as value_counts:
        for _ in range(n_iterations):
            counts, totals = _expectation_step(value_counts, mixtures)
            weights, means = counts / counts.sum(axis=1, keepdims=True), totals / counts
            between_variance = weights.prod(axis=1) * (means[:, 1] - means[:, 0]) ** 2
            mixtures = _Mixtures(
                weights, means, np.maximum(variance - between_variance, MIN_VARIANCE)
            )
    return mixtures


def _expectation_step(
    value_counts: DataFrame, mixtures: _Mixtures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the expected count and sum of the values in each site's two components."""
    responsibilities = value_counts.selectExpr(
        "model",
        f"{linear_predictor(['1', 'x'], mixtures.log_odds_line())} AS log_odds",
        "count / (1 + exp(log_odds)) AS low",
        "count / (1 + exp(-log_odds)) AS high",
        "low * x AS low_total",
        "high * x AS high_total",
    )
    totals = responsibilities.groupBy("model").sum(
        "low", "high", "low_total", "high_total"
    )
    sums = np.array(sorted(totals.collect()))
    return sums[:, 1:3], sums[:, 3:]


def _summarize_mixtures(mixtures: _Mixtures) -> list[tuple]:
    """Return the low rate, high rate, high share and cutoff of each mixture."""
    summaries = []
    for weights, (low, high), (intercept, slope) in zip(
        *mixtures[:2], mixtures.log_odds_line()
    ):
        has_cutoff = slope > 0 and low < -intercept / slope < high
        cutoff = np.exp(-intercept / slope) if has_cutoff else None
        summaries.append((np.exp(low), np.exp(high), weights[1], cutoff))
    return summaries
