"""Compare mortality across sites, adjusting for case mix and site size."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardspan.cohort.assembly import RISK_TERMS
from wardspan.models.logistic import (
    aggregate_binomial_cells,
    log_odds,
    logistic_derivatives,
)
from wardspan.models.newton import Derivatives, ConvergenceError
from wardspan.operators.frames import small_frame
from wardspan.sources.scratch import working_copy

# Age 65 or more, two or more comorbidities, and vasopressor use.
CASE_MIX_FACTORS = ("age_decades >= 0.5", "comorbidity_score >= 2", "vasopressor = 1")
MAX_SITE_DEVIATION = 2.0

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


def site_standardized_mortality(stays: DataFrame, n_iterations: int = 25) -> DataFrame:
    """Compute each site's mortality after raking its patients to the whole cohort's case mix.

    Patients at a site with the same factor levels share a weight, so Spark aggregates the cohort
    to eight counts per site and only those are raked.
    """
    factors = [expr(factor) for factor in CASE_MIX_FACTORS]
    cell_rows = (
        stays.groupBy("src_name", *factors).agg(F.count("*"), F.sum("status")).collect()
    )
    cells = np.array(sorted(cell_rows), dtype=np.int64).reshape(-1, len(factors) + 3)
    sites = cells[:, 0]
    levels = cells[:, 1:-2]
    patients = cells[:, -2]
    deaths = cells[:, -1]
    targets = [np.bincount(level, patients) / patients.sum() for level in levels.T]
    report = []
    for site in np.unique(sites):
        mask = sites == site
        count = patients[mask]
        weight = np.ones(mask.sum())
        for _ in range(n_iterations):
            for level, target in zip(levels[mask].T, targets):
                marginals = np.bincount(level, weight * count) / (weight @ count)
                weight *= target[level] / marginals[level]
        total = weight @ count
        crude = deaths[mask].sum() / count.sum()
        standardized = weight @ deaths[mask] / total
        effective_size = min(total**2 / (weight**2 @ count), float(count.sum()))
        report.append((site, count.sum(), crude, standardized, effective_size))
    return small_frame(
        stays.sparkSession,
        report,
        "src_name int, persons bigint, crude_mortality double,"
        " standardized_mortality double, effective_persons double",
    )


def site_random_effects_mortality(stays: DataFrame) -> DataFrame:
    """Estimate each site's risk-adjusted mortality odds ratio relative to the network.

    The model is logistic with a normal random intercept per site, integrated out by the Laplace
    approximation. Estimates for smaller sites are shrunk more.
    """
    totals = sorted(
        stays.groupBy("src_name").agg(F.count("*"), F.sum("status")).collect()
    )
    persons, deaths = (sum(site[i] for site in totals) for i in (1, 2))
    effects = np.zeros(len(totals))
    if 0 < deaths < persons:
        site_index = f"array_position(array({', '.join(str(site[0]) for site in totals)}), src_name) - 1"
        with working_copy(
            aggregate_binomial_cells(stays, RISK_TERMS, "status", site_index)
        ) as cells:
            effects = _fit_site_effects(cells, len(totals), log_odds(deaths, persons))
    return small_frame(
        stays.sparkSession,
        [(*site, np.exp(effect)) for site, effect in zip(totals, effects)],
        "src_name int, persons bigint, deaths bigint, odds_ratio double",
    )


def _fit_site_effects(cells: DataFrame, n_sites: int, intercept: float) -> np.ndarray:
    """Fit site effects by maximizing successive quadratic approximations, one data pass each."""
    n_terms = 1 + len(RISK_TERMS)
    estimate = np.r_[intercept, np.zeros(n_terms - 1 + n_sites)]
    step_size, previous_step = 1.0, None
    for _ in range(_MAX_ITERATIONS):
        site_coefs = np.tile(estimate[:n_terms], (n_sites, 1))
        site_coefs[:, 0] += estimate[n_terms:]
        optimum = _QuadraticApproximation(
            site_coefs, *logistic_derivatives(cells, RISK_TERMS, site_coefs)
        ).maximum()
        step = np.r_[optimum.shared, optimum.effects] - estimate
        if np.abs(step).max() < _TOLERANCE:
            return optimum.effects
        if previous_step is not None:
            # Aitken relaxation: with few deaths, full steps would overshoot or converge slowly.
            delta = step - previous_step
            step_size = np.clip(
                -step_size * (previous_step @ delta) / (delta @ delta), 0.25, 2.0
            )
        step_size = min(step_size, 1 / np.abs(step).max())
        previous_step = step
        estimate += step_size * step
    raise ConvergenceError(
        f"The site effects didn't settle in {_MAX_ITERATIONS} passes"
    )


class _Solution(NamedTuple):
    shared: np.ndarray
    effects: np.ndarray
    slope: float


class _QuadraticApproximation:
    """Marginal likelihood based on a second-order expansion of each site's log likelihood."""

    def __init__(
        self,
        coefficients: np.ndarray,
        derivatives: Derivatives,
        curvature_gradient: np.ndarray,
    ):
        self._information = derivatives.information
        self._gradient_at_zero = derivatives.gradient + np.einsum(
            "sjk,sk->sj", derivatives.information, coefficients
        )
        self._curvature_gradient = curvature_gradient

    def solve(self, std_dev: float) -> _Solution:
        """Solve for the shared coefficients and site effects at a given site standard deviation.

        The returned ``slope`` is the objective's derivative with respect to the variance.
        """
        variance = std_dev**2
        coupling = self._information[:, 0]
        score = self._gradient_at_zero[:, 0]
        curvature = coupling[:, 0]
        curvature_slope = self._curvature_gradient[:, 0]
        shrinkage = 1 / (1 + variance * curvature)
        posterior_var = variance * shrinkage
        # Eliminate the site effects, leaving a small linear system in the shared coefficients.
        ridge = np.diag([0.0] + [1.0] * (coupling.shape[1] - 1))
        system = (
            self._information.sum(0) - (coupling.T * posterior_var) @ coupling + ridge
        )
        laplace = (
            posterior_var @ self._curvature_gradient
            - (posterior_var**2 * curvature_slope) @ coupling
        ) / 2
        rhs = (
            self._gradient_at_zero.sum(0) - (posterior_var * score) @ coupling - laplace
        )
        shared = np.linalg.solve(system, rhs)
        residual = (score - coupling @ shared) * shrinkage
        slope = (
            np.sum(
                residual**2
                - (curvature + posterior_var * curvature_slope * residual) * shrinkage
            )
            / 2
        )
        return _Solution(shared, variance * residual, slope)

    def maximum(self) -> _Solution:
        """Solve at the optimal standard deviation, found by grid search followed by bisection."""
        grid = np.linspace(0, MAX_SITE_DEVIATION, 101)
        slopes = np.array([self.solve(std_dev).slope for std_dev in grid])
        gains = np.cumsum((slopes[1:] + slopes[:-1]) / 2 * np.diff(grid**2))
        best_index = int(np.argmax([0.0, *gains]))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if self.solve(middle).slope > 0 else (low, middle)
            )
        return self.solve(low)
