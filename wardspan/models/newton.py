"""Maximize penalized likelihoods whose derivatives come from Spark aggregations."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Z_95 = 1.959963984540054

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7
_MAX_STEP_SIZE = 5.0
# Floating-point sums vary slightly between runs, so round estimates well above that noise.
_DECIMALS = 10


class Derivatives(NamedTuple):
    """The log likelihood, its gradient and its negated Hessian, stacked over several models."""

    value: np.ndarray
    gradient: np.ndarray
    information: np.ndarray


class Fit(NamedTuple):
    """The coefficients (model, term) and their covariance (model, term, term)."""

    coefficients: np.ndarray
    covariance: np.ndarray

    @property
    def variances(self) -> np.ndarray:
        """The variance of each coefficient (model, term)."""
        return np.diagonal(self.covariance, axis1=1, axis2=2)


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit fails to converge."""


def array_literal(values: np.ndarray) -> str:
    """Format ``values`` as a flat SQL array of doubles."""
    return f"array({', '.join(f'{float(value)!r}D' for value in np.ravel(values))})"


def linear_predictor(
    terms: Sequence[str], coefficients: np.ndarray, model_expr: str = "model"
) -> str:
    """Build SQL for the dot product of ``terms`` and row ``model_expr`` of ``coefficients``.

    Looking coefficients up in an array keeps them out of the generated code, so Spark compiles
    it once instead of on every iteration.
    """
    coefficients_sql = array_literal(coefficients)
    return " + ".join(
        f"{coefficients_sql}[{model_expr} * {len(terms)} + {term_idx}] * {term}"
        for term_idx, term in enumerate(terms)
    )


def maximize(
    evaluate: Callable[[np.ndarray], Derivatives],
    initial_coefficients: np.ndarray,
    ridge: np.ndarray,
) -> Fit:
    """Maximize each model's log likelihood minus ``sum(ridge * coefficient**2) / 2``.

    Uses Newton's method. All models share each call to ``evaluate``, and so each pass over the
    data. They are otherwise independent: a converged model is no longer updated, and one that
    overshoots halves its step.
    """
    coefficients = initial_coefficients.astype(float)
    step = np.zeros(initial_coefficients.shape)
    best_objective = np.full(len(initial_coefficients), -np.inf)
    covariance = np.zeros((*initial_coefficients.shape, initial_coefficients.shape[1]))
    active_models = set(range(len(initial_coefficients)))
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        derivatives = evaluate(candidate)
        for model in sorted(active_models):
            objective = derivatives.value[model] - ridge @ candidate[model] ** 2 / 2
            if not objective >= best_objective[model] - 1e-12 * abs(
                best_objective[model]
            ):
                step[model] /= 2
                continue
            coefficients[model], best_objective[model] = candidate[model], objective
            covariance[model] = np.linalg.pinv(
                derivatives.information[model] + np.diag(ridge)
            )
            newton_step = covariance[model] @ (
                derivatives.gradient[model] - ridge * candidate[model]
            )
            step_size = np.abs(newton_step).max()
            step[model] = newton_step / max(step_size / _MAX_STEP_SIZE, 1)
            if step_size < _STEP_TOLERANCE or objective > -1e-12:
                active_models.remove(model)
        if not active_models:
            return Fit((coefficients + step).round(_DECIMALS), covariance)
    raise ConvergenceError(f"No maximum was found in {_MAX_ITERATIONS} passes")
