"""Ridge logistic regression for several models at once, such as folds or imputations.

MLlib fits one model at a time, in dozens of passes, and gives no covariance under a penalty. Here
all models share about six passes. The intercept comes first and isn't penalized.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, expr, lit, pmod

from wardspan.models.newton import Derivatives, Fit, linear_predictor, maximize
from wardspan.sources.scratch import working_copy

FOLDS = 5
# Intercept magnitude for a model with a single outcome class, whose true MLE is infinite.
_MAX_LOG_ODDS = 60.0


def predict_probability(
    terms: Sequence[str], coefficients: np.ndarray, model_expr: str = "0"
) -> Column:
    """Return the fitted probability for the model indexed by ``model_expr`` (column or literal)."""
    return expr(
        f"1 / (1 + exp(-({linear_predictor(['1', *terms], coefficients, model_expr)})))"
    )


def aggregate_binomial_cells(
    df: DataFrame,
    terms: Sequence[str],
    outcome: str,
    model_expr: str = "0",
    weight_expr: str = "1",
) -> DataFrame:
    """Aggregate rows by model and term values into weighted ``trials`` and ``events`` counts."""
    return df.groupBy(expr(f"CAST({model_expr} AS int) AS model"), *terms).agg(
        expr(f"sum(CAST({weight_expr} AS double)) AS trials"),
        expr(f"sum(CAST({outcome} AS double) * {weight_expr}) AS events"),
    )


def logistic_derivatives(
    cells: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> tuple[Derivatives, np.ndarray]:
    """Compute each model's derivatives and the gradient of its intercept's Fisher information."""
    design_terms = ["1D", *terms]
    scored = cells.selectExpr(
        "*",
        f"{linear_predictor(design_terms, coefficients)} AS eta",
        "1 / (1 + exp(-eta)) AS p",
        "1 / (1 + exp(eta)) AS q",
        "events * eta - trials * (greatest(eta, 0) + log1p(exp(-abs(eta)))) AS likelihood",
        "events * q - (trials - events) * p AS residual",
        "trials * p * q AS curvature",
    )
    information_row = ", ".join(
        f"sum(term * curvature * {other_term})" for other_term in design_terms
    )
    # One row per term keeps the aggregate narrow enough for whole-stage codegen.
    term_rows = (
        scored.selectExpr(
            "*", f"posexplode(array({', '.join(design_terms)})) AS (place, term)"
        )
        .groupBy("model", "place")
        .agg(
            expr("sum(likelihood)"),
            expr("sum(term * residual)"),
            expr("sum(term * curvature * (q - p))"),
            expr(f"array({information_row})"),
        )
        .collect()
    )
    stats = np.zeros((*coefficients.shape, 3 + len(design_terms)))
    for (
        model_idx,
        term_idx,
        log_likelihood,
        gradient,
        information_gradient,
        information,
    ) in term_rows:
        stats[model_idx, term_idx] = (
            log_likelihood,
            gradient,
            information_gradient,
            *information,
        )
    return Derivatives(stats[:, 0, 0], stats[:, :, 1], stats[:, :, 3:]), stats[:, :, 2]


def log_odds(events: float, trials: float) -> float:
    """Return the log odds of an event, capped at a finite value if the event rate is 0 or 1."""
    if events <= 0 or events >= trials:
        return _MAX_LOG_ODDS if events > 0 else -_MAX_LOG_ODDS
    return float(np.log(events / (trials - events)))


def fit_logistic(
    df: DataFrame,
    terms: Sequence[str],
    outcome: str,
    model_expr: str = "0",
    n_models: int = 1,
    weight_expr: str = "1",
) -> Fit:
    """Fit logistic models with an L2 penalty of half the sum of squared ``terms`` coefficients.

    ``model_expr`` assigns each row to one of ``n_models`` models, indexed from 0. A model
    without rows gets zero coefficients and so predicts 0.5.
    """
    with working_copy(
        aggregate_binomial_cells(df, terms, outcome, model_expr, weight_expr)
    ) as cells:
        return _fit_cells(cells, terms, n_models)


def _fit_cells(cells: DataFrame, terms: Sequence[str], n_models: int) -> Fit:
    initial_coefficients = np.zeros((n_models, 1 + len(terms)))
    for model_idx, events, trials in (
        cells.groupBy("model").sum("events", "trials").collect()
    ):
        initial_coefficients[model_idx, 0] = log_odds(events, trials)
    ridge = np.array([0.0] + [1.0] * len(terms))
    return maximize(
        lambda coefficients: logistic_derivatives(cells, terms, coefficients)[0],
        initial_coefficients,
        ridge,
    )


def clustered_covariance(
    df: DataFrame,
    terms: Sequence[str],
    outcome: str,
    fit: Fit,
    model_col: str,
    weight_col: str,
) -> np.ndarray:
    """Compute a fit's sandwich covariance, accounting for weights and clustering by patient."""
    n_coefficients = 1 + len(terms)
    residual = (
        col(outcome) - predict_probability(terms, fit.coefficients, model_col)
    ) * col(weight_col)
    scores_sql = ", ".join(f"sum(residual * {term})" for term in ["1", *terms])
    products_sql = ", ".join(
        f"sum(score * scores[{term_idx}])" for term_idx in range(n_coefficients)
    )
    term_rows = (
        df.withColumn("residual", residual)
        .groupBy(model_col, "person_id")
        .agg(expr(f"array({scores_sql}) AS scores"))
        .selectExpr("*", "posexplode(scores) AS (place, score)")
        .groupBy(model_col, "place")
        .agg(expr(f"array({products_sql})"))
        .collect()
    )
    score_covariance = np.zeros(fit.covariance.shape)
    for model_idx, term_idx, totals in term_rows:
        score_covariance[model_idx, term_idx] = totals
    return fit.covariance @ score_covariance @ fit.covariance


def with_out_of_fold_predictions(
    df: DataFrame, terms: Sequence[str], outcome: str, output_col: str
) -> DataFrame:
    """Add each row's ``fold`` and, as ``output_col``, its out-of-fold predicted probability.

    Folds are grouped by patient, so no model is trained on any row of a patient it scores.
    """
    with_folds = df.withColumn("fold", pmod("person_id", lit(FOLDS)).cast("int"))
    other_folds = explode(array_remove(lit(list(range(FOLDS))), col("model")))
    with working_copy(
        aggregate_binomial_cells(with_folds, terms, outcome, "fold")
    ) as cells:
        fit = _fit_cells(cells.withColumn("model", other_folds), terms, FOLDS)
    return with_folds.withColumn(
        output_col, predict_probability(terms, fit.coefficients, "fold")
    )
