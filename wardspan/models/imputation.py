"""Estimate the effect of first-day glucose on mortality, including stays with missing glucose.

The final cohort drops these stays, which biases the estimate if, say, the sickest patients die
before their first test. Multiple imputation fills in the missing values repeatedly, fits the
outcome model to each imputed cohort, and pools the fits by Rubin's rules. It assumes that glucose
is missing at random (MAR) given the other terms and the outcome.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit, when

from wardspan.cohort.assembly import RISK_TERMS
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import glucose_qc_flag
from wardspan.functions.numbers import indicator, seeded_uniform
from wardspan.models.logistic import fit_logistic, predict_probability
from wardspan.models.newton import Z_95
from wardspan.operators.frames import small_frame

GLUCOSE_TERMS = ("hypoglycemic", "hyperglycemic")
# Omitting the outcome from the imputation model would bias the effect towards the null.
_PREDICTORS = (
    *(term for term in RISK_TERMS if term not in GLUCOSE_TERMS),
    "insulin",
    "status",
)
_REPORT_SCHEMA = (
    "term string, odds_ratio double, ci_low double, ci_high double, std_error double,"
    " missing_information double, complete_case_odds_ratio double, persons bigint, imputed bigint"
)


def imputed_glucose_effect(
    stays: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
    n_imputations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Estimate the adjusted odds ratios of death for low and high glucose relative to normal.

    ``stays`` comes from ``build_index_stays``; missing and implausible glucose are both imputed.
    Each pooled estimate is reported with the fraction of its variance due to missing data and the
    complete-case estimate. Returns an empty DataFrame if no stay has a valid measurement.
    """
    if n_imputations < 2:
        raise ValueError("Pooling needs at least two imputations")
    stays = stays.withColumn(
        "measured", glucose_qc_flag(col("twa_glucose"), config) == "Valid"
    )
    n_persons, n_missing = stays.agg(count("*"), count_if(~col("measured"))).first()
    if n_persons == n_missing:
        return small_frame(stays.sparkSession, [], _REPORT_SCHEMA)
    imputed = _impute_cohorts(stays, n_imputations, seed)
    complete_cases = stays.filter("measured").withColumn(
        "imputation", lit(n_imputations)
    )
    cohorts = imputed.unionByName(complete_cases)
    fit = fit_logistic(cohorts, RISK_TERMS, "status", "imputation", n_imputations + 1)
    report_rows = []
    for term in GLUCOSE_TERMS:
        term_idx = 1 + RISK_TERMS.index(term)
        pooled = _pool_estimates(
            fit.coefficients[:-1, term_idx], fit.variances[:-1, term_idx]
        )
        report_rows.append(
            (
                term,
                *pooled,
                np.exp(fit.coefficients[-1, term_idx]),
                n_persons,
                n_missing,
            )
        )
    return small_frame(stays.sparkSession, report_rows, _REPORT_SCHEMA)


def _impute_cohorts(stays: DataFrame, n_imputations: int, seed: int) -> DataFrame:
    """Return one copy of the stays per ``imputation``, with missing glucose categories sampled.

    The category is sampled in two stages: high or not, and if not, low or normal. Each copy uses
    its own draw of both models' coefficients, propagating their uncertainty to the pooled variance.
    """
    stage_labels = explode(create_map(lit(0), "hyperglycemic", lit(1), "hypoglycemic"))
    model_input = (
        stays.filter("measured")
        .select("*", stage_labels.alias("question", "answer"))
        .filter("question = 0 OR hyperglycemic = 0")
    )
    fit = fit_logistic(model_input, _PREDICTORS, "answer", "question", 2)
    rng = np.random.default_rng(seed)
    is_high, is_low = (
        seeded_uniform(lit(seed), lit(stage), col("person_id"), col("imputation"))
        < predict_probability(
            _PREDICTORS,
            _sample_multivariate_normal(rng, *stage_fit, n_imputations),
            "imputation",
        )
        for stage, stage_fit in enumerate(zip(*fit))
    )
    draws = {"hyperglycemic": is_high, "hypoglycemic": ~is_high & is_low}
    return stays.withColumn(
        "imputation", explode(lit(list(range(n_imputations))))
    ).withColumns(
        {
            term: when(col("measured"), col(term)).otherwise(indicator(draw))
            for term, draw in draws.items()
        }
    )


def _sample_multivariate_normal(
    rng: np.random.Generator, mean: np.ndarray, covariance: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample a multivariate normal using the symmetric square root of the covariance.

    Unlike other factorizations, the symmetric root is unique and stable.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    covariance_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(min=0)) @ eigenvectors.T
    return mean + rng.standard_normal((n_samples, len(mean))) @ covariance_sqrt


def _pool_estimates(estimates: np.ndarray, variances: np.ndarray) -> tuple[float, ...]:
    """Pool log odds ratios using Rubin's rules.

    Returns the odds ratio, its 95% confidence bounds, the standard error on the log scale and the
    fraction of variance due to imputation.
    """
    between_variance = (1 + 1 / len(estimates)) * estimates.var(ddof=1)
    total_variance = variances.mean() + between_variance
    missing_info = between_variance / total_variance
    # First-order approximation of the t quantile for (m - 1) / missing_info**2 degrees of freedom.
    t_quantile = Z_95 + (Z_95**3 + Z_95) / 4 * missing_info**2 / (len(estimates) - 1)
    odds_ratios = np.exp(
        estimates.mean() + t_quantile * np.sqrt(total_variance) * np.array([0, -1, 1])
    )
    return (*odds_ratios, np.sqrt(total_variance), missing_info)
