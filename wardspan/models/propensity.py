"""Propensity scores for first-day insulin, used to balance the two treatment arms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from wardspan.cohort.assembly import RISK_TERMS
from wardspan.models.logistic import fit_logistic, predict_probability
from wardspan.models.wide_logistic import fitted_probability


def with_propensity(stays: DataFrame, n_features: int = 0) -> DataFrame:
    """Add each index stay's insulin propensity score and untrimmed stabilized IPTW weight.

    If ``n_features`` is nonzero, the model also includes that many binary features, whose active
    indices are listed in each stay's ``features`` column.
    """
    treated_fraction = stays.agg(avg("insulin")).first()[0]
    if treated_fraction in (None, 0, 1):
        observed_treatment = col("insulin").cast("double")
        return stays.withColumns(
            {"propensity": observed_treatment, "stabilized_weight": lit(1.0)}
        )
    if n_features:
        fitted = fitted_probability(
            stays, RISK_TERMS, "features", n_features, "insulin"
        )
    else:
        fitted = predict_probability(
            RISK_TERMS, fit_logistic(stays, RISK_TERMS, "insulin").coefficients
        )
    propensity = col("propensity")
    weight = when(col("insulin") == 1, treated_fraction / propensity).otherwise(
        (1 - treated_fraction) / (1 - propensity)
    )
    return stays.withColumn("propensity", fitted).withColumn(
        "stabilized_weight", weight
    )
