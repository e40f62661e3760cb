"""Model diagnostics: covariate balance after adjustment and risk calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from wardspan.cohort.assembly import RISK_TERMS
from wardspan.functions.numbers import indicator, row_sum
from wardspan.operators.frames import with_presence_flag
from wardspan.operators.quantiles import exact_quantiles


def covariate_balance(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each risk term's crude, weighted and matched standardized mean difference (SMD).

    All three use the pooled standard deviation of the unadjusted arms, so they are comparable.
    An SMD within 0.1 of zero is usually considered balanced.
    """
    matched_ids = pairs.dropna(subset="control_person_id").select(
        explode(array("treated_person_id", "control_person_id")).alias("person_id")
    )
    weights = {
        "crude": lit(1.0),
        "weighted": col("stabilized_weight"),
        "matched": indicator(col("matched")),
    }
    value = col("value")

    def mask_to_arm(insulin: int, column: Column) -> Column:
        return when(col("insulin") == insulin, column)

    def weighted_mean(insulin: int, weight: Column) -> Column:
        return try_divide(
            F.sum(mask_to_arm(insulin, weight * value)),
            F.sum(mask_to_arm(insulin, weight)),
        )

    pooled_variance = (
        var_samp(mask_to_arm(1, value)) + var_samp(mask_to_arm(0, value))
    ) / 2
    pooled_std = when(F.min(value) < F.max(value), sqrt(pooled_variance))
    smd_exprs = (
        try_divide(
            weighted_mean(1, weight) - weighted_mean(0, weight), pooled_std
        ).alias(f"smd_{name}")
        for name, weight in weights.items()
    )
    return (
        with_presence_flag(scored, matched_ids, ["person_id"], "matched")
        .unpivot(
            ["insulin", "stabilized_weight", "matched"],
            list(RISK_TERMS),
            "term",
            "value",
        )
        .groupBy("term")
        .agg(*smd_exprs)
    )


def risk_calibration(scores: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare expected and observed deaths across ``n_bands`` quantile bands of increasing risk.

    Tied risks share a band, so bands can differ in size. Empty bands are omitted.
    """
    probabilities = {f"cut_{band}": band / n_bands for band in range(1, n_bands + 1)}
    cutoffs = (
        exact_quantiles(scores, [], "risk", probabilities)
        .select(*probabilities)
        .first()
    )
    band = 1 + row_sum(indicator(col("risk") > cutoff) for cutoff in cutoffs)
    return scores.groupBy(band.alias("risk_band")).agg(
        count("*").alias("persons"),
        F.min("risk").alias("lowest_risk"),
        F.max("risk").alias("highest_risk"),
        F.sum("risk").alias("expected_deaths"),
        F.sum("status").alias("observed_deaths"),
    )
