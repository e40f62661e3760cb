"""Validate the ICU flag against manual chart review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from wardspan.stays.chaining import CHAIN_KEY

_VISIT_ID = "visit_occurrence_id"


def review_decisions(reviews: DataFrame, membership: DataFrame) -> DataFrame:
    """Return ``found_icu`` for each chain, from the latest valid review across its visits.

    Reviews with a null timestamp sort first. Ties go to the last review received (highest id).
    """
    verdict = lower(trim("icu_verdict"))
    review = struct(
        "review_datetime", "chart_review_id", (verdict == "yes").alias("found_icu")
    )
    return (
        reviews.filter(verdict.isin("yes", "no"))
        .groupBy(_VISIT_ID)
        .agg(F.max(review).alias("review"))
        .join(membership, _VISIT_ID)
        .groupBy(CHAIN_KEY)
        .agg(F.max("review")["found_icu"].alias("found_icu"))
    )


def icu_flag_validation(markers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute each site's weighted confusion matrix and accuracy metrics for the ICU flag.

    Sites oversample flagged stays for review, so each reviewed chain is weighted by the inverse
    sampling fraction of its stratum (site and flag). Cells are null for a stratum that has chains
    but no reviews.
    """
    predicted = col("icu_level_care")
    actual = col("found_icu")

    def estimate_count(stratum: Column, decision: Column) -> Column:
        weight = try_divide(count_if(stratum), count_if(stratum & actual.isNotNull()))
        return when(bool_or(stratum), weight * count_if(stratum & decision)).otherwise(
            0.0
        )

    return (
        markers.join(decisions, CHAIN_KEY, "left")
        .groupBy("src_name")
        .agg(
            count("*").alias("chains"),
            count(actual).alias("reviewed"),
            estimate_count(predicted, actual).alias("tp"),
            estimate_count(predicted, ~actual).alias("fp"),
            estimate_count(~predicted, actual).alias("fn"),
            estimate_count(~predicted, ~actual).alias("tn"),
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "try_divide(tp, tp + fp) AS ppv",
            "try_divide(tn, tn + fn) AS npv",
        )
    )
