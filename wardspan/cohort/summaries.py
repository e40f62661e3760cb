"""Descriptive summary tables for the study report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import LEVELS
from wardspan.functions.numbers import indicator, sum_or_zero
from wardspan.operators.frames import (
    top_n_rows,
    level_rank,
    union_with_label,
    with_null_row,
)
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.vocabulary.codes import COMORBIDITIES

ALL_SITES = 0
CHARACTERISTICS = (
    "age",
    "male",
    "twa_glucose",
    "hospital_los_hours",
    "comorbidity_score",
    "has_procedure",
    "has_drugs",
    *COMORBIDITIES,
)


def cohort_sizes(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named cohort."""
    sizes = {
        name: df.agg(
            count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns")
        )
        for name, df in cohorts.items()
    }
    return union_with_label(sizes, "cohort")


def insulin_band_counts(cohort: DataFrame) -> DataFrame:
    """Count cohort rows in each non-empty first-day insulin band, ranked in band order."""
    band_col = "insulin_adm_cat_24h"
    counts = cohort.groupBy(band_col).agg(count("*").alias("chains"))
    return top_n_rows(
        counts, [level_rank(band_col, LEVELS[band_col])], len(LEVELS[band_col])
    )


def cohort_attrition(
    markers: DataFrame,
    patients: DataFrame,
    glucose: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> DataFrame:
    """Count stays and patients remaining after each criterion, per site and for ``ALL_SITES``."""
    twa_glucose = col("twa_glucose")
    criteria = {
        "all": lit(True),
        "adult": col("age") >= config.min_age,
        "icu": col("icu_level_care"),
        "glucose": twa_glucose.isNotNull(),
        "plausible": twa_glucose.between(*config.plausible_glucose),
    }
    pass_flags = array(*map(indicator, criteria.values()), lit(0))
    steps_passed = array_position(pass_flags, 0) - 1
    steps = dict(enumerate(criteria, start=1))
    per_patient = (
        markers.join(glucose, CHAIN_KEY, "left")
        .join(patients, "person_id", "left")
        .withColumn("steps_passed", steps_passed)
        .groupingSets(
            [["person_id", "src_name"], ["person_id"]], "person_id", "src_name"
        )
        .agg(
            *(
                expr(f"count_if(steps_passed >= {step}) AS left_{step}")
                for step in steps
            )
        )
    )
    remaining = {step: sum_or_zero(f"left_{step}") for step in steps}
    step_structs = [
        struct(
            lit(step).alias("step"),
            lit(criterion).alias("criterion"),
            remaining[step].alias("chains"),
            count_if(col(f"left_{step}") > 0).alias("persons"),
            (remaining[max(step - 1, 1)] - remaining[step]).alias("dropped"),
        )
        for step, criterion in steps.items()
    ]
    return (
        with_null_row(per_patient)
        .groupBy("src_name")
        .agg(array(*step_structs).alias("rows"))
        .select(coalesce("src_name", lit(ALL_SITES)).alias("src_name"), inline("rows"))
    )


def baseline_characteristics(cohort: DataFrame) -> DataFrame:
    """Compute means, SDs and standardized mean differences by first-day insulin exposure."""
    with_male_flag = with_null_row(cohort).withColumn("male", col("sex") == "Male")
    unpivoted = with_male_flag.selectExpr(
        "insulin_bin",
        *(f"CAST({name} AS double) AS {name}" for name in CHARACTERISTICS),
    ).unpivot("insulin_bin", list(CHARACTERISTICS), "characteristic", "value")

    def summarize_group(group: str, insulin_bin: str) -> list[Column]:
        value = when(col("insulin_bin") == insulin_bin, col("value"))
        # Merging partial aggregates can give a constant a tiny nonzero SD, which smd would divide by.
        stddev = stddev_samp(value) * indicator(F.min(value) < F.max(value))
        statistics = {"n": count(value), "mean": avg(value), "sd": stddev}
        return [
            statistic.alias(f"{name}_{group}") for name, statistic in statistics.items()
        ]

    pooled_sd = sqrt((F.pow("sd_treated", 2) + F.pow("sd_untreated", 2)) / 2)
    return (
        unpivoted.groupBy("characteristic")
        .agg(*summarize_group("treated", "1"), *summarize_group("untreated", "0"))
        .withColumn(
            "smd", try_divide(col("mean_treated") - col("mean_untreated"), pooled_sd)
        )
    )


def mortality_by_glucose_and_insulin(stays: DataFrame) -> DataFrame:
    """Compute mortality and death rates of index stays by glucose category and insulin band.

    The result includes subtotals and a grand total.
    """
    dimensions = ["glucose_category_twa", "insulin_adm_cat_24h"]
    deaths = F.sum("status")
    person_days = F.sum("survival_time")
    return (
        stays.cube(dimensions)
        .agg(
            count("*").alias("persons"),
            deaths.alias("deaths"),
            avg("status").alias("mortality"),
            person_days.alias("person_days"),
            try_divide(1000 * deaths, person_days).alias("deaths_per_1000_days"),
        )
        .fillna("All", subset=dimensions)
    )
