"""Safety screen for diagnoses with higher or lower incidence after first-day insulin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, try_divide

from wardspan.cohort.history import expand_to_ancestors
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.models.significance import with_fisher_p, with_q_values
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables

# Diagnoses have only a date, so one from before this day of a stay may precede the insulin.
FIRST_DAY_AT_RISK = 2
_ARMS = {"treated": 1, "untreated": 0}


def insulin_outcome_scan(
    stays: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compare the arms' risks by Fisher's exact test for each code with a new case in follow-up.

    ``stays`` must be materialized and have one row per patient, with ``chain_start`` and
    ``insulin``. Patients with a prior diagnosis under a code are excluded from its at-risk count.
    """
    onset = col("onset")
    arm_sizes = dict(stays.groupBy("insulin").count().collect())

    def build_arm_counts(arm_name: str, insulin: int) -> list[Column]:
        in_arm = col("insulin") == insulin
        is_preexisting = onset < FIRST_DAY_AT_RISK
        return [
            (arm_sizes.get(insulin, 0) - count_if(in_arm & is_preexisting)).alias(
                f"at_risk_{arm_name}"
            ),
            count_if(in_arm & ~is_preexisting).alias(f"cases_{arm_name}"),
        ]

    risks = (
        try_divide(f"cases_{arm_name}", f"at_risk_{arm_name}") for arm_name in _ARMS
    )
    concept_stats = (
        _first_diagnosis_days(stays, tables, config)
        .groupBy("concept_id")
        .agg(*(count for arm in _ARMS.items() for count in build_arm_counts(*arm)))
        .filter("cases_treated + cases_untreated > 0")
        .withColumn("risk_ratio", try_divide(*risks))
    )
    return with_q_values(with_fisher_p(concept_stats, "concept_id"), "concept_id")


def _first_diagnosis_days(
    stays: DataFrame, tables: ClinicalTables, config: StudyConfig
) -> DataFrame:
    """Return days from admission to first diagnosis per patient and code, up to follow-up end."""
    columns = "person_id", "condition_concept_id", "condition_start_date"
    diagnoses = tables.read("condition_occurrence", *columns).toDF(
        "person_id", "code", "day"
    )
    first_diagnoses = (
        diagnoses.filter("code != 0")
        .groupBy("person_id", "code")
        .agg(F.min("day").alias("day"))
        .join(stays, "person_id")
        .withColumn("onset", datediff("day", col("chain_start").cast("date")))
        .filter(col("onset") <= config.follow_up_days)
        .select("person_id", "insulin", "code", "onset")
    )
    with_ancestors = expand_to_ancestors(materialize(first_diagnoses), tables)
    return with_ancestors.groupBy("person_id", "insulin", "concept_id").agg(
        F.min("onset").alias("onset")
    )
