"""Cohort job entry points, each reading directly from a source."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.cohort import assembly, comorbidities, corrections, history, summaries
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import (
    CHAIN_KEY,
    chain_visits,
    eligible_visits,
    materialize_chains,
)
from wardspan.stays.markers import materialize_chain_markers


def tagged_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each diagnosis with every matching comorbidity, as evidence for the flags."""
    return comorbidities.tagged_conditions(
        ClinicalTables(spark, source), "condition_occurrence_id"
    )


def comorbidity_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's twelve comorbidity flags, score and group."""
    diagnoses = comorbidities.tagged_conditions(ClinicalTables(spark, source))
    return comorbidities.with_comorbidity_score(
        comorbidities.comorbidity_flags(diagnoses)
    )


def prior_comorbidities(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return comorbidities as of admission, so later diagnoses don't leak into the baseline."""
    tables = ClinicalTables(spark, source)
    chains = chain_visits(eligible_visits(tables, config), config)
    diagnoses = comorbidities.tagged_conditions(tables, "condition_start_date")
    return comorbidities.prior_comorbidities(chains, diagnoses)


def survival_outcomes(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each stay's survival time and death status over the follow-up period."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    stays = chains.join(
        assembly.summarize_first_day_glucose(chains, tables, config), CHAIN_KEY, "left"
    )
    return assembly.survival_outcomes(stays, tables.read("death"), config).select(
        CHAIN_KEY, "index_time", "death_date", "survival_time", "status"
    )


def cohort_sizes(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return row and column counts for the adult cohort and the final ICU cohort."""
    tables = ClinicalTables(spark, source)
    merged = materialize(
        assembly.merged_cohort(
            materialize_chain_markers(tables, config), tables, config
        )
    )
    return summaries.cohort_sizes(
        {"merged": merged, "icu": assembly.icu_cohort(merged, config)}
    )


def insulin_band_counts(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count the final cohort's stays per first-day insulin band, in band order."""
    cohort = assembly.build_final_cohort(ClinicalTables(spark, source), config)
    return summaries.insulin_band_counts(cohort)


def cohort_attrition(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count stays and patients remaining after each inclusion criterion, per site and overall."""
    tables = ClinicalTables(spark, source)
    markers = materialize_chain_markers(tables, config)
    glucose = assembly.summarize_first_day_glucose(
        assembly.filter_icu_stays(markers), tables, config
    )
    patients = assembly.get_demographics(tables, config)
    return summaries.cohort_attrition(markers, patients, glucose, config)


def index_stays(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each patient's first stay in the final cohort, with numeric model covariates."""
    tables = ClinicalTables(spark, source)
    return assembly.index_stays(
        materialize_chain_markers(tables, config), tables, config
    )


def baseline_characteristics(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compare baseline characteristics of final cohort stays with and without first-day insulin."""
    cohort = assembly.build_final_cohort(ClinicalTables(spark, source), config)
    return summaries.baseline_characteristics(cohort)


def mortality_by_glucose_and_insulin(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute mortality and death rates by glucose category and insulin band, with all totals."""
    return summaries.mortality_by_glucose_and_insulin(
        index_stays(spark, source, config)
    )


def correction_impact(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count the cohort stays and deaths added or removed by each correction in isolation."""
    return corrections.correction_impact(ClinicalTables(spark, source), config)


def stay_history_features(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Build per-concept covariates from each cohort stay's prior diagnoses, drugs and procedures."""
    tables = ClinicalTables(spark, source)
    stays = assembly.select_cohort_stays(
        materialize_chain_markers(tables, config), tables, config
    )
    return history.stay_history_features(stays, tables)
