"""Build the cohort from the chain table and the clinical tables.

Per the protocol, a stay appears once for each of its patient's death records. Analyses that need
one row per patient should use ``index_stays``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardspan.cohort.comorbidities import (
    comorbidity_flags,
    tagged_conditions,
    with_comorbidity_score,
)
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions import clinical
from wardspan.functions.numbers import indicator
from wardspan.glucose.events import get_timed_glucose_readings, insulin_doses
from wardspan.glucose.first_day import (
    first_day_glucose,
    glucose_holds,
    insulin_count,
    with_insulin_counts,
)
from wardspan.operators.frames import attach_features, first_per_key
from wardspan.session import run_concurrently
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA, Columns
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS
from wardspan.stays.markers import materialize_chain_markers
from wardspan.vocabulary.codes import COMORBIDITIES

MERGED_COHORT_SCHEMA: Columns = {
    **CHAIN_MARKER_SCHEMA,
    "chain_id": "int",
    "insulin_count": "int",
    "twa_glucose": "double",
    "first_measurement": "timestamp_ntz",
    "glucose_category_twa": "string",
    "survival_time": "double",
    "status": "int",
    "age": "int",
    "sex": "string",
    **dict.fromkeys(COMORBIDITIES, "int"),
    "insulin_adm_cat_24h": "string",
    "insulin_bin": "string",
    "comorbidity_score": "int",
    "comorbidity_group": "string",
}
ICU_COHORT_SCHEMA: Columns = {**MERGED_COHORT_SCHEMA, "glucose_qc_flag": "string"}

RISK_TERMS = (
    "age_decades",
    "male",
    "comorbidity_score",
    "icu_procedure",
    "vasopressor",
    "hypoglycemic",
    "hyperglycemic",
)
REFERENCE_AGE = 60
_MODEL_INPUTS = (
    *CHAIN_WINDOW_COLUMNS,
    "src_name",
    "age",
    "sex",
    "comorbidity_score",
    "has_procedure",
    "has_drugs",
    "first_measurement",
    "twa_glucose",
    "glucose_category_twa",
    "insulin_count",
    "insulin_adm_cat_24h",
)


def get_demographics(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each patient's ``age`` and ``sex``."""
    return tables.read("person").select(
        "person_id",
        clinical.age(col("year_of_birth"), config).alias("age"),
        clinical.sex_label(col("gender_concept_id")).alias("sex"),
    )


def filter_adults(df: DataFrame, config: StudyConfig = PROTOCOL_CONFIG) -> DataFrame:
    """Keep rows whose ``age`` is non-null and at least ``config.min_age``."""
    return df.filter(col("age") >= config.min_age)


def filter_icu_stays(chains: DataFrame) -> DataFrame:
    """Keep stays flagged as ICU-level care."""
    return chains.filter("icu_level_care")


def filter_valid_glucose(
    stays: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add ``glucose_qc_flag`` and keep stays with a non-null, plausible first-day average."""
    qc_flag = clinical.glucose_qc_flag(col("twa_glucose"), config)
    return stays.withColumn("glucose_qc_flag", qc_flag).filter(
        "glucose_qc_flag = 'Valid'"
    )


def summarize_first_day_glucose(
    chains: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Aggregate first-day glucose per chain, omitting chains without first-day readings."""
    return first_day_glucose(
        glucose_holds(chains, get_timed_glucose_readings(tables), config), config
    )


def build_adult_stays(
    markers: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Build one row per adult chain with all cohort columns except the outcome.

    ``markers`` is read three times and should be materialized. Filtering it beforehand does not
    affect the remaining chains, and avoids joining events for the excluded ones.
    """
    glucose, insulin, flags, adults = run_concurrently(
        tables.spark,
        lambda: summarize_first_day_glucose(markers, tables, config),
        lambda: insulin_count(markers, insulin_doses(tables), config),
        lambda: comorbidity_flags(tagged_conditions(tables)),
        lambda: filter_adults(get_demographics(tables, config), config),
    )
    patients = with_comorbidity_score(attach_features(adults, [flags], ["person_id"]))
    # Join on the chain key last, so the shuffle removes the skew from patients with many stays.
    stays = attach_features(markers.join(patients, "person_id"), [glucose], [CHAIN_KEY])
    chain_id = clinical.parse_chain_number(col(CHAIN_KEY))
    return with_insulin_counts(stays, insulin).withColumn("chain_id", chain_id)


def survival_outcomes(
    stays: DataFrame, deaths: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add ``index_time``, ``death_date``, ``survival_time`` and ``status`` per death record."""
    index_time = clinical.index_time(col("first_measurement"), col("chain_start"))
    survival_time, status = clinical.censored_outcome(
        index_time, col("death_date"), config
    )
    return stays.join(deaths, "person_id", "left").withColumns(
        {"index_time": index_time, "survival_time": survival_time, "status": status}
    )


def merged_cohort(
    markers: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return all adult stays, ICU and non-ICU, with the columns of ``MERGED_COHORT_SCHEMA``."""
    stays = build_adult_stays(markers, tables, config)
    return survival_outcomes(stays, tables.read("death"), config).select(
        *MERGED_COHORT_SCHEMA
    )


def icu_cohort(merged: DataFrame, config: StudyConfig = PROTOCOL_CONFIG) -> DataFrame:
    """Return the final cohort: adult ICU stays with plausible first-day glucose."""
    return filter_valid_glucose(filter_icu_stays(merged), config)


def select_cohort_stays(
    markers: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Filter materialized ``markers`` to the final cohort, joining only the eligibility inputs."""
    icu = filter_icu_stays(markers)
    adults = icu.join(
        filter_adults(get_demographics(tables, config), config), "person_id"
    )
    return filter_valid_glucose(
        adults.join(summarize_first_day_glucose(icu, tables, config), CHAIN_KEY), config
    )


def build_final_cohort(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Build ``icu_cohort`` directly from the source tables, joining events for ICU stays only."""
    markers = filter_icu_stays(materialize_chain_markers(tables, config))
    return icu_cohort(merged_cohort(markers, tables, config), config)


def get_earliest_stay_per_patient(stays: DataFrame) -> DataFrame:
    """Return each patient's earliest stay, breaking ties by the lowest site number."""
    return first_per_key(stays, ["person_id"], [col("chain_start"), col("src_name")])


def demographic_terms() -> dict[str, Column]:
    """Return expressions that encode age and sex as numeric model terms."""
    return {
        "age_decades": (col("age") - REFERENCE_AGE) / 10,
        "male": indicator(col("sex") == "Male"),
    }


def build_index_stays(
    stays: DataFrame, deaths: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each patient's first stay with its outcome and numeric model terms.

    ``stays`` comes from ``build_adult_stays``. The first stay is selected before joining deaths to
    avoid a many-to-many join. If a patient has several death records, the worst outcome is kept.
    """
    outcomes = survival_outcomes(
        get_earliest_stay_per_patient(stays.select(*_MODEL_INPUTS)), deaths, config
    )
    worst_outcome_first = [-col("status"), col("survival_time")]
    glucose_category = col("glucose_category_twa")
    return first_per_key(outcomes, ["person_id"], worst_outcome_first).withColumns(
        {
            **demographic_terms(),
            "icu_procedure": indicator(col("has_procedure")),
            "vasopressor": indicator(col("has_drugs")),
            "hypoglycemic": indicator(glucose_category == "Hypoglycemic"),
            "hyperglycemic": indicator(glucose_category == "Hyperglycemic"),
            "insulin": indicator(col("insulin_count") > 0),
        }
    )


def index_stays(
    markers: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each patient's first stay in the final cohort, for survival and treatment models."""
    eligible = filter_valid_glucose(
        build_adult_stays(filter_icu_stays(markers), tables, config), config
    )
    return build_index_stays(eligible, tables.read("death"), config).select(
        "person_id",
        CHAIN_KEY,
        "src_name",
        "survival_time",
        "status",
        "glucose_category_twa",
        "insulin_adm_cat_24h",
        *RISK_TERMS,
        "insulin",
    )
