"""Extract glucose readings and insulin doses from batch or streaming event tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.operators.lookups import events_in_concept_set
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary.code_lists import load_code_lists

MG_PER_DL_IN_MMOL_PER_L = 18


def get_all_glucose_readings(tables: ClinicalTables, *extra_cols: str) -> DataFrame:
    """Return ``person_id``, ``reading_time``, ``glucose`` and ``extra_cols`` for every reading."""
    concept_col = "measurement_concept_id"
    time_col = "measurement_datetime"
    value_col = "value_as_number"
    measurements = tables.read(
        "measurement", "person_id", concept_col, time_col, value_col, *extra_cols
    )
    return events_in_concept_set(
        measurements, concept_col, load_code_lists(tables, "glucose")
    ).selectExpr(
        "person_id",
        f"{time_col} AS reading_time",
        f"{value_col} AS glucose",
        *extra_cols,
    )


def get_timed_glucose_readings(tables: ClinicalTables, *extra_cols: str) -> DataFrame:
    """Return the rows of ``get_all_glucose_readings`` with a non-null ``reading_time``."""
    return get_all_glucose_readings(tables, *extra_cols).filter(
        col("reading_time").isNotNull()
    )


def insulin_doses(tables: ClinicalTables, *extra_cols: str) -> DataFrame:
    """Return ``person_id``, ``dose_time`` and ``extra_cols`` for timestamped doses, by any route."""
    concept_col = "drug_concept_id"
    time_col = "drug_exposure_start_datetime"
    exposures = tables.read(
        "drug_exposure", "person_id", concept_col, time_col, *extra_cols
    )
    return (
        events_in_concept_set(
            exposures, concept_col, load_code_lists(tables, "insulin")
        )
        .filter(col(time_col).isNotNull())
        .selectExpr("person_id", f"{time_col} AS dose_time", *extra_cols)
    )


def harmonize_glucose(
    value: Column, unit: Column, config: StudyConfig = PROTOCOL_CONFIG
) -> Column:
    """Convert a reading to mg/dL, returning null if the result is outside the plausible range."""
    is_mmol = unit.rlike(r"(?i)\A *mmol/l *\z")
    converted = when(is_mmol, value * MG_PER_DL_IN_MMOL_PER_L).otherwise(value)
    return when(converted.between(*config.plausible_glucose), converted)
