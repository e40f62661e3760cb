"""Entry points for glucose and insulin jobs that read directly from a source."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.times import to_hours
from wardspan.glucose import course, first_day
from wardspan.glucose.events import get_timed_glucose_readings, insulin_doses
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import CHAIN_KEY, materialize_chains


def first_day_insulin(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return the insulin dose count and band for each stay's first 24 hours."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    counts = first_day.insulin_count(chains, insulin_doses(tables), config)
    return first_day.with_insulin_counts(chains.select(CHAIN_KEY), counts)


def glucose_holds(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return the intervals over which first-day glucose readings are carried forward."""
    return first_day.get_all_glucose_holds(
        ClinicalTables(spark, source), config
    ).select(
        CHAIN_KEY,
        "hold_start",
        "hold_end",
        "glucose",
        to_hours("hold_seconds").alias("hold_hours"),
    )


def first_day_glucose(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each stay's first-day time-weighted average glucose and its category."""
    holds = first_day.get_all_glucose_holds(ClinicalTables(spark, source), config)
    return first_day.first_day_glucose(holds, config)


def first_day_glucose_harmonized(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return first-day average glucose with and without unit conversion and plausibility filtering."""
    tables = ClinicalTables(spark, source)
    readings = get_timed_glucose_readings(tables, "unit_source_value")
    return first_day.first_day_glucose_harmonized(
        materialize_chains(tables, config), readings, config
    )


def glucose_time_in_range(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each stay's first-day variability and time below, in and above the normal range."""
    holds = first_day.get_all_glucose_holds(ClinicalTables(spark, source), config)
    return first_day.glucose_time_in_range(holds, config)


def hourly_glucose_grid(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Resample first-day glucose and insulin to an hourly grid for time-varying analyses."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    holds = first_day.glucose_holds(chains, get_timed_glucose_readings(tables), config)
    return first_day.hourly_glucose_grid(chains, holds, insulin_doses(tables), config)


def first_day_measurement_summary(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Summarize all first-day vital signs and laboratory tests, including time-weighted averages."""
    tables = ClinicalTables(spark, source)
    return first_day.first_day_measurement_summary(
        materialize_chains(tables, config), tables, config
    )


def insulin_glucose_response(spark: SparkSession, source: Source) -> DataFrame:
    """Match each insulin dose to the glucose readings immediately before and after it."""
    tables = ClinicalTables(spark, source)
    doses = insulin_doses(tables, "drug_exposure_id")
    doses = doses.select("drug_exposure_id", "person_id", "dose_time")
    return course.insulin_glucose_response(doses, get_timed_glucose_readings(tables))


def hypoglycemia_episodes(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return all hypoglycemia episodes over entire stays, with the nadir and end of each."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    return course.hypoglycemia_episodes(
        chains, get_timed_glucose_readings(tables), config
    )
