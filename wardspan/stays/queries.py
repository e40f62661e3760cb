"""Entry points for stay-level jobs that read directly from a source."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.operators.frames import with_presence_flag
from wardspan.session import run_concurrently
from wardspan.sources.jdbc import Database, scan_jdbc
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays import chaining, flow, monitoring, peaks, periods, treatment
from wardspan.stays.chaining import CHAIN_KEY, eligible_visits, materialize_chains
from wardspan.stays.markers import materialize_chain_markers


def extract_database_visits(
    spark: SparkSession,
    database: Database | None = None,
    config: StudyConfig = PROTOCOL_CONFIG,
    query: str | None = None,
) -> DataFrame:
    """Extract eligible visits from a database, by default the one configured in the environment.

    Visits are read from the visit table, or from a ``query`` that returns the same columns. The
    result is materialized eagerly, so the database is read only once and isn't needed afterwards.
    """
    database = database or Database.from_environment()
    tables = ClinicalTables(spark, database)
    if query:
        visits = scan_jdbc(spark, database, query=query, split_by="visit_occurrence_id")
        tables = tables.replacing(visit_occurrence=visits)
    return materialize(eligible_visits(tables, config))


def chain_visits(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Merge inpatient visits into continuous stays per patient and site."""
    return chaining.chain_visits(
        eligible_visits(ClinicalTables(spark, source), config), config
    )


def chain_visits_running_max(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Merge visits using the running maximum end time, so a nested visit can't split a stay."""
    return chain_visits(spark, source, replace(config, chain_mode="running_max"))


def visits_with_chain(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each eligible visit with its stay and the reason it continued or started that stay."""
    visits = materialize(eligible_visits(ClinicalTables(spark, source), config))
    return chaining.visits_with_chain(visits, config)


def procedure_marker(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Flag whether an ICU procedure was performed during each stay."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    matches = treatment.find_chains_with_procedure(
        chains, treatment.read_icu_procedures(tables)
    )
    return with_presence_flag(
        chains.select(CHAIN_KEY), matches, [CHAIN_KEY], "has_procedure"
    )


def vasopressor_marker(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Flag whether each stay overlaps an intravenous vasopressor exposure."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    drugs = materialize(treatment.read_iv_vasopressors(tables))
    matches = treatment.find_chains_with_vasopressor(chains, drugs)
    return with_presence_flag(
        chains.select(CHAIN_KEY), matches, [CHAIN_KEY], "has_drugs"
    )


def vasopressor_hours(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each stay's time to first vasopressor and hours of exposure, counting overlaps once."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    return treatment.vasopressor_hours(chains, treatment.read_iv_vasopressors(tables))


def monitoring_intensity(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count the rows, types and distinct charted minutes of each stay's measurements and observations."""
    tables = ClinicalTables(spark, source)
    chains, events = run_concurrently(
        spark,
        lambda: materialize_chains(tables, config),
        lambda: monitoring.read_charted_events(tables),
    )
    return monitoring.monitoring_intensity(chains, events, config).select(
        CHAIN_KEY, *monitoring.COUNT_COLUMNS
    )


def peak_monitoring_window(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Find each stay's peak 24-hour monitoring window, which the whole-stay rate can mask."""
    tables = ClinicalTables(spark, source)
    chains = materialize_chains(tables, config)
    return peaks.peak_monitoring_window(
        chains, monitoring.read_charted_measurements(tables)
    )


def icu_care_periods(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return the periods of intensive care within each stay, evaluated in 24-hour blocks."""
    tables = ClinicalTables(spark, source)
    return periods.icu_care_periods(materialize_chains(tables, config), tables, config)


def daily_icu_census(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute the midnight census and ICU admission counts per site and day."""
    return flow.daily_icu_census(
        materialize_chain_markers(ClinicalTables(spark, source), config)
    )


def icu_readmissions(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each ICU stay with the patient's next admission within 30 days, at any site."""
    return flow.icu_readmissions(
        materialize_chain_markers(ClinicalTables(spark, source), config)
    )


def hospital_free_days(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute days alive and out of hospital per ICU stay, both as observed and with death scored as 0."""
    tables = ClinicalTables(spark, source)
    return flow.hospital_free_days(
        materialize_chain_markers(tables, config), tables.read("death"), config
    )
