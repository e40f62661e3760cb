"""Entry points for data quality jobs that run directly against the source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.glucose.events import get_all_glucose_readings
from wardspan.quality import measurements, profiles, visits
from wardspan.quality import tables as table_checks
from wardspan.sources.scratch import new_scratch_path
from wardspan.sources.tables import ClinicalTables, Source, scan_table
from wardspan.stays.chaining import (
    assign_visits_to_chains,
    chain_visits,
    eligible_visits,
    materialize_chains,
)
from wardspan.stays.monitoring import read_charted_measurements


def load_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Load all ten OMOP tables with their declared schemas and report their completeness."""
    return table_checks.completeness(ClinicalTables(spark, source))


def source_quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate, orphaned, unmapped, undated and post-death rows per clinical table."""
    return table_checks.source_quality_checks(ClinicalTables(spark, source))


def visit_screening(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write eligible and quarantined visits under ``output`` and return the validation results."""
    validated_visits = visits.validate_visits(
        scan_table(spark, source, "visit_occurrence"), config
    )
    visits.write_validated_visits(
        validated_visits, output or new_scratch_path(spark, "screening")
    )
    return validated_visits.select(
        "visit_occurrence_id", "eligible", "reasons", "warning"
    )


def overlapping_chains(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Find each patient's overlapping stays, within or across sites, and count shared measurements."""
    tables = ClinicalTables(spark, source)
    return visits.overlapping_chains(
        materialize_chains(tables, config), read_charted_measurements(tables)
    )


def linked_visit_episodes(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Build episodes of care from site-provided visit links to cross-check time-based chaining."""
    tables = ClinicalTables(spark, source)
    chain_assignments = assign_visits_to_chains(eligible_visits(tables, config), config)
    return visits.linked_visit_episodes(
        tables.read("visit_occurrence"), chain_assignments
    )


def approx_measurement_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an approximate profile per measurement code to detect wrong units and sentinel values."""
    columns = "person_id", "measurement_concept_id", "value_as_number"
    measurements_df = ClinicalTables(spark, source).read("measurement", *columns)
    return profiles.approx_measurement_profile(measurements_df)


def approx_site_charting_trend(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute monthly charting volume per site, with approximate distinct counts."""
    tables = ClinicalTables(spark, source)
    chains = chain_visits(eligible_visits(tables, config), config)
    return profiles.approx_site_charting_trend(
        chains, read_charted_measurements(tables)
    )


def glucose_unit_audit(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Report each site's glucose units and implausible reading counts before and after conversion."""
    tables = ClinicalTables(spark, source)
    chains = chain_visits(eligible_visits(tables, config), config)
    readings = get_all_glucose_readings(tables, "unit_source_value")
    return measurements.glucose_unit_audit(chains, readings, config)


def measurement_coverage(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count measurements per month that are inside, near or far from a stay, or lack a timestamp."""
    tables = ClinicalTables(spark, source)
    measurements_df = tables.read(
        "measurement", "person_id", "measurement_datetime", "measurement_date"
    )
    return measurements.measurement_coverage(
        materialize_chains(tables, config), measurements_df, config
    )
