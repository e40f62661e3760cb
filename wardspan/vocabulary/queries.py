"""Entry points for running vocabulary jobs against a source."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.sources.tables import ClinicalTables, Source, scan_table
from wardspan.vocabulary import audit, concept_sets


def procedure_concept_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return standard intensive-care procedure concepts and register a view for later jobs."""
    return concept_sets.register_procedure_set(ClinicalTables(spark, source))


def vasopressor_concept_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return standard vasopressor ingredients and products, and register a view for later jobs."""
    return concept_sets.register_vasopressor_set(ClinicalTables(spark, source))


def concept_set_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return concepts excluded by the validity checks, with counts of the affected records."""
    return audit.concept_set_losses(ClinicalTables(spark, source))


def concept_usage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up record and patient counts for each concept to help choose code lists."""
    return audit.concept_usage_rollup(ClinicalTables(spark, source))


def hierarchy_missing_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return implied ancestor pairs absent from the hierarchy and therefore missed by lookups."""
    return audit.hierarchy_missing_pairs(scan_table(spark, source, "concept_ancestor"))
