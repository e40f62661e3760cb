"""Supplementary reports beyond the study's standard outputs, each run directly on a source."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.reports import diagnostics, thresholds, tuning, validation
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import assign_visits_to_chains, eligible_visits
from wardspan.stays.markers import chain_markers, materialize_chain_markers


def reason_overlap(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Report the overlap of the four ICU reasons per site, including the raw-rate rule."""
    return diagnostics.reason_overlap(
        chain_markers(ClinicalTables(spark, source), config), config
    )


def chart_review_sample(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return a reproducible stratified sample of stays for manual review of the ICU flag."""
    return diagnostics.chart_review_sample(
        materialize_chain_markers(ClinicalTables(spark, source), config)
    )


def icu_flag_validation(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute the ICU flag's per-site sensitivity, specificity, PPV and NPV from chart reviews."""
    tables = ClinicalTables(spark, source)
    columns = "chart_review_id", "visit_occurrence_id", "review_datetime", "icu_verdict"
    membership = assign_visits_to_chains(
        materialize(eligible_visits(tables, config)), config
    )
    decisions = validation.review_decisions(
        tables.read("chart_review", *columns), membership
    )
    return validation.icu_flag_validation(chain_markers(tables, config), decisions)


def approx_site_thresholds(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate each site's monitoring-rate quantiles in a single pass with bounded memory."""
    markers = chain_markers(ClinicalTables(spark, source), config)
    return thresholds.approx_site_thresholds(markers, config)


def site_adjusted_icu(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    quantile: float = 0.75,
) -> DataFrame:
    """Reclassify stays using site-specific monitoring thresholds instead of the global one."""
    markers = materialize_chain_markers(ClinicalTables(spark, source), config)
    return thresholds.site_adjusted_icu(markers, config, quantile)


def gap_sensitivity(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Report how the chaining gap affects stay count, length of stay and ICU count per site."""
    return tuning.gap_sensitivity(ClinicalTables(spark, source), config)


def threshold_sweep(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count ICU stays at alternative monitoring thresholds and compare with treatment evidence."""
    return tuning.threshold_sweep(chain_markers(ClinicalTables(spark, source), config))
