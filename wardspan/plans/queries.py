"""Entry points for the standard study jobs. Each builds or loads the chain table it depends on.

``output`` is the CSV output directory and defaults to a scratch directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import CORRECTIONS, PROTOCOL_CONFIG, StudyConfig
from wardspan.plans.outputs import CHAIN_TABLE, SITE_SUMMARY
from wardspan.plans.study import DEFAULT_NAMESPACE, Study
from wardspan.reports import diagnostics
from wardspan.sources.scratch import materialize, scratch_scope
from wardspan.sources.tables import Source


def _build_study_with_chains(
    spark: SparkSession, source: Source, config: StudyConfig, output: str | None
) -> Study:
    study = Study(spark, source, config, output)
    study.build_chain_table()
    return study


def chain_markers(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    **settings: float,
) -> DataFrame:
    """Run the main job: merge visits into stays, flag intensive care, and write the chain table.

    Keyword ``settings``, such as ``gap_hours``, ``rate_min_threshold``, ``rate_raw_threshold`` and
    ``min_types_threshold``, override the matching ``config`` fields.
    """
    return Study(spark, source, replace(config, **settings), output).build_chain_table()


def chain_csv_reload(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build the chain table and reload it from CSV, restoring column types and chain IDs."""
    return _build_study_with_chains(spark, source, config, output).reload_chain_table()


def site_summary(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write and return per-site stay counts and the percentage flagged for each ICU reason."""
    return _build_study_with_chains(spark, source, config, output).build_site_summary()


def reason_totals(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Count the stays flagged for each ICU reason across all sites."""
    return diagnostics.reason_totals(
        _build_study_with_chains(spark, source, config, output).read(CHAIN_TABLE)
    )


def earliest_icu_chains(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Return a preview of the earliest ICU stays."""
    markers = _build_study_with_chains(spark, source, config, output).read(CHAIN_TABLE)
    return diagnostics.earliest_icu_chains(markers, config)


def site_thresholds(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write and return the exact quantiles of each site's monitoring rate."""
    return _build_study_with_chains(
        spark, source, config, output
    ).build_site_thresholds()


def site_histogram(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write and return per-site monitoring rate histograms, using the same bins for all sites."""
    return _build_study_with_chains(
        spark, source, config, output
    ).build_site_histogram()


def publish_chain_table(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    namespace: str | None = DEFAULT_NAMESPACE,
) -> DataFrame | None:
    """Publish the chain table to ``namespace`` and return the catalog table."""
    return _build_study_with_chains(spark, source, config, output).publish(namespace)


def merged_cohort(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Return adult stays with first-day insulin and glucose, outcome, age, sex and comorbidities."""
    return _build_study_with_chains(spark, source, config, output).merged_cohort()


def icu_cohort(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write and return the survival analysis cohort of adult ICU stays with plausible glucose."""
    return _build_study_with_chains(spark, source, config, output).build_cohort()


def icu_cohort_corrected(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build the final cohort with all three known protocol issues corrected.

    Nested visits don't split a stay, measurements are counted once, and a death before the index
    time gets a survival time of zero. Each correction can also be set separately in ``StudyConfig``.
    """
    for overrides in CORRECTIONS.values():
        config = replace(config, **overrides)
    return icu_cohort(spark, source, config, output)


def study_full_run(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    cohort: bool = True,
    namespace: str | None = None,
) -> DataFrame:
    """Run the full study and return the size of each output, computed from the written files."""
    return Study(spark, source, config, output).run(cohort, namespace)


def study_from_chain_file(
    spark: SparkSession,
    source: Source,
    chain_file: str,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run the report, publish and cohort steps on a chain CSV and return per-site totals."""
    if not chain_file:
        raise ValueError("Name the CSV file or folder that holds the chains")
    study = Study(spark, source, config, output, chain_file)
    with scratch_scope() as scope:
        cached_study = study.with_stored_chains()
        cached_study.run(namespace=namespace)
        # Staleness check: this read raises if the chain file has changed since it was parsed.
        study.read(SITE_SUMMARY)
        return scope.keep(materialize(cached_study.site_overview(namespace)))
