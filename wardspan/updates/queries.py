"""Entry points for running incremental update jobs against a source.

``output`` is the directory for the stored tables; if omitted, a scratch directory is used.
Rerunning a job with the same directory is idempotent, even after an interrupted run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.session import run_concurrently
from wardspan.sources.job_folder import resolve_job_directory
from wardspan.sources.scratch import materialize, new_scratch_path
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.monitoring import read_charted_measurements
from wardspan.updates.chain_store import (
    ChainStore,
    MarkerStore,
    diff_measurement_counts,
    with_change_status,
)
from wardspan.updates.visit_store import PendingCorrections, VisitStore


def _prepare_corrections(
    store: VisitStore, tables: ClinicalTables
) -> PendingCorrections:
    store.load_extract(tables.read("visit_occurrence"))
    return store.prepare(tables.read("visit_correction"))


def apply_visit_corrections(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge site corrections into a stored copy of the visits and return the result."""
    store = VisitStore(spark, output or new_scratch_path(spark, "corrections"))
    store.commit(_prepare_corrections(store, ClinicalTables(spark, source)))
    return store.visits()


def refresh_chains_after_corrections(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored chain table, recomputing only patients with corrected visits."""
    tables = ClinicalTables(spark, source)
    folder = resolve_job_directory(spark, output, config)
    visit_store = VisitStore(spark, folder)
    chain_store = ChainStore(spark, folder, config)
    pending, _ = run_concurrently(
        spark,
        lambda: _prepare_corrections(visit_store, tables),
        lambda: chain_store.build(tables),
    )
    corrected_tables = tables.replacing(visit_occurrence=visit_store.visits(pending))
    # Commit the visits last so the same corrections stay pending if the job stops between steps.
    chain_store.refresh_patients(
        materialize(pending.affected_patients()), corrected_tables
    )
    visit_store.commit(pending)
    return with_change_status(chain_store.first(), chain_store.current())


def refresh_markers_late_measurements(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Update markers with measurements loaded since ``cutoff`` and return the changed stays."""
    tables = ClinicalTables(spark, source)
    columns = "person_id", "measurement_concept_id", "measurement_datetime", "load_date"
    measurements = tables.read("measurement", *columns)
    is_late = col("load_date") >= cutoff
    marker_store = MarkerStore(
        spark, resolve_job_directory(spark, output, config), config
    )
    marker_store.build(
        tables.replacing(
            measurement=measurements.filter(isnull("load_date") | ~is_late)
        )
    )
    marker_store.deliver(
        read_charted_measurements(
            tables.replacing(measurement=measurements.filter(is_late))
        ),
        1,
    )
    return diff_measurement_counts(marker_store.first(), marker_store.current())
