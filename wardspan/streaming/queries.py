"""Streaming jobs that process source tables in micro-batches and stop once caught up.

``output`` is the directory for a single job's tables and checkpoints. Rerunning with the same
directory resumes the job; if omitted, a scratch directory is used. Each micro-batch reads at most
``batch_bytes`` from each table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.glucose.events import get_timed_glucose_readings, insulin_doses
from wardspan.session import run_concurrently
from wardspan.sources import files
from wardspan.sources.job_folder import resolve_job_directory
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import chain_visits, eligible_visits
from wardspan.stays.monitoring import read_charted_events, read_charted_measurements
from wardspan.streaming import glucose, ingest, monitoring, stays
from wardspan.streaming.chain_calendar import ChainCalendar
from wardspan.streaming.feeds import MAX_BATCH_BYTES, replay


def _prepare_streaming_inputs(
    spark: SparkSession,
    source: Source,
    config: StudyConfig,
    output: str | None,
    batch_bytes: int,
    *names: str,
) -> tuple[ClinicalTables, str]:
    """Return the source tables, with those in ``names`` as streams, and the job directory."""
    tables = ClinicalTables(spark, source)
    folder = resolve_job_directory(spark, output, config)
    replay_tasks = (
        partial(replay, tables, name, folder, batch_bytes, bool(output))
        for name in names
    )
    streams = run_concurrently(spark, *replay_tasks)
    return tables.replacing(**dict(zip(names, streams))), folder


def _get_chain_snapshot(
    tables: ClinicalTables, config: StudyConfig, folder: str
) -> ChainCalendar:
    """Return the chain snapshot from the job's first run, against which all events are matched."""
    snapshot = ChainCalendar(tables.spark, files.join(folder, "known_chains"))
    if not snapshot.is_filled():
        snapshot.fill(chain_visits(eligible_visits(tables, config), config))
    return snapshot


def stream_measurement_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest deduplicated measurements, quarantine those without a timestamp, and count both."""
    tables, folder = _prepare_streaming_inputs(
        spark, source, PROTOCOL_CONFIG, output, batch_bytes, "measurement"
    )
    job = ingest.create_measurement_ingest_job(tables.read("measurement"), folder)
    return ingest.ingest_report(job.catch_up())


def stream_visit_chains(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update visit chains, handling late and out-of-order visits."""
    tables, folder = _prepare_streaming_inputs(
        spark, source, config, output, batch_bytes, "visit_occurrence"
    )
    return stays.create_visit_chaining_job(
        eligible_visits(tables, config), folder, config
    ).catch_up()


def stream_chain_monitoring(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each known stay's monitoring counts and flag as its events stream in."""
    table_names = "measurement", "observation"
    tables, folder = _prepare_streaming_inputs(
        spark, source, config, output, batch_bytes, *table_names
    )
    chains = _get_chain_snapshot(tables, config, folder)
    return monitoring.create_chain_monitoring_job(
        chains, read_charted_events(tables), folder, config
    ).catch_up()


def stream_monitoring_alerts(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Detect intensive monitoring from the measurement stream alone, before discharge is known."""
    tables, folder = _prepare_streaming_inputs(
        spark, source, config, output, batch_bytes, "measurement"
    )
    return monitoring.monitoring_alerts(
        read_charted_measurements(tables), folder, config
    ).catch_up()


def stream_first_day_glucose(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain each stay's first-day glucose, handling late and out-of-order readings."""
    tables, folder = _prepare_streaming_inputs(
        spark, source, config, output, batch_bytes, "measurement"
    )
    chains = _get_chain_snapshot(tables, config, folder)
    return glucose.first_day_glucose(
        chains, get_timed_glucose_readings(tables), folder, config
    ).catch_up()


def stream_hypoglycemia_after_insulin(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join the drug and measurement streams to report low glucose within six hours of insulin."""
    table_names = "drug_exposure", "measurement"
    tables, folder = _prepare_streaming_inputs(
        spark, source, config, output, batch_bytes, *table_names
    )
    doses = insulin_doses(tables, "drug_exposure_id")
    readings = get_timed_glucose_readings(tables, "measurement_id")
    return glucose.hypoglycemia_after_insulin(
        doses, readings, folder, config
    ).catch_up()
