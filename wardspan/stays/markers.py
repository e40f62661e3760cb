"""Build the chain marker table: one row per stay with its ICU evidence and classification."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import meets_icu_rule
from wardspan.operators.frames import with_presence_flag
from wardspan.session import run_concurrently
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA
from wardspan.sources.scratch import materialize, scratch_scope
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, chain_visits, eligible_visits
from wardspan.stays.monitoring import (
    read_charted_events,
    monitoring_intensity,
    with_monitoring_rates,
)
from wardspan.stays.treatment import (
    find_chains_with_procedure,
    find_chains_with_vasopressor,
    read_icu_procedures,
    read_iv_vasopressors,
)


def with_icu_flags(
    chains: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add the rates and all ICU flags to chains that already have counts and treatment markers."""
    has_procedure = col("has_procedure")
    has_drugs = col("has_drugs")
    is_icu = meets_icu_rule(
        has_procedure,
        has_drugs,
        col("icu_by_monitoring"),
        col("meas_per_hour"),
        col("num_measurement_types"),
        config,
    )
    return with_monitoring_rates(chains, config).withColumns(
        {
            "icu_by_procedure": has_procedure,
            "icu_by_drug": has_drugs,
            "icu_level_care": is_icu,
        }
    )


def with_chain_markers(
    chains: DataFrame,
    tables: ClinicalTables,
    config: StudyConfig = PROTOCOL_CONFIG,
    procedure_concepts: DataFrame | None = None,
    vasopressor_concepts: DataFrame | None = None,
    count: Callable[
        [DataFrame, DataFrame, StudyConfig], DataFrame
    ] = monitoring_intensity,
) -> DataFrame:
    """Add every marker column to the result of ``chain_visits``.

    Each event table is aggregated to one row per chain before the results are joined.
    Omitted concept sets are rebuilt from the vocabulary. Callers that maintain digests of the
    charted events can pass a custom ``count`` function.
    """
    materialized_chains, procedures, drugs, charted_events = run_concurrently(
        tables.spark,
        lambda: materialize(chains),
        lambda: read_icu_procedures(tables, procedure_concepts),
        lambda: materialize(read_iv_vasopressors(tables, vasopressor_concepts)),
        lambda: read_charted_events(tables),
    )
    markers, procedure_chains, drug_chains = run_concurrently(
        tables.spark,
        lambda: count(materialized_chains, charted_events, config),
        lambda: find_chains_with_procedure(materialized_chains, procedures),
        lambda: find_chains_with_vasopressor(materialized_chains, drugs),
    )
    markers = with_presence_flag(
        markers, procedure_chains, [CHAIN_KEY], "has_procedure"
    )
    markers = with_presence_flag(markers, drug_chains, [CHAIN_KEY], "has_drugs")
    return with_icu_flags(markers, config)


def chain_markers(
    tables: ClinicalTables,
    config: StudyConfig = PROTOCOL_CONFIG,
    **concept_sets: DataFrame
) -> DataFrame:
    """Return one row per chain with the ``CHAIN_MARKER_SCHEMA`` columns, all non-null."""
    chains = chain_visits(eligible_visits(tables, config), config)
    return with_chain_markers(chains, tables, config, **concept_sets).select(
        *CHAIN_MARKER_SCHEMA
    )


def materialize_chain_markers(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Materialize the chain marker table for jobs that read it several times."""
    with scratch_scope() as scope:
        return scope.keep(materialize(chain_markers(tables, config)))
