"""Merge a patient's inpatient visits at one site into continuous stays, called chains.

Hospitals record a transfer between wards as a new visit, so one stay often spans several visits.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import global_chain_id, is_integer_text, study_site
from wardspan.functions.times import MICROSECOND
from wardspan.operators.intervals import events_in_window
from wardspan.operators.islands import chain_break, merge_spans, previous_end
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables

CHAIN_KEY = "global_chain_id"
CHAIN_WINDOW_COLUMNS = (CHAIN_KEY, "person_id", "chain_start", "chain_end")
PATIENT_SITE_KEYS = ("person_id", "src_name")
VISIT_TIME_COLUMNS = ("visit_start_datetime", "visit_end_datetime")


def eligible_visits(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return inpatient visits at study sites with start and end times, casting the site to int.

    A non-integer site fails the job, since the visit might belong to the study. It is ignored if
    the visit is ineligible for another reason.
    """
    columns = (
        "visit_occurrence_id",
        "visit_concept_id",
        *PATIENT_SITE_KEYS,
        *VISIT_TIME_COLUMNS,
    )
    visits = tables.read("visit_occurrence", *columns)
    start, end = map(col, VISIT_TIME_COLUMNS)
    raw_site = col("src_name")
    is_candidate = (
        (col("visit_concept_id") == config.visit_concept_id)
        & start.isNotNull()
        & end.isNotNull()
    )
    error_message = format_string(
        "Site '%s' of visit %d is not an integer", raw_site, "visit_occurrence_id"
    )
    # Spark may reorder filters, so the error is guarded by the candidate condition as well.
    site = when(
        is_candidate & ~is_integer_text(raw_site), raise_error(error_message)
    ).otherwise(study_site(raw_site, config))
    return visits.filter(is_candidate & site.isNotNull()).select(
        "visit_occurrence_id",
        "person_id",
        raw_site.try_cast("int").alias("src_name"),
        start,
        end,
    )


def chain_visits(
    visits: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
    gap: Column | timedelta | None = None,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Merge eligible ``visits`` into one row per chain, with its IDs, bounds and visit count.

    To compute several chaining variants at once, pass the columns that identify each one as
    ``variant`` and give ``gap`` as an expression over those columns.
    """
    return _chains(visits, config, gap, variant).drop("last_start")


def _chains(
    visits: DataFrame,
    config: StudyConfig,
    gap: Column | timedelta | None = None,
    variant: Sequence[str] = (),
) -> DataFrame:
    merged = merge_spans(
        visits,
        [*PATIENT_SITE_KEYS, *variant],
        *VISIT_TIME_COLUMNS,
        gap=config.gap if gap is None else gap,
        running_max=config.chain_mode == "running_max",
    )
    return merged.select(
        *variant,
        *PATIENT_SITE_KEYS,
        col("chain_id").cast("int"),
        global_chain_id(col("person_id"), col("src_name"), col("chain_id")).alias(
            CHAIN_KEY
        ),
        "chain_start",
        "chain_end",
        col("n_spans").alias("n_visits"),
        "last_start",
    )


def materialize_chains(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Build and materialize the visit chains for jobs that join them several times."""
    return materialize(chain_visits(eligible_visits(tables, config), config))


def merge_chain_intervals(
    chains: DataFrame, keys: Sequence[str] = PATIENT_SITE_KEYS
) -> DataFrame:
    """Merge each key's overlapping or adjacent chains into disjoint, non-empty intervals."""
    stays = chains.filter(col("chain_start") < col("chain_end"))
    bounds = "chain_start", "chain_end"
    return merge_spans(stays, keys, *bounds).select(*keys, *bounds)


def assign_visits_to_chains(
    visits: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Map each eligible visit's ID to the global ID and bounds of its chain."""
    # Chains can overlap, but their ranges of visit start times can't.
    chains = materialize(_chains(visits, config))
    start_ranges = chains.withColumn("starts_end", col("last_start") + MICROSECOND)
    return events_in_window(
        start_ranges,
        visits,
        "visit_start_datetime",
        end="starts_end",
        keys=PATIENT_SITE_KEYS,
    ).select("visit_occurrence_id", CHAIN_KEY, "chain_start", "chain_end")


def visits_with_chain(
    visits: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each eligible visit with its chain, the previous end time and a chain break flag."""
    is_chain_break = chain_break(
        col("visit_start_datetime"), col("prev_end"), config.gap
    )
    return (
        previous_end(
            visits, PATIENT_SITE_KEYS, *VISIT_TIME_COLUMNS, "visit_occurrence_id"
        )
        .select(
            "visit_occurrence_id",
            *PATIENT_SITE_KEYS,
            "prev_end",
            is_chain_break.alias("chain_break"),
        )
        .join(assign_visits_to_chains(visits, config), "visit_occurrence_id")
    )
