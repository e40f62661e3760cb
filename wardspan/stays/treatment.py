"""Treatment evidence of intensive care: procedures and intravenous vasopressors.

Events have no site, so they are matched to every overlapping chain of the same patient.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from wardspan.functions.times import (
    DAY,
    elapsed,
    event_time,
    seconds_between,
    time_bucket,
    to_hours,
)
from wardspan.operators.frames import attach_features, fill_zero, union_by_name
from wardspan.operators.intervals import (
    chains_overlapped,
    chains_with_event,
    events_overlapping,
)
from wardspan.operators.islands import merge_spans
from wardspan.operators.lookups import events_in_concept_set
from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS
from wardspan.vocabulary.concept_sets import (
    find_iv_route_concepts,
    procedure_concept_set,
    vasopressor_concept_set,
)


def read_icu_procedures(
    tables: ClinicalTables, concepts: DataFrame | None = None
) -> DataFrame:
    """Return the ``person_id`` and ``procedure_time`` of every ICU procedure.

    The concept set is built from the vocabulary unless ``concepts`` is provided.
    """
    concepts = procedure_concept_set(tables) if concepts is None else concepts
    time_cols = "procedure_datetime", "procedure_date"
    procedures = tables.read(
        "procedure_occurrence", "person_id", "procedure_concept_id", *time_cols
    )
    procedures = events_in_concept_set(procedures, "procedure_concept_id", concepts)
    return procedures.select(
        "person_id", event_time(*time_cols).alias("procedure_time")
    )


def read_iv_vasopressors(
    tables: ClinicalTables, concepts: DataFrame | None = None
) -> DataFrame:
    """Return the ``person_id``, ``drug_start`` and ``drug_end`` of IV vasopressors with a start time.

    The concept set is built from the vocabulary unless ``concepts`` is provided.
    """
    concepts = vasopressor_concept_set(tables) if concepts is None else concepts
    start_cols = "drug_exposure_start_datetime", "drug_exposure_start_date"
    end_cols = "drug_exposure_end_datetime", "drug_exposure_end_date"
    drugs = tables.read(
        "drug_exposure",
        "person_id",
        "drug_concept_id",
        "route_concept_id",
        *start_cols,
        *end_cols,
    )
    drugs = events_in_concept_set(drugs, "drug_concept_id", concepts)
    drugs = events_in_concept_set(
        drugs, "route_concept_id", find_iv_route_concepts(tables)
    )
    return drugs.select(
        "person_id",
        event_time(*start_cols).alias("drug_start"),
        event_time(*end_cols, *start_cols).alias("drug_end"),
    ).filter(col("drug_start").isNotNull())


def find_chains_with_procedure(chains: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return the keys of chains containing any of the ``procedures``, possibly with duplicates."""
    return chains_with_event(
        chains.select(*CHAIN_WINDOW_COLUMNS), procedures, "procedure_time"
    ).select(CHAIN_KEY)


def find_chains_with_vasopressor(chains: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return the keys of chains that overlap an exposure, possibly with duplicates.

    An exposure that ends exactly at the chain's start counts as overlapping.
    """
    return chains_overlapped(
        chains.select(*CHAIN_WINDOW_COLUMNS), drugs, "drug_start", "drug_end"
    ).select(CHAIN_KEY)


def vasopressor_hours(chains: DataFrame, drugs: DataFrame) -> DataFrame:
    """Compute exposure count, time to first exposure and total duration per chain with ``has_drugs``.

    An exposure that was never closed overlaps all of the patient's later chains, so a range join
    could be far larger than either input. To avoid that join, count the exposures that end at or
    after the chain's start and subtract those that start at or after its end.
    """
    chains = chains.select(*CHAIN_WINDOW_COLUMNS)
    drugs = materialize(drugs.groupBy(drugs.columns).agg(count("*").alias("copies")))
    aggregates = {"first_start": ("min", "drug_start"), "lasting": ("sum", "copies")}
    exposed_chains = _aggregate_exposures_from_bound(
        chains, "chain_start", drugs, "drug_end", aggregates
    ).filter(col("first_start") < col("chain_end"))
    post_chain_counts = _aggregate_exposures_from_bound(
        chains, "chain_end", drugs, "drug_start", {"later": ("sum", "copies")}
    )
    features = [
        post_chain_counts.select(CHAIN_KEY, "later"),
        _count_inverted_exposures(chains, drugs),
        _aggregate_vasopressor_courses(chains, drugs),
    ]
    zero_fill_cols = ["later", "inside_out", "n_courses", "covered_hours"]
    return fill_zero(
        attach_features(exposed_chains, features, [CHAIN_KEY]), zero_fill_cols
    ).select(
        CHAIN_KEY,
        (col("lasting") - col("later") + col("inside_out")).alias("n_exposures"),
        elapsed("chain_start", greatest("chain_start", "first_start")).alias(
            "hours_to_first"
        ),
        "n_courses",
        "covered_hours",
    )


def _aggregate_exposures_from_bound(
    chains: DataFrame,
    bound_col: str,
    drugs: DataFrame,
    time_col: str,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add aggregates over the patient's exposures with ``time_col`` at or after the chain's ``bound_col``."""
    timeline = (
        union_by_name(
            [
                drugs.withColumn(bound_col, col(time_col)),
                chains.select("person_id", bound_col),
            ]
        )
        .groupBy("person_id", bound_col)
        .agg(
            *(
                expr(f"{agg_func}({column}) AS {column}")
                for agg_func, column in aggregates.values()
            )
        )
    )
    following_aggs = {
        name: RunningAggregate(*spec, following=True)
        for name, spec in aggregates.items()
    }
    totals = running_aggregates(
        timeline,
        ["person_id"],
        [bound_col],
        time_bucket(bound_col, DAY),
        following_aggs,
    )
    return chains.join(
        totals.select("person_id", bound_col, *aggregates), ["person_id", bound_col]
    )


def _count_inverted_exposures(chains: DataFrame, drugs: DataFrame) -> DataFrame:
    """Count, per chain, the exposures that both end before the chain and start after it.

    This corrects for exposures that were subtracted without being in the initial count, which only
    happens when the chain or the exposure has an inverted interval (end before start).
    """
    swapped_chains = chains.select(
        CHAIN_KEY, "person_id", "chain_end", "chain_start"
    ).toDF(*CHAIN_WINDOW_COLUMNS)
    is_inverted = col("drug_end") < col("drug_start")
    join_inputs = [
        (swapped_chains, drugs.filter(is_inverted)),
        (
            swapped_chains.filter(col("chain_start") < col("chain_end")),
            drugs.filter(~is_inverted),
        ),
    ]
    pairs = union_by_name(
        events_overlapping(*sides, "drug_end", "drug_start") for sides in join_inputs
    )
    return pairs.groupBy(CHAIN_KEY).agg(F.sum("copies").alias("inside_out"))


def _aggregate_vasopressor_courses(chains: DataFrame, drugs: DataFrame) -> DataFrame:
    """Compute the number and total duration of continuous vasopressor courses per chain."""
    infusions = drugs.filter(col("drug_start") < col("drug_end"))
    merged = merge_spans(infusions, ["person_id"], "drug_start", "drug_end")
    courses = materialize(
        merged.selectExpr(
            "person_id", "chain_start AS course_start", "chain_end AS course_end"
        )
    )
    overlap_seconds = seconds_between(
        greatest("course_start", "chain_start"), least("course_end", "chain_end")
    )
    return (
        events_overlapping(chains, courses, "course_start", "course_end")
        .filter(overlap_seconds > 0)
        .groupBy(CHAIN_KEY)
        .agg(
            count("*").alias("n_courses"),
            to_hours(F.sum(overlap_seconds)).alias("covered_hours"),
        )
    )
