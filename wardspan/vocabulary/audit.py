"""Audit the vocabulary for excluded concepts, concept usage and hierarchy gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from wardspan.functions.numbers import sum_or_zero
from wardspan.operators.frames import fill_zero, union_by_name, union_with_label
from wardspan.operators.graphs import shortest_paths
from wardspan.operators.lookups import events_in_concept_set
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary.codes import VASOPRESSOR_CLASSES
from wardspan.vocabulary.concept_sets import (
    find_procedure_candidates,
    build_validity_checks,
    find_vasopressor_candidates,
)

EVENT_CODE_COLUMNS = {
    "procedure_occurrence": "procedure_concept_id",
    "drug_exposure": "drug_concept_id",
    "measurement": "measurement_concept_id",
    "observation": "observation_concept_id",
    "condition_occurrence": "condition_concept_id",
}


def _read_event_codes(tables: ClinicalTables, table_name: str) -> DataFrame:
    return tables.read(table_name, "person_id", EVENT_CODE_COLUMNS[table_name]).toDF(
        "person_id", "code"
    )


def concept_set_losses(tables: ClinicalTables) -> DataFrame:
    """Return the candidates excluded from each concept set, with reasons and usage counts."""
    concept = tables.read("concept")
    procedures = _summarize_excluded_concepts(
        find_procedure_candidates(tables),
        concept,
        build_validity_checks("Procedure"),
        _read_event_codes(tables, "procedure_occurrence"),
    )
    vasopressors = _summarize_excluded_concepts(
        find_vasopressor_candidates(tables),
        concept,
        build_validity_checks("Drug", VASOPRESSOR_CLASSES),
        _read_event_codes(tables, "drug_exposure"),
    )
    return union_with_label(
        {"procedure": procedures, "vasopressor": vasopressors}, "set_name"
    )


def _summarize_excluded_concepts(
    candidates: DataFrame,
    concept: DataFrame,
    checks: Mapping[str, Column],
    events: DataFrame,
) -> DataFrame:
    checks = {"unknown": col("known"), **checks}
    reason = coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    excluded_concepts = materialize(
        candidates.join(concept.withColumn("known", lit(True)), "concept_id", "left")
        .select("concept_id", reason.alias("reason"))
        .dropna()
    )
    usage = (
        events_in_concept_set(events, "code", excluded_concepts)
        .groupBy(col("code").alias("concept_id"))
        .agg(
            count("*").alias("n_events"), count_distinct("person_id").alias("n_persons")
        )
    )
    return fill_zero(
        excluded_concepts.join(usage, "concept_id", "left"), ["n_events", "n_persons"]
    )


def concept_usage_rollup(tables: ClinicalTables) -> DataFrame:
    """Count records and distinct patients for each concept, including its descendants.

    Events are pre-aggregated by code and by (patient, code), so the hierarchy join never fans out
    raw events. Patients are then counted from distinct (concept, patient) pairs, which avoids skew
    from both high-volume patients and very common concepts.
    """
    events = union_by_name(
        _read_event_codes(tables, table_name) for table_name in EVENT_CODE_COLUMNS
    )
    usage = materialize(events.groupBy("person_id", "code").count())
    code_counts = usage.groupBy("code").agg(F.sum("count").alias("events"))
    concepts = tables.read("concept", "concept_id")
    ancestor_pairs = tables.read("concept_ancestor").toDF("concept_id", "code")
    concept_code_counts = materialize(
        ancestor_pairs.join(concepts, "concept_id", "left_semi")
        .unionByName(concepts.withColumn("code", col("concept_id")))
        .join(code_counts, "code")
        .distinct()
    )
    direct_events = when(col("code") == col("concept_id"), col("events"))
    event_counts = concept_code_counts.groupBy("concept_id").agg(
        sum_or_zero(direct_events).alias("direct_events"),
        F.sum("events").alias("total_events"),
    )
    patient_counts = (
        usage.join(concept_code_counts, "code")
        .select("concept_id", "person_id")
        .distinct()
        .groupBy("concept_id")
        .agg(count("*").alias("total_persons"))
    )
    return event_counts.join(patient_counts, "concept_id")


def hierarchy_missing_pairs(concept_ancestor: DataFrame) -> DataFrame:
    """Return transitively implied ancestor pairs that are missing from ``concept_ancestor``."""
    column_mapping = {
        "ancestor_concept_id": "source",
        "descendant_concept_id": "target",
    }
    return (
        shortest_paths(concept_ancestor.withColumnsRenamed(column_mapping))
        .filter(col("hops") > 1)
        .toDF(*column_mapping, "hops")
    )
