"""Comorbidities derived by matching diagnoses to the study's ancestor code lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, size

from wardspan.functions.clinical import comorbidity_group, comorbidity_score
from wardspan.operators.frames import fill_zero
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.vocabulary.code_lists import load_code_lists
from wardspan.vocabulary.codes import COMORBIDITIES


def tag_by_ancestor(
    events: DataFrame, code_col: str, concept_ancestor: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Tag each event with the ``list_name`` and ``ancestor_concept_id`` of every listed ancestor.

    A listed code matches itself only if the hierarchy has a self-referencing row for it. The lists
    are expanded and materialized first, so Spark has size statistics for the join and scans the
    events only once.
    """
    ancestor_codes = code_lists.withColumnRenamed("concept_id", "ancestor_concept_id")
    descendants = materialize(
        concept_ancestor.join(ancestor_codes, "ancestor_concept_id")
    )
    return events.join(
        descendants.withColumnRenamed("descendant_concept_id", code_col), code_col
    )


def tagged_conditions(tables: ClinicalTables, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols``, ``person_id``, comorbidity and ancestor for each matched diagnosis."""
    code_col = "condition_concept_id"
    conditions = tables.read("condition_occurrence", *extra_cols, "person_id", code_col)
    code_lists = load_code_lists(tables, *COMORBIDITIES)
    return tag_by_ancestor(
        conditions, code_col, tables.read("concept_ancestor"), code_lists
    ).selectExpr(
        *extra_cols, "person_id", "list_name AS comorbidity", "ancestor_concept_id"
    )


def comorbidity_flags(diagnoses: DataFrame) -> DataFrame:
    """Pivot tagged diagnoses of any date to one row per patient with a 0/1 flag per comorbidity."""
    flags = (
        expr(f"max(if(comorbidity = '{name}', 1, 0)) AS {name}")
        for name in COMORBIDITIES
    )
    return diagnoses.groupBy("person_id").agg(*flags)


def with_comorbidity_score(flags: DataFrame) -> DataFrame:
    """Add the comorbidity score and group, treating null flags as 0."""
    return (
        fill_zero(flags, COMORBIDITIES)
        .withColumn("comorbidity_score", comorbidity_score(COMORBIDITIES))
        .withColumn("comorbidity_group", comorbidity_group(col("comorbidity_score")))
    )


def prior_comorbidities(chains: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each chain's comorbidity flags and score as of admission day, plus the all-time score.

    ``diagnoses`` must be tagged and include ``condition_start_date``. Only the earliest date per
    comorbidity matters, so diagnoses are aggregated to one row per patient before the join.
    """
    first_dates = (
        expr(
            f"min(condition_start_date) FILTER (WHERE comorbidity = '{name}') AS {name}"
        )
        for name in COMORBIDITIES
    )
    history = diagnoses.groupBy("person_id").agg(
        *first_dates, size(collect_set("comorbidity")).alias("ever_score")
    )
    flags = (
        f"if({name} <= CAST(chain_start AS date), 1, 0) AS {name}"
        for name in COMORBIDITIES
    )
    prior_score = comorbidity_score(COMORBIDITIES).alias("prior_score")
    return (
        chains.join(history, "person_id", "left")
        .selectExpr(CHAIN_KEY, *flags, "coalesce(ever_score, 0) AS ever_score")
        .select(CHAIN_KEY, *COMORBIDITIES, prior_score, "ever_score")
    )
