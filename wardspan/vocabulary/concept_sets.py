"""Build concept sets by finding seed concepts, adding descendants and filtering to valid ones.

Concept sets are returned as DataFrames with a single ``concept_id`` column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary import codes

PROCEDURE_VIEW = "icu_procedure_concepts"
VASOPRESSOR_VIEW = "vasopressor_concepts"


def find_concepts_by_pattern(
    concept: DataFrame,
    domain: str,
    terms: Sequence[str],
    vocabularies: Sequence[str] | None = None,
) -> DataFrame:
    """Return concepts in ``domain`` whose lowercase name contains any of ``terms``."""
    candidates = concept.filter(col("domain_id") == domain)
    if vocabularies is not None:
        candidates = candidates.filter(col("vocabulary_id").isin(*vocabularies))
    lowercase_name = lower("concept_name")
    return candidates.filter(
        reduce(or_, (lowercase_name.contains(term) for term in terms))
    ).select("concept_id")


def find_concepts_by_name(
    concept: DataFrame,
    domain: str,
    vocabulary: str,
    concept_class: str,
    names: Sequence[str],
) -> DataFrame:
    """Return concepts in a domain, vocabulary and class whose lowercase name is in ``names``."""
    return concept.filter(
        (col("domain_id") == domain)
        & (col("vocabulary_id") == vocabulary)
        & (col("concept_class_id") == concept_class)
        & lower("concept_name").isin(*names)
    ).select("concept_id")


def get_concept_descendants(seeds: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Return the seeds' descendants. One join suffices because the table covers every depth."""
    return concept_ancestor.join(
        seeds.select(col("concept_id").alias("ancestor_concept_id")),
        "ancestor_concept_id",
        "left_semi",
    ).select(col("descendant_concept_id").alias("concept_id"))


def get_seeds_and_descendants(
    seeds: DataFrame, concept_ancestor: DataFrame
) -> DataFrame:
    """Return the distinct seeds and descendants, including seeds absent from the hierarchy."""
    return seeds.unionByName(
        get_concept_descendants(seeds, concept_ancestor)
    ).distinct()


def build_validity_checks(
    domain: str, classes: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return the predicates a ``concept`` row must satisfy, keyed by exclusion reason."""
    checks = {
        "retired": col("invalid_reason").isNull(),
        "not_standard": col("standard_concept") == "S",
        "wrong_domain": col("domain_id") == domain,
    }
    if classes is not None:
        checks["wrong_class"] = col("concept_class_id").isin(*classes)
    return checks


def filter_valid_standard_concepts(
    candidates: DataFrame,
    concept: DataFrame,
    domain: str,
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Filter ``candidates`` to valid, standard concepts in the given domain and classes."""
    valid_concepts = reduce(
        DataFrame.where, build_validity_checks(domain, classes).values(), concept
    )
    return valid_concepts.select("concept_id").join(
        candidates, "concept_id", "left_semi"
    )


def find_procedure_candidates(tables: ClinicalTables) -> DataFrame:
    """Return concepts matching an intensive-care procedure term, and their descendants."""
    seeds = find_concepts_by_pattern(
        tables.read("concept"),
        "Procedure",
        codes.ICU_PROCEDURE_TERMS,
        codes.PROCEDURE_VOCABULARIES,
    )
    return get_seeds_and_descendants(seeds, tables.read("concept_ancestor"))


def find_vasopressor_candidates(tables: ClinicalTables) -> DataFrame:
    """Return the vasopressor ingredient concepts and their descendants."""
    seeds = find_concepts_by_name(
        tables.read("concept"),
        "Drug",
        "RxNorm",
        "Ingredient",
        codes.VASOPRESSOR_INGREDIENTS,
    )
    return get_seeds_and_descendants(seeds, tables.read("concept_ancestor"))


def procedure_concept_set(tables: ClinicalTables) -> DataFrame:
    """Return standard concepts for ventilation, intubation, arterial lines and central lines."""
    candidates = find_procedure_candidates(tables)
    return filter_valid_standard_concepts(
        candidates, tables.read("concept"), "Procedure"
    )


def vasopressor_concept_set(tables: ClinicalTables) -> DataFrame:
    """Return standard concepts for vasopressor ingredients and their products."""
    return filter_valid_standard_concepts(
        find_vasopressor_candidates(tables),
        tables.read("concept"),
        "Drug",
        codes.VASOPRESSOR_CLASSES,
    )


def register_procedure_set(tables: ClinicalTables) -> DataFrame:
    """Materialize the procedure set and register it as ``PROCEDURE_VIEW`` for later jobs."""
    return materialize(procedure_concept_set(tables), PROCEDURE_VIEW)


def register_vasopressor_set(tables: ClinicalTables) -> DataFrame:
    """Materialize the vasopressor set and register it as ``VASOPRESSOR_VIEW`` for later jobs."""
    return materialize(vasopressor_concept_set(tables), VASOPRESSOR_VIEW)


def find_iv_route_concepts(tables: ClinicalTables) -> DataFrame:
    """Return intravenous route concepts, including retired ones, as old records still use them."""
    return find_concepts_by_pattern(
        tables.read("concept"), "Route", [codes.IV_ROUTE_TERM]
    )
