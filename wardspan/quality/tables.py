"""Table-level checks for completeness, duplicates and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from wardspan.functions.numbers import sum_or_zero
from wardspan.functions.times import event_time
from wardspan.operators.frames import union_by_name, union_with_label
from wardspan.sources.schemas import OMOP_SCHEMAS
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary.audit import EVENT_CODE_COLUMNS

_CODE_COLUMNS = {"visit_occurrence": "visit_concept_id", **EVENT_CODE_COLUMNS}

# Event date columns for each table, in order of preference.
_DATE_COLUMNS = {
    "visit_occurrence": ("visit_start_datetime",),
    "procedure_occurrence": ("procedure_datetime", "procedure_date"),
    "drug_exposure": ("drug_exposure_start_datetime", "drug_exposure_start_date"),
    "measurement": ("measurement_datetime", "measurement_date"),
    "observation": ("observation_datetime", "observation_date"),
    "condition_occurrence": ("condition_start_date",),
}


def completeness(tables: ClinicalTables) -> DataFrame:
    """Count rows and nulls for every declared column, scanning each table once."""

    def count_nulls(df: DataFrame) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS n_rows,"
            f" count(*) - count({name}) AS n_missing)"
            for name in df.columns
        )
        return df.selectExpr(f"array({struct_exprs}) AS entries").select(
            inline("entries")
        )

    return union_with_label(
        {name: count_nulls(tables.read(name)) for name in OMOP_SCHEMAS}, "table_name"
    )


def source_quality_checks(tables: ClinicalTables) -> DataFrame:
    """Count duplicate, orphaned, unmapped, undated and post-death rows per clinical table.

    Rows are pre-aggregated by code, and by patient and day, so that frequent codes and high-volume
    patients don't skew the lookup joins.
    """
    findings = union_by_name(
        [
            _count_distinct_rows(tables),
            _code_findings(tables),
            _patient_findings(tables),
        ]
    )
    count_cols = ["n_unknown_person", "n_unmapped", "n_undated", "n_after_death"]
    return findings.groupBy("table_name").agg(
        sum_or_zero("n_rows").alias("n_rows"),
        (sum_or_zero("n_rows") - F.sum("n_distinct")).alias("n_repeated"),
        *(sum_or_zero(name).alias(name) for name in count_cols),
    )


def _count_distinct_rows(tables: ClinicalTables) -> DataFrame:
    """Count the distinct rows in each table, ignoring the primary key."""

    def count_distinct(name: str) -> DataFrame:
        df = tables.read(name, keep_nan=True).drop(f"{name}_id")
        return df.distinct().agg(count("*").alias("n_distinct"))

    return union_with_label(
        {name: count_distinct(name) for name in _CODE_COLUMNS}, "table_name"
    )


def _code_findings(tables: ClinicalTables) -> DataFrame:
    codes_by_table = {
        name: tables.read(name, code_col).toDF("code")
        for name, code_col in _CODE_COLUMNS.items()
    }
    mapped_concepts = tables.read("concept", "concept_id").filter(
        col("concept_id") != 0
    )
    return (
        union_with_label(codes_by_table, "table_name")
        .groupBy("table_name", "code")
        .agg(count("*").alias("n_rows"))
        .join(mapped_concepts, col("code") == col("concept_id"), "left")
        .selectExpr(
            "table_name", "n_rows", "if(concept_id IS NULL, n_rows, 0) AS n_unmapped"
        )
    )


def _patient_findings(tables: ClinicalTables) -> DataFrame:
    event_dates_by_table = {
        name: tables.read(name, "person_id", *date_cols).select(
            "person_id", event_time(*date_cols).cast("date").alias("day")
        )
        for name, date_cols in _DATE_COLUMNS.items()
    }
    registered_patients = tables.read("person", "person_id").withColumn(
        "registered", lit(True)
    )
    patients = (
        union_by_name([registered_patients, tables.read("death")])
        .groupBy("person_id")
        .agg(
            F.max("registered").alias("registered"),
            F.min("death_date").alias("death_date"),
        )
    )
    return (
        union_with_label(event_dates_by_table, "table_name")
        .groupBy("table_name", "person_id", "day")
        .count()
        .join(patients, "person_id", "left")
        .selectExpr(
            "table_name",
            "if(registered IS NULL, count, 0) AS n_unknown_person",
            "if(day IS NULL, count, 0) AS n_undated",
            "if(day > death_date, count, 0) AS n_after_death",
        )
    )
