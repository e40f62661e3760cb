"""Pre-admission history features for each stay, rolled up through the concept hierarchy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, unix_date, when

from wardspan.functions.times import event_time
from wardspan.operators.frames import distinct_keys, union_by_name
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY

LOOK_BACK_DAYS = (365, 30)
LOOK_BACK_COLUMNS = ("n_ever", *(f"n_{days}_days" for days in LOOK_BACK_DAYS))
# Each table's code column, followed by its time columns in order of preference.
_EVENT_COLUMNS = {
    "condition_occurrence": ("condition_concept_id", "condition_start_date"),
    "drug_exposure": (
        "drug_concept_id",
        "drug_exposure_start_datetime",
        "drug_exposure_start_date",
    ),
    "procedure_occurrence": (
        "procedure_concept_id",
        "procedure_datetime",
        "procedure_date",
    ),
}


def _epoch_day(*time_cols: str) -> Column:
    return unix_date(event_time(*time_cols).cast("date")).alias("day")


def expand_to_ancestors(events: DataFrame, tables: ClinicalTables) -> DataFrame:
    """Emit each row once for its own ``code`` and once per ancestor, as ``concept_id``.

    ``events`` should be materialized.
    """
    hierarchy = tables.read("concept_ancestor").toDF("concept_id", "code")
    ancestor_rows = events.join(
        hierarchy.filter("concept_id != code").distinct(), "code"
    )
    return union_by_name([events.withColumn("concept_id", col("code")), ancestor_rows])


def _count_daily_events(tables: ClinicalTables) -> DataFrame:
    """Count ``events`` per patient, ``concept_id`` and ``day``, including descendant concepts."""
    events = union_by_name(
        tables.read(name, "person_id", code_col, *time_cols).select(
            "person_id", col(code_col).alias("code"), _epoch_day(*time_cols)
        )
        for name, (code_col, *time_cols) in _EVENT_COLUMNS.items()
    )
    code_counts = materialize(
        events.dropna().filter("code != 0").groupBy(events.columns).count()
    )
    return (
        expand_to_ancestors(code_counts, tables)
        .groupBy("person_id", "concept_id", "day")
        .agg(F.sum("count").alias("events"))
    )


def stay_history_features(stays: DataFrame, tables: ClinicalTables) -> DataFrame:
    """Compute all-time counts, lookback counts and recency of prior events per stay and concept.

    Only events before the admission day count. To avoid joining stays to events, admission days
    are unioned into the daily counts, which have at most one row per patient, concept and day.
    Lookback counts are then differences of running totals.
    """
    admissions = materialize(
        stays.select(CHAIN_KEY, "person_id", _epoch_day("chain_start"))
    )
    patients = materialize(distinct_keys(admissions, ["person_id"]))
    daily_counts = materialize(_count_daily_events(tables.for_patients(patients)))
    partition_keys = ["person_id", "concept_id"]
    admission_concepts = (
        daily_counts.groupBy(partition_keys)
        .agg(F.min("day").alias("first_day"))
        .join(distinct_keys(admissions, ["person_id", "day"]), "person_id")
        .filter("first_day < day")
        .drop("first_day")
    )

    def cumulative_window(days_before: int) -> Window:
        window = Window.partitionBy(partition_keys).orderBy("day")
        return window.rangeBetween(Window.unboundedPreceding, -days_before)

    def running_total(days_before: int) -> Column:
        return coalesce(F.sum("events").over(cumulative_window(days_before)), lit(0))

    last_event_day = F.max(when(isnotnull("events"), col("day"))).over(
        cumulative_window(1)
    )
    features = {
        "n_ever": running_total(1),
        **{
            f"n_{days}_days": running_total(1) - running_total(days + 1)
            for days in LOOK_BACK_DAYS
        },
        "days_since_last": col("day") - last_event_day,
    }
    feature_rows = (
        union_by_name([daily_counts, admission_concepts])
        .withColumns(features)
        .filter(isnull("events"))
    )
    return feature_rows.join(admissions, ["person_id", "day"]).select(
        CHAIN_KEY, "concept_id", *features
    )
