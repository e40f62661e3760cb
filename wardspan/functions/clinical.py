"""The study's row-level rules: stay IDs, ICU criteria, outcomes and categories."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract,
    try_subtract,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import band, indicator, row_sum
from wardspan.functions.times import DAY, elapsed, event_time

# OMOP gender concepts.
MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532

# Band labels with their inclusive upper bounds.
INSULIN_BANDS = {"0": 0, "1-2": 2, "3-5": 5, "6-10": 10, ">10": math.inf}
COMORBIDITY_GROUPS = {"0": 0, "1": 1, "2": 2, "3": 3, "4+": math.inf}

# Levels of the cohort's categorical columns in reporting order; the first is the reference level.
LEVELS = {
    "sex": ("Male", "Female"),
    "glucose_category_twa": ("Normal", "Hypoglycemic", "Hyperglycemic"),
    "glucose_qc_flag": ("Valid", "Low implausible", "High implausible", "Missing"),
    "insulin_adm_cat_24h": tuple(INSULIN_BANDS),
    "insulin_bin": ("0", "1"),
    "comorbidity_group": tuple(COMORBIDITY_GROUPS),
}


def is_integer_text(text: Column) -> Column:
    """Check whether ``text`` is ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z")


def study_site(src_name: Column, config: StudyConfig = PROTOCOL_CONFIG) -> Column:
    """Parse the site number from ``src_name``, returning null if it is not a study site."""
    site = src_name.try_cast("int")
    return when(is_integer_text(src_name) & site.between(*config.site_range), site)


def global_chain_id(person_id: Column, site: Column, chain_id: Column) -> Column:
    """Build a stay ID in the format ``person-site-number``."""
    return concat_ws("-", person_id, site, chain_id)


def parse_chain_number(label: Column) -> Column:
    """Parse the integer after a stay ID's last hyphen, returning null if there is none."""
    return regexp_extract(label, r"-([0-9]+)\z", 1).try_cast("int")


def combined_rate(measurement_rate: Column, observation_rate: Column) -> Column:
    """Return the higher charting rate, since sites record monitoring in one table or the other."""
    return greatest(measurement_rate, observation_rate)


def meets_monitoring_rule(
    rate: Column, n_types: Column, config: StudyConfig = PROTOCOL_CONFIG
) -> Column:
    """Check whether charted minutes per hour and the distinct code count meet their thresholds."""
    return (rate >= config.rate_min_threshold) & (n_types >= config.min_types_threshold)


def meets_raw_rate_rule(
    raw_rate: Column, n_types: Column, config: StudyConfig = PROTOCOL_CONFIG
) -> Column:
    """Check whether rows per hour and the distinct code count meet their thresholds.

    This is the fallback for sites that record many results with the same timestamp.
    """
    return (raw_rate >= config.rate_raw_threshold) & (
        n_types >= config.min_types_threshold
    )


def meets_icu_rule(
    has_procedure: Column,
    has_drug: Column,
    has_monitoring: Column,
    raw_rate: Column,
    n_types: Column,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> Column:
    """Check whether a stay meets any of the four ICU criteria."""
    return (
        has_procedure
        | has_drug
        | has_monitoring
        | meets_raw_rate_rule(raw_rate, n_types, config)
    )


def age(year_of_birth: Column, config: StudyConfig = PROTOCOL_CONFIG) -> Column:
    """Compute age in the study's reference year, not at admission."""
    return try_subtract(lit(config.age_year), year_of_birth)


def sex_label(gender_concept_id: Column) -> Column:
    """Map an OMOP gender concept to ``Male``, ``Female`` or null."""
    return when(gender_concept_id == MALE_CONCEPT, "Male").when(
        gender_concept_id == FEMALE_CONCEPT, "Female"
    )


def index_time(first_measurement: Column, chain_start: Column) -> Column:
    """Return the start of follow-up: the first usable glucose reading, or else admission."""
    return coalesce(first_measurement, chain_start)


def censored_outcome(
    index_ts: Column, death_date: Column, config: StudyConfig = PROTOCOL_CONFIG
) -> tuple[Column, Column]:
    """Return survival time in days and death status, censored at the end of follow-up.

    Death dates are cast to midnight, so a death on the same day as ``index_ts`` precedes it.
    ``config.early_death`` determines the survival time in that case.
    """
    horizon = float(config.follow_up_days)
    days_to_death = elapsed(index_ts, event_time(death_date), DAY)
    early_death_days = 0.0 if config.early_death == "zero" else horizon
    survival_time = when(days_to_death < 0, early_death_days).otherwise(
        least(days_to_death, lit(horizon))
    )
    return survival_time, indicator(days_to_death <= horizon)


def glucose_category(glucose: Column, config: StudyConfig = PROTOCOL_CONFIG) -> Column:
    """Classify ``glucose`` as hypoglycemic, normal or hyperglycemic, preserving nulls."""
    low, high = config.normal_glucose
    return (
        when(glucose < low, "Hypoglycemic")
        .when(glucose <= high, "Normal")
        .when(glucose > high, "Hyperglycemic")
    )


def glucose_qc_flag(glucose: Column, config: StudyConfig = PROTOCOL_CONFIG) -> Column:
    """Flag an average glucose value as missing, implausible or valid."""
    low, high = config.plausible_glucose
    return (
        when(glucose.isNull(), "Missing")
        .when(glucose < low, "Low implausible")
        .when(glucose > high, "High implausible")
        .otherwise("Valid")
    )


def insulin_band(doses: Column) -> Column:
    """Bin a dose count into its insulin band."""
    return band(doses, INSULIN_BANDS)


def insulin_bin(doses: Column) -> Column:
    """Return ``"1"`` if any dose was given, otherwise ``"0"``."""
    return indicator(doses > 0).cast("string")


def comorbidity_score(flags: Iterable[str]) -> Column:
    """Return the unweighted sum of 0/1 flag columns."""
    return row_sum(col(flag) for flag in flags)


def comorbidity_group(score: Column) -> Column:
    """Bin a comorbidity score into its group."""
    return band(score, COMORBIDITY_GROUPS)
