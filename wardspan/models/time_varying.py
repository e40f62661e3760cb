"""Estimate the effect of insulin on survival with glucose as a time-varying confounder.

Glucose both drives dosing and responds to it. Adjusting for daily glucose would hide the effect
mediated by glucose, while not adjusting would leave confounding by indication. A marginal
structural model (Robins et al., 2000) weights each patient-day by the inverse probability of the
insulin history up to that day. In the weighted data, dosing no longer depends on glucose.

Time is measured in calendar days because deaths have no time of day. The admission day is the
baseline. On each later hospital day, insulin depends on what was known before that day, and the
outcome is death on the following day. Insulin is only recorded in hospital, so patients are
compared at equal time in hospital; otherwise length of stay would confound its effect.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    posexplode,
    sequence,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import indicator
from wardspan.functions.times import MICROSECOND
from wardspan.models.logistic import (
    clustered_covariance,
    fit_logistic,
    predict_probability,
)
from wardspan.models.newton import Z_95
from wardspan.operators.frames import small_frame, union_by_name
from wardspan.operators.intervals import events_in_window
from wardspan.sources.scratch import materialize

BASELINE_TERMS = (
    "age_decades",
    "male",
    "prior_score",
    "admission_insulin",
    "admission_high",
    "admission_low",
)
# Starting and continuing insulin are different decisions, so each has its own glucose level term.
GLUCOSE_TERMS = (
    "glucose_known",
    "glucose_high",
    "glucose_low",
    "level_before_insulin",
    "level_on_insulin",
)
_DOSING_TERMS = (
    *BASELINE_TERMS,
    "log_day",
    "insulin_begun",
    "insulin_yesterday",
    *GLUCOSE_TERMS,
)
_OUTCOME_TERMS = (
    "insulin_days",
    *BASELINE_TERMS,
    "log_day",
    "weeks",
    "admitted",
    "days_admitted",
)
_ESTIMATORS = ("weighted", "unweighted")
_REPORT_SCHEMA = (
    "estimator string, hazard_ratio double, ci_low double, ci_high double, std_error double,"
    " persons bigint, person_days bigint, deaths bigint, mean_weight double, max_weight double,"
    " dead_by_first_day bigint"
)


def patient_days(
    stays: DataFrame,
    readings: DataFrame,
    doses: DataFrame,
    deaths: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> DataFrame:
    """Build one row of model terms per patient and follow-up ``day`` survived after admission.

    ``stays`` has one stay per patient with ``age_decades``, ``male`` and ``prior_score``. Patients
    are not censored at discharge; follow-up continues without insulin. A stay longer than the
    study's follow-up period is followed to its last day.
    """
    death_dates = deaths.groupBy("person_id").agg(
        F.min("death_date").alias("death_date")
    )
    day = col("day")
    death_day = _day_of_stay(col("death_date"))
    last_day = _day_of_stay(col("chain_end") - MICROSECOND)
    day_range = sequence(lit(0), greatest(last_day, lit(config.follow_up_days - 1)))
    terms = {
        **_history_terms(config),
        "log_day": log(day),
        "weeks": day / 7,
        "admitted": indicator(day <= last_day),
        "days_admitted": greatest(least(day, last_day), lit(0)),
        "dies_next_day": indicator(death_day == day + 1),
    }
    return (
        stays.join(death_dates, "person_id", "left")
        .withColumn("day", explode(day_range))
        .filter(death_day.isNull() | (day < death_day))
        .join(_daily_charting(stays, readings, doses), ["person_id", "day"], "left")
        .fillna({"insulin": 0})
        .withColumns(terms)
        .filter(day > 0)
        .select(
            "person_id", "day", "insulin", "age_decades", "male", "prior_score", *terms
        )
    )


def _day_of_stay(time: Column) -> Column:
    return datediff(time.cast("date"), col("chain_start").cast("date"))


def _daily_charting(
    stays: DataFrame, readings: DataFrame, doses: DataFrame
) -> DataFrame:
    """Aggregate each day of a stay to mean ``glucose`` and an ``insulin`` flag (1 if given)."""
    events = union_by_name(
        [
            readings.selectExpr("person_id", "reading_time AS time", "glucose"),
            doses.selectExpr("person_id", "dose_time AS time", "1 AS insulin"),
        ]
    )
    return (
        events_in_window(
            stays.select("person_id", "chain_start", "chain_end"), events, "time"
        )
        .groupBy("person_id", _day_of_stay(col("time")).alias("day"))
        .agg(avg("glucose").alias("glucose"), F.max("insulin").alias("insulin"))
    )


def _history_terms(config: StudyConfig) -> dict[str, Column]:
    """Build the history terms, forward-filling glucose from the last prior day with readings."""
    # Window partitions stay small: at most one row per day of a patient's follow-up.
    window = Window.partitionBy("person_id").orderBy("day")
    prior_days = window.rowsBetween(Window.unboundedPreceding, -1)
    last_glucose = last("glucose", ignorenulls=True).over(prior_days)
    first_glucose, first_insulin = (
        first(name).over(window) for name in ("glucose", "insulin")
    )
    low, high = config.normal_glucose
    insulin_started = F.max("insulin").over(prior_days)
    log_level = coalesce(log(last_glucose / high), lit(0.0))
    return {
        "admission_insulin": first_insulin,
        "admission_high": indicator(first_glucose > high),
        "admission_low": indicator(first_glucose < low),
        "glucose_known": indicator(last_glucose.isNotNull()),
        "glucose_high": indicator(last_glucose > high),
        "glucose_low": indicator(last_glucose < low),
        "level_before_insulin": log_level * (1 - insulin_started),
        "level_on_insulin": log_level * insulin_started,
        "insulin_begun": insulin_started,
        "insulin_yesterday": lag("insulin").over(window),
        "insulin_days": F.sum("insulin").over(window) - first_insulin,
    }


def with_treatment_weights(days: DataFrame) -> DataFrame:
    """Add ``weight``, the stabilized inverse probability of treatment weight.

    It is the ratio of the insulin history's probability without and with the glucose terms.
    """
    # The numerator model only zeroes the glucose terms, so both models fit in the same passes.
    masked_terms = {term: col(term) * (1 - col("blind")) for term in GLUCOSE_TERMS}
    training = days.filter("admitted = 1").withColumn("blind", explode(lit([0, 1])))
    fit = fit_logistic(
        training.withColumns(masked_terms), _DOSING_TERMS, "insulin", "blind", 2
    )
    denominator, numerator = (
        F.abs(
            1
            - col("insulin")
            - predict_probability(_DOSING_TERMS, fit.coefficients, model)
        )
        for model in ("0", "1")
    )
    log_ratio = when(col("admitted") == 1, log(numerator) - log(denominator)).otherwise(
        0.0
    )
    window = Window.partitionBy("person_id").orderBy("day")
    return days.withColumn("weight", exp(F.sum(log_ratio).over(window)))


def time_varying_insulin_effect(days: DataFrame, n_patients: int) -> DataFrame:
    """Estimate weighted and unweighted daily mortality hazard ratios per additional insulin day.

    The difference between the two rows reflects confounding by glucose. The confidence intervals
    are robust to the weighting. A mean weight far from 1 or an extreme maximum weight signals
    near-deterministic dosing, which makes the weighted estimate unreliable. ``days`` should be
    materialized.

    Of the ``n_patients`` admitted, those who die by the day after admission have no eligible
    treatment day. They are excluded from the fit and counted as ``dead_by_first_day``.
    """
    weighted = materialize(with_treatment_weights(days))
    stacked = weighted.select(
        "person_id",
        "day",
        "dies_next_day",
        *_OUTCOME_TERMS,
        posexplode(array("weight", lit(1.0))).alias("estimator", "weight"),
    )
    fit = fit_logistic(
        stacked, _OUTCOME_TERMS, "dies_next_day", "estimator", 2, "weight"
    )
    covariance = clustered_covariance(
        stacked, _OUTCOME_TERMS, "dies_next_day", fit, "estimator", "weight"
    )
    agg_exprs = (
        "count_if(day = 1)",
        "count(*)",
        "sum(dies_next_day)",
        "avg(weight)",
        "max(weight)",
    )
    report = []
    for index, *totals in sorted(
        stacked.groupBy("estimator").agg(*map(expr, agg_exprs)).collect()
    ):
        effect = fit.coefficients[index, 1]
        std_error = np.sqrt(max(covariance[index, 1, 1], 0.0))
        ratios = np.exp(effect + Z_95 * std_error * np.array([0, -1, 1]))
        report.append(
            (_ESTIMATORS[index], *ratios, std_error, *totals, n_patients - totals[0])
        )
    return small_frame(days.sparkSession, report, _REPORT_SCHEMA)
