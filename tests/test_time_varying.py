"""Marginal structural model tests on hand-built patients and a simulation with a known effect."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.simulation import expit
from tests.support import at, collect_rows
from wardspan.models.time_varying import patient_days, time_varying_insulin_effect
from wardspan.operators.frames import small_frame
from wardspan.sources.scratch import materialize


def build_patient_days(spark, stays, readings, doses, deaths):
    bounds_ddl = "chain_start timestamp_ntz, chain_end timestamp_ntz"
    stays_df = small_frame(spark, stays, f"person_id long, {bounds_ddl}")
    return patient_days(
        stays_df.withColumns(
            dict.fromkeys(["age_decades", "male", "prior_score"], lit(0))
        ),
        small_frame(
            spark,
            readings,
            "person_id long, reading_time timestamp_ntz, glucose double",
        ),
        small_frame(spark, doses, "person_id long, dose_time timestamp_ntz"),
        small_frame(spark, deaths, "person_id long, death_date date"),
    )


def test_daily_covariates_do_not_leak_future_data(spark):
    days_df = build_patient_days(
        spark,
        stays=[(1, at(20), at(80)), (2, at(20), at(30))],
        readings=[
            (1, at(10), 50.0),
            (1, at(30), 200.0),
            (1, at(31), 300.0),
            (1, at(75), 60.0),
        ],
        doses=[(1, at(21)), (1, at(50)), (1, at(51)), (1, at(90))],
        deaths=[(1, at(120).date()), (1, at(240).date()), (2, at(24).date())],
    )
    terms = "insulin", "insulin_days", "glucose_high", "glucose_low"
    assert sorted(
        collect_rows(days_df.select("day", *terms, "admitted", "dies_next_day"))
    ) == [
        (1, 0, 0, 0, 0, 1, 0),
        (2, 1, 1, 1, 0, 1, 0),
        (3, 0, 1, 1, 0, 1, 0),
        (4, 0, 1, 0, 1, 0, 1),
    ]


def test_follow_up_extends_to_discharge_for_long_stays(spark):
    stays = [(1, at(0), at(24 * 40)), (2, at(0), at(30))]
    days_df = build_patient_days(
        spark, stays, readings=[], doses=[(1, at(24 * 35))], deaths=[]
    )
    last_df = days_df.groupBy("person_id").agg(
        F.max("day"), F.max(col("day") * col("insulin"))
    )
    assert sorted(collect_rows(last_df)) == [(1, 39, 35), (2, 27, 0)]


def test_weighting_removes_confounding_by_indication(spark):
    rng, n_patients = np.random.default_rng(0), 6000
    sick = rng.random(n_patients) < 0.4
    alive, high_glucose = np.ones(n_patients, bool), np.zeros(n_patients, bool)
    readings, doses, deaths = [], [], []
    for day in range(1, 29):
        dies_today = alive & (rng.random(n_patients) < np.where(sick, 0.04, 0.004))
        deaths += [
            (person_id, at(24 * day).date()) for person_id in np.flatnonzero(dies_today)
        ]
        alive &= ~dies_today
        if day <= 5:
            # Prior-day glucose drives insulin, which lowers glucose but does not affect mortality.
            treated = alive & (rng.random(n_patients) < expit(1.5 * high_glucose - 1))
            high_glucose = rng.random(n_patients) < expit(
                3 * sick - 0.7 * treated - 1.2
            )
            doses += [
                (person_id, at(24 * day + 8)) for person_id in np.flatnonzero(treated)
            ]
            glucose = np.where(high_glucose, 250.0, 120.0)
            readings += [
                (p, at(24 * day + 9), glucose[p]) for p in np.flatnonzero(alive)
            ]
    stays = [(person_id, at(12), at(24 * 6)) for person_id in range(n_patients)]
    days_df = materialize(build_patient_days(spark, stays, readings, doses, deaths))
    weighted, unweighted = time_varying_insulin_effect(days_df, n_patients).collect()
    assert (
        weighted.dead_by_first_day == sum(day == at(24).date() for _, day in deaths) > 0
    )
    assert unweighted.ci_low > 1.1
    assert weighted.ci_low < 1 < weighted.ci_high < unweighted.ci_low
    assert weighted.mean_weight == pytest.approx(1, abs=0.05)
