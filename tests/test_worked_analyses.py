"""Test the analysis jobs against hand-computed results, with events on every boundary."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, at, collect_rows, run_jobs_concurrently
from tests.test_worked_examples import SECOND, YEAR_9999
from tests.ward import DIABETES, GLUCOSE, INSULIN, VENTILATION, Ward
from wardspan import StudyConfig
from wardspan.cli import jobs
from wardspan.models import survival
from wardspan.operators.frames import small_frame

CASES: dict[str, tuple[Ward, list[tuple]]] = {}


def case(job: str, *expected_rows: tuple) -> Ward:
    """Register the exact rows expected from ``job`` and return a new ``Ward`` with one patient."""
    CASES[job] = Ward().patient("first"), list(expected_rows)
    return CASES[job][0]


ward = case("vasopressor_hours", ("1-1-1", 6, 0.0, 3, 6.0), ("2-1-1", 1, 4.0, 0, 0.0))
ward.visits((10, 30)).infusion(2, 10).infusion(12, 14).infusion(12, 14).infusion(14, 16)
ward.infusion(17, 18).infusion(29, 40).infusion(30, 31)
ward.patient("an instant").visits((0, 10)).infusion(4, 4)
ward.patient("from discharge").visits((0, 10)).infusion(10, 12)

ward = case("peak_monitoring_window", ("1-1-1", at(1), 2, 3), ("2-1-1", at(30), 3, 2))
ward.visits((0, 100)).vitals(
    (1, 1), (1 + 30 * SECOND, 4), (2, 2), (25, 3), (50, 1), (51, 1)
)
ward.vitals((98, 1), (99, 1), (100, 1))
ward.patient("last minute").visits((0, 60)).vitals(
    (0, 1), (30, 1), (53.5, 2), (54 - SECOND, 2)
)

ward = case(
    "hourly_glucose_grid",
    ("1-1-1", 0, at(0), None, 1),
    ("1-1-1", 1, at(1), 100.0, 2),
    ("1-1-1", 2, at(2), None, 0),
    ("1-1-1", 3, at(3), 150.0, 1),
    ("2-1-1", 0, at(0), 95.0, 0),
)
ward.visits((0, 3.5)).glucose((1, 100), (2, None), (2.5, 150)).insulin(
    0, 1, 1.5, 3.75, 4
)
ward.patient("two values at once").visits((0, 1)).glucose((0, 95), (0, 90))

ward = case(
    "hypoglycemia_episodes",
    ("1-1-1", at(0), at(3), True, 2, 50.0),
    ("1-1-1", at(40), at(50), False, 1, 65.0),
)
ward.visits((0, 50)).glucose((-1, 40), (0, 69), (1, None), (2, 50), (2, 50), (3, 70))
ward.glucose((30, 60), (30, 80), (40, 65), (50, 90))

ward = case(
    "glucose_time_in_range",
    ("1-1-1", 2.0, 14.0, 4.0, 0.7, 60.0, 200.0, math.sqrt(3469)),
)
ward.visits((0, 30)).glucose((4, 60), (6, 70), (12, 180), (20, 200), (24, 10))

ward = case(
    "daily_icu_census",
    (1, date(2024, 1, 2), 2, 1, 1),
    (1, date(2024, 1, 3), 2, 1, 0),
    (2, date(2024, 1, 1), 0, 0, 1),
)
ward.visits((24, 72)).procedure(25)
ward.patient("two stays at once").visits((1, 60), (2, 3), (20, 30))
ward.patient("never at midnight").visits((5, 6), site="2").procedure(5)

ward = case(
    "icu_readmissions",
    ("1-1-1", "1-2-1", 0.0, True, False),
    ("2-1-1", "2-1-2", 720.0, False, True),
    ("2-1-2", None, None, None, None),
    ("3-1-1", None, None, None, None),
)
ward.visits((0, 10)).procedure(1).visits((5, 20), site="4")
ward.visits((10, 11), site="10").visits((10, 12), site="2")
ward.patient("on the last day").visits((0, 10), (730, 740)).procedure(1).procedure(731)
ward.patient("too late").visits((0, 10), (730 + SECOND, 740)).procedure(1)

ward = case(
    "overlapping_chains",
    (1, "1-2-1", "1-10-1", False, 6.0, 3),
    (2, "2-1-1", "2-1-2", True, 1.0, 0),
)
ward.visits((0, 10), site="10").visits((4, 12), site="2").visits((12, 14), site="3")
ward.visits((5, 5), site="4").vitals((3, 1), (4, 1), (4, 1), (9, 1), (10, 1))
ward.patient("split stay").visits((0, 100), (1, 2), (20, 21))

ward = case(
    "measurement_coverage",
    (date(2024, 1, 1), 5, 1, 2, 2, 0),
    (date(2024, 2, 1), 1, 0, 0, 0, 1),
    (None, 1, 0, 0, 0, 1),
)
ward.visits((10, 20)).vitals((3, 1), (4, 1), (10, 1), (20, 1), (26, 1))
ward.measurement(1, None, day=date(2024, 2, 9)).measurement(1, None)

ward = case(
    "glucose_unit_audit",
    (1, "mg/dl", 1, 0, 0, 100.0),
    (1, "mmol/l", 1, 1, 0, 5.5),
    (None, "(none)", 2, 1, 1, 1060.0),
)
ward.visits((0, 10)).measurement(GLUCOSE, 0, 100, "mg/dL").measurement(
    GLUCOSE, 2, 5.5, " MMOL/L"
)
ward.glucose((3, None), (10, 120)).measurement(GLUCOSE, None, 2000)

ward = case(
    "hospital_free_days",
    ("1-1-1", 4.0, False, 24.0, 24.0),
    ("2-1-1", 2.0, True, 8.0, 0.0),
    ("3-1-1", 1.5, True, 0.0, 0.0),
)
ward.visits((0, 48), (648, 720)).procedure(1).visits((24, 72), site="2").died(30)
ward.patient("dies at home").visits((0, 48)).procedure(1).died(11).died(20)
ward.patient("dies on the first day").visits((12, 48)).procedure(12).died(1)

ward = case(
    "icu_care_periods",
    ("1-1-1", 1, at(0), at(72), 72.0, 1, 2, 0),
    ("1-1-1", 2, at(96), at(100), 4.0, 0, 0, 1),
    ("2-1-1", 1, at(48), at(72), 24.0, 1, 0, 0),
)
ward.visits((0, 100)).procedure(1).infusion(30, 48).vitals(
    *((96 + n / 2, n) for n in range(6))
)
ward.patient("never discharged").visits((0, YEAR_9999)).procedure(48)

ward = case(
    "stay_history_features",
    ("1-1-1", INSULIN, 5, 4, 2, 1),
    ("1-1-1", DIABETES, 1, 0, 0, 366),
    ("1-1-2", INSULIN, 6, 4, 2, 1),
    ("1-1-2", DIABETES, 1, 0, 0, 367),
    ("1-1-2", VENTILATION, 1, 1, 1, 1),
)
ward.visits((5, 10), (30, 40)).procedure(5).procedure(30).glucose((5, 99), (30, 99))
ward.insulin(*(-24 * days for days in (366, 365, 31, 30, 1, 0)))
ward.diagnosis(DIABETES, date(2022, 12, 31)).diagnosis(DIABETES)

INDEX_STAY_SCHEMA = "src_name int, glucose_category_twa string, insulin int, survival_time double, status int"
FOLLOW_UP_ROWS = [
    (1, "Normal", 1, 1.0, 1),
    (1, "Normal", 1, 1.0, 0),
    (1, "Normal", 1, 2.5, 1),
    (1, "Normal", 1, 3.0, 0),
    (1, "Normal", 0, 2.0, 1),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("wards")

    def run_job(job: str) -> list[tuple]:
        return collect_rows(jobs()[job](spark, CASES[job][0].write(base_dir / job)))

    yield from run_jobs_concurrently(request, run_job)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])


@pytest.mark.parametrize(
    ("rate", "hours"),
    [(1.0, lambda days: (240, 264)), (0.0, lambda days: (0, 24 * days))],
)
def test_care_periods_are_consistent_across_long_stay_threshold(
    spark, tmp_path, rate, hours
):
    ward = Ward()
    for days in (1000, 1001):
        ward.patient(str(days)).visits((0, 24 * days)).observations(*range(240, 264))
    config = StudyConfig(rate_min_threshold=rate, min_types_threshold=0)
    actual = jobs()["icu_care_periods"](spark, ward.write(tmp_path), config)
    expected = [
        (f"{days - 999}-1-1", 1, *map(at, hours(days))) for days in (1000, 1001)
    ]
    assert_same_rows((row[:4] for row in collect_rows(actual)), expected)


def test_survival_curves(spark):
    stays = small_frame(spark, FOLLOW_UP_ROWS, INDEX_STAY_SCHEMA)
    curves = survival.survival_curves(stays, StudyConfig(follow_up_days=3))
    expected = [
        (1, 0, 4, 0, 1.0, 0.0),
        (1, 1, 4, 1, 0.75, 0.75 * math.sqrt(1 / 12)),
        (1, 2, 2, 1, 0.75, 0.75 * math.sqrt(1 / 12)),
        (1, 3, 1, 2, 0.375, 0.375 * math.sqrt(1 / 12 + 1 / 2)),
        (0, 0, 1, 0, 1.0, 0.0),
        (0, 1, 1, 0, 1.0, 0.0),
        (0, 2, 1, 1, 0.0, None),
        (0, 3, 0, 1, 0.0, None),
    ]
    assert_same_rows(collect_rows(curves.drop("glucose_category_twa")), expected)


def test_insulin_logrank_test(spark):
    rows = [*FOLLOW_UP_ROWS, (2, "Normal", 1, 1.5, 1), (1, "Hypoglycemic", 0, 3.0, 0)]
    actual = survival.insulin_logrank_test(small_frame(spark, rows, INDEX_STAY_SCHEMA))
    expected = [("Normal", 6, 3, 52 / 15, 86 / 225, 49 / 86)]
    expected += [("Hypoglycemic", 1, 0, 0.0, 0.0, None)]
    assert_same_rows(collect_rows(actual), expected)


def test_discharge_competing_risks(spark):
    time_ddl = "first_measurement timestamp_ntz, chain_end timestamp_ntz"
    intervals = enumerate([(0, 24), (0, 24 + SECOND), (0, 48), (5, 9), (0, 49)])
    rows = [
        (person, "Normal", at(start), at(end)) for person, (start, end) in intervals
    ]
    stays = small_frame(
        spark, rows, f"person_id long, glucose_category_twa string, {time_ddl}"
    )
    death_rows = [
        (person, date(2024, 1, day)) for person, day in [(1, 3), (2, 3), (2, 9), (3, 1)]
    ]
    deaths = small_frame(spark, death_rows, "person_id long, death_date date")
    actual = survival.discharge_competing_risks(
        stays, deaths, StudyConfig(follow_up_days=2)
    )
    expected = [
        (0, 5, 4, 0, 1, 0.0, 0.2),
        (1, 5, 3, 1, 1, 0.2, 0.2),
        (2, 5, 1, 2, 2, 0.4, 0.4),
    ]
    assert_same_rows(collect_rows(actual.drop("glucose_category_twa")), expected)
