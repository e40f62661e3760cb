"""Test the report and audit jobs against hand-computed results, including boundary values."""

import hmac
import math
from datetime import date

import pytest

from tests.support import assert_same_rows, at, collect_rows, run_jobs_concurrently
from tests.test_worked_examples import SECOND
from tests.ward import DIABETES, DOPAMINE, GLUCOSE, INSULIN, SEPSIS, VENTILATION, Ward
from wardspan.cli import jobs

CASES: dict[str, tuple[Ward, list[tuple]]] = {}


def case(job: str, *expected_rows: tuple) -> Ward:
    """Register the exact rows expected from ``job`` and return a new ``Ward`` with one patient."""
    CASES[job] = Ward().patient("first"), list(expected_rows)
    return CASES[job][0]


def make_distinct_measurements(
    num_codes: int, *hours: float
) -> list[tuple[float, int]]:
    """Return one ``(hour, code)`` pair per code, assigning ``hours`` round-robin."""
    return [(hours[code % len(hours)], code) for code in range(num_codes)]


def add_cohort_stay(ward: Ward, glucose: float = 100, hours: float = 10) -> Ward:
    return ward.visits((0, hours)).procedure(0).glucose((0, glucose))


ward = case(
    "correction_impact",
    ("split_stays", 4, 4, 1, 1, 2, 3, 1, 0, 0),
    ("measurement_counts", 4, 3, 0, 1, 2, 1, 0, 1, 0),
    ("early_deaths", 4, 4, 0, 0, 2, 2, 0, 0, 1),
)
ward.visits((0, 100), (1, 2), (20, 30)).procedure(25).glucose((21, 100)).died(30)
ward.patient("raw rate of just 2").visits((0, 3), (3, 6)).vitals(
    *make_distinct_measurements(5, 1)
)
ward.glucose((1, 100)).died(5).died(5)
ward.patient("dies on the day").visits((12, 48)).procedure(12).glucose((13, 100)).died(
    1
)
ward.patient("whole only if merged").visits((0, 30), (1, 2), (26, 60)).procedure(30)
ward.glucose((0, 100)).died(29)

ward = case(
    "gap_sensitivity",
    (0, 1, 5, 1, 0, 1.0),
    (90, 1, 4, 1, 1, 1.5),
    (360, 1, 3, 1, 1, 1.0),
    (720, 1, 2, 1, 1, 12.5),
    (1440, 1, 2, 1, 1, 12.5),
)
ward.visits(
    (0, 1), (1, 2), (3.5, 4), (10, 12), (24, 25), (49 + SECOND, 49 + SECOND)
).procedure(2)

ward = case(
    "site_adjusted_icu",
    ("1-1-1", 1, 0.3, False, True, True),
    ("2-1-1", 1, 0.3, False, True, True),
    ("3-1-1", 1, 0.3, False, False, False),
    ("4-1-1", 1, 0.3, True, False, True),
    ("5-1-1", 1, 0.3, False, False, False),
)
ward.visits((0, 10)).procedure(1)
ward.patient("raw rate").visits((0, 10)).vitals(*make_distinct_measurements(20, 1))
ward.patient("below the threshold").visits((0, 10)).vitals(
    *make_distinct_measurements(6, 1, 2)
)
ward.patient("on the threshold").visits((0, 10)).vitals(
    *make_distinct_measurements(6, 1, 2, 3)
)
ward.patient("too few kinds").visits((0, 10)).vitals(
    *make_distinct_measurements(5, 1, 2, 3, 4)
)

ward = case(
    "reason_overlap",
    (1, True, True, False, False, 1, 0.2),
    (1, False, False, True, False, 1, 0.2),
    (1, False, False, False, True, 1, 0.2),
    (1, False, False, False, False, 2, 0.4),
    (2, False, False, False, False, 1, 1.0),
)
ward.visits((5, 10)).procedure(5).infusion(1, 5).visits((20, 30), site="2")
ward.patient("a minute an hour").visits((0, 6)).vitals(
    *make_distinct_measurements(6, *range(6))
)
ward.patient("two rows an hour").visits((0, 3)).vitals(
    *make_distinct_measurements(6, 0)
)
ward.patient("a second too long").visits((0, 3 + SECOND)).vitals(
    *make_distinct_measurements(6, 0)
)
ward.patient("a kind too few").visits((0, 1)).vitals(*make_distinct_measurements(5, 0))

ward = case(
    "cohort_attrition",
    *(
        (site, 1, "all", *counts)
        for site, *counts in [(0, 5, 4, 0), (1, 4, 4, 0), (2, 1, 1, 0)]
    ),
    *(
        (site, 2, "adult", *counts)
        for site, *counts in [(0, 4, 3, 1), (1, 3, 3, 1), (2, 1, 1, 0)]
    ),
    *(
        (site, 3, "icu", *counts)
        for site, *counts in [(0, 3, 3, 1), (1, 3, 3, 0), (2, 0, 0, 1)]
    ),
    *(
        (site, 4, "glucose", *counts)
        for site, *counts in [(0, 2, 2, 1), (1, 2, 2, 1), (2, 0, 0, 0)]
    ),
    *(
        (site, 5, "plausible", *counts)
        for site, *counts in [(0, 1, 1, 1), (1, 1, 1, 1), (2, 0, 0, 0)]
    ),
)
add_cohort_stay(ward, glucose=30).visits((50, 60), site="2")
add_cohort_stay(ward.patient("seventeen", born=2008))
ward.patient("eighteen, measured late", born=2007).visits((0, 30)).procedure(0).glucose(
    (24, 100)
)
add_cohort_stay(ward.patient("implausible"), glucose=1000.5)

ABSENT_FLAGS = (
    """has_drugs hypertension heart_failure copd cancer sepsis malnutrition vte aki
    endstage_renal_failure liver_cirrhosis ischemic_stroke""".split()
)
ward = case(
    "baseline_characteristics",
    ("age", 2, 70.0, math.sqrt(50), 2, 50.0, math.sqrt(50), 20 / math.sqrt(50)),
    ("twa_glucose", 2, 150.0, math.sqrt(5000), 2, 100.0, 0.0, 1.0),
    ("hospital_los_hours", 2, 10.0, 0.0, 2, 10.0, 0.0, None),
    ("comorbidity_score", 2, 0.5, math.sqrt(0.5), 2, 0.0, 0.0, 1.0),
    ("diabetes", 2, 0.5, math.sqrt(0.5), 2, 0.0, 0.0, 1.0),
    ("has_procedure", 2, 1.0, 0.0, 2, 1.0, 0.0, None),
    ("male", 2, 0.5, math.sqrt(0.5), 1, 1.0, None, None),
    *((name, 2, 0.0, 0.0, 2, 0.0, 0.0, None) for name in ABSENT_FLAGS),
)
add_cohort_stay(ward).insulin(0).diagnosis(DIABETES)
add_cohort_stay(ward.patient("dosed last second", 1950, sex=8532), glucose=200).insulin(
    24 - SECOND
)
add_cohort_stay(ward.patient("dosed before", 1970)).insulin(-SECOND)
add_cohort_stay(ward.patient("dosed after", 1980, sex=None)).insulin(24)

ward = case(
    "mortality_by_glucose_and_insulin",
    ("Normal", "1-2", 1, 1, 1.0, 10.0, 100.0),
    ("Normal", "3-5", 1, 0, 0.0, 28.0, 0.0),
    ("Hyperglycemic", "1-2", 1, 1, 1.0, 0.0, None),
    ("Normal", "All", 2, 1, 0.5, 38.0, 1000 / 38),
    ("Hyperglycemic", "All", 1, 1, 1.0, 0.0, None),
    ("All", "1-2", 2, 2, 1.0, 10.0, 200.0),
    ("All", "3-5", 1, 0, 0.0, 28.0, 0.0),
    ("All", "All", 3, 2, 2 / 3, 38.0, 2000 / 38),
)
add_cohort_stay(ward, glucose=180).insulin(1, 2).died(11).died(20)
add_cohort_stay(ward.patient("survives"), glucose=70).insulin(1, 2, 3)
add_cohort_stay(ward.patient("dies at once"), glucose=180.5).insulin(1).died(1)

ward = case(
    "concept_set_losses",
    ("procedure", 201, "unknown", 0, 0),
    ("procedure", 202, "retired", 3, 2),
    ("procedure", 203, "not_standard", 0, 0),
    ("procedure", 204, "wrong_domain", 0, 0),
    ("vasopressor", INSULIN, "wrong_class", 1, 1),
)
ward.descendant(VENTILATION, 201).descendant(
    VENTILATION, 202, "Procedure", "", "", None, ""
)
ward.descendant(VENTILATION, 203, "Drug", "", "", "C")
ward.descendant(VENTILATION, 204, None, "", "", "S")
ward.descendant(VENTILATION, 205, "Procedure", "", "", "S")
ward.descendant(DOPAMINE, INSULIN, "Drug", "RxNorm", "Branded Pack", "S")
ward.procedure(1, code=202).procedure(1, code=202).procedure(1, code=205)
ward.patient("second").procedure(None, code=202).procedure(1, code=INSULIN).insulin(1)

ward = case(
    "source_quality_checks",
    ("visit_occurrence", 3, 1, 0, 3, 1, 0),
    ("procedure_occurrence", 4, 0, 0, 0, 1, 2),
    ("drug_exposure", 1, 0, 1, 0, 0, 0),
    ("measurement", 3, 1, 0, 3, 0, 0),
    ("observation", 0, 0, 0, 0, 0, 0),
    ("condition_occurrence", 1, 0, 0, 1, 1, 0),
)
ward.died(2).died(9).visits((0, 100), (0, 100), (None, 1)).diagnosis(0)
ward.procedure(48 - SECOND, date(2024, 1, 3)).procedure(48).procedure(
    None, date(2024, 1, 3)
)
ward.procedure(None).glucose((1, math.nan), (1, math.nan), (1, None))
ward.patient("unregistered").infusion(1, 2).records["person"].pop()

ward = case(
    "prior_comorbidities",
    ("1-1-1", 0, *[0] * 11, 0, 1),
    ("1-1-2", 1, *[0] * 11, 1, 1),
    ("2-1-1", 0, *[0] * 11, 0, 1),
)
ward.visits((1, 2), (24, 30)).diagnosis(DIABETES, date(2024, 1, 2))
ward.diagnosis(DIABETES, date(2024, 5, 1)).diagnosis(SEPSIS, date(2020, 1, 1))
ward.patient("undated").visits((0, 1)).diagnosis(DIABETES)

ward = case(
    "insulin_glucose_response",
    (1, 1, at(10), at(10), 120.0, at(16), 90.0),
    (2, 1, at(30), at(24), 80.0, None, None),
    (3, 1, at(50), None, None, None, None),
)
ward.insulin(10, 30, 50).glucose(
    (10, 100), (10, 120), (11, None), (12, math.nan), (16, 90)
)
ward.glucose((24, 80), (36 + SECOND, 70), (44 - SECOND, 60))

ward = case(
    "first_day_measurement_summary",
    ("1-1-1", 7, 3, 10.0, 30.0, 10.0, 20.0, 20.0),
    ("1-1-1", 0, 1, 5.0, 5.0, 5.0, 5.0, 5.0),
)
ward.visits((0, 30)).measurement(0, 24 - SECOND, 5).measurement(8, 1)
for hour, value in [
    (-1, 99),
    (0, 10),
    (6, 30),
    (6, 5),
    (12, math.nan),
    (18, 20),
    (24, 99),
]:
    ward.measurement(7, hour, value)

ward = case(
    "first_day_glucose_harmonized",
    ("1-1-1", 437.8, 545.0, "Hyperglycemic"),
    ("2-1-1", 1001.0, None, None),
    ("3-1-1", 30.0, 30.0, "Hypoglycemic"),
)
ward.visits((0, 10)).measurement(GLUCOSE, 0, 5, " MMOL/L ").glucose(
    (0, 80), (4, 29), (6, 1000)
)
ward.patient("nothing left").visits((0, 10)).glucose((0, 1001))
ward.patient("another unit").visits((0, 10)).measurement(GLUCOSE, 0, 30, "mmol")

ward = case(
    "icu_flag_validation",
    (1, 5, 3, 1.5, 1.5, 0.0, 2.0, 1.0, 2 / 3.5, 0.5, 1.0),
    (2, 1, 0, None, None, 0.0, 0.0, None, None, None, None),
)
ward.procedure(0).visits((0, 1)).review(" YES ", 2).visits((1, 2)).review("no", 1)
ward.review("no", None).review("unsure", 3)
ward.patient("tied").procedure(0).visits((0, 1)).review("yes").review("No")
ward.visits((50, 60)).review("no").visits((90, 99)).review("yes?")
ward.patient("unreviewed").procedure(0).visits((0, 1)).visits((0, 1), site="2")
ward.visits((0, 1), kind=9202).review("yes")

SITE_PSEUDONYM = hmac.new(b"example-key", b"site:1", "sha256").hexdigest()
ward = case(
    "reidentification_risk",
    (65, "Male", SITE_PSEUDONYM, 0, 1, 2, 1.0, True),
    (65, "Male", SITE_PSEUDONYM, 1, 1, 1, 1.0, True),
    (90, "Unknown", SITE_PSEUDONYM, 0, 5, 5, 0.2, False),
)
add_cohort_stay(ward, hours=24 - SECOND).visits((50, 60)).procedure(50).glucose(
    (50, 99)
).died(9).died(9)
add_cohort_stay(ward.patient("a whole day"), hours=24)
for born in range(1931, 1936):
    add_cohort_stay(ward.patient(str(born), born, sex=None))

ward = case(
    "insulin_outcome_scan",
    (DIABETES, 2, 2, 2, 0, None, 1 / 3, 2 / 3),
    (201, 3, 2, 2, 0, None, 0.6, 0.8),
    (202, 2, 2, 2, 0, None, 1 / 3, 2 / 3),
    (SEPSIS, 3, 1, 2, 1, 2 / 3, 1.0, 1.0),
)
ward.descendant(DIABETES, 201).descendant(202, 201).descendant(202, DIABETES)
add_cohort_stay(ward).insulin(1).diagnosis(201, date(2024, 1, 3)).diagnosis(
    SEPSIS, date(2024, 1, 9)
)
add_cohort_stay(ward.patient("last day")).insulin(1).diagnosis(
    DIABETES, date(2024, 1, 29)
)
add_cohort_stay(ward.patient("too early")).insulin(1).diagnosis(
    DIABETES, date(2024, 1, 2)
)
ward.diagnosis(201, date(2024, 1, 9))
add_cohort_stay(ward.patient("too late")).diagnosis(DIABETES, date(2024, 1, 30))
add_cohort_stay(ward.patient("undated")).diagnosis(DIABETES).diagnosis(
    SEPSIS, date(2024, 1, 9)
)


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("wards")

    def run_job(job: str) -> list[tuple]:
        return collect_rows(jobs()[job](spark, CASES[job][0].write(base_dir / job)))

    yield from run_jobs_concurrently(request, run_job)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(reports, job):
    assert_same_rows(reports[job].result(), CASES[job][1])
