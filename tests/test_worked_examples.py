"""Test the study protocol rules against hand-computed results."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from tests.support import at
from tests.ward import DIABETES, ORAL, SEPSIS, Ward
from wardspan import ClinicalTables, StudyConfig
from wardspan.cohort.assembly import merged_cohort
from wardspan.config import PROTOCOL_CONFIG
from wardspan.stays.markers import materialize_chain_markers
from wardspan.stays.queries import chain_visits

SECOND = 1 / 3600
YEAR_9999 = (date(9999, 12, 31) - date(2024, 1, 1)).days * 24
WARD = Ward()
EXPECTED = {}


def case(name: str, born: int | None = 1960, **expected_columns: list) -> Ward:
    """Add a patient and register their expected cohort column values, in admission order."""
    EXPECTED[name] = expected_columns
    return WARD.patient(name, born)


case("gap at the limit", chain_end=[at(20)]).visits((0, 10), (16, 20))
case("gap over the limit", chain_id=[1, 2]).visits((0, 10), (16 + SECOND, 20))
case("nested visit", chain_end=[at(100), at(21)]).visits((0, 100), (1, 2), (20, 21))
case("tied starts", chain_end=[at(50)]).visits((0, 50), (0, 1), (30, 31))
case("tied reversed visits", chain_id=[3]).visits((30, 0), (30, 0), (30, 40))
case("outpatient", chain_id=[]).visits((0, 10), site="annex", kind=9202)
case("missing times", chain_id=[]).visits((None, 10), (0, None), site="x")
case("other sites", chain_id=[]).visits((0, 9), site="0").visits((0, 9), site="14")
case("padded site", src_name=[3]).visits((0, 9), site=" 03").visits((9, 12), site="+3 ")
case("two sites", has_procedure=[True, True]).visits((0, 9)).visits(
    (0, 9), site="2"
).procedure(5)
case(
    "rows counted per visit",
    num_measurements=[20],
    meas_per_hour=[2.0],
    combined_min_events_per_hour=[0.1],
    icu_by_monitoring=[False],
    icu_level_care=[True],
).visits((0, 5), (5, 10)).vitals(*((1, code % 6) for code in range(10)))
case("monitoring limit", icu_by_monitoring=[True]).visits((0, 6)).vitals(
    *zip(range(6), range(6))
)
case("too few types", icu_level_care=[False]).visits((0, 6)).vitals(
    *((h, h % 5) for h in range(6))
)
case(
    "observations only", combined_min_events_per_hour=[2.0], icu_level_care=[False]
).visits((0, 6)).observations(*(half_hour / 2 for half_hour in range(12)))
case(
    "minute cut by another stay", distinct_minute_events=[1, 1], num_measurements=[2, 1]
).visits((0, 9)).visits((1 + 30 * SECOND, 9), site="2").vitals(
    (1 + 10 * SECOND, 1), (1 + 50 * SECOND, 1)
)
case("never discharged", num_measurements=[3]).visits((0, YEAR_9999)).vitals(
    (-1, 1), (5, 1), (5 + 1024 * 24, 1), (YEAR_9999 - 1, 1)
)
case("procedure at admission", has_procedure=[True]).visits((8, 20)).procedure(8)
case("procedure at discharge", has_procedure=[False]).visits((8, 20)).procedure(20)
case("procedure without time", has_procedure=[False]).visits((8, 20)).procedure(
    None, date(2024, 1, 1)
)
case("drug until admission", has_drugs=[True]).visits((8, 20)).infusion(2, 8)
case("drug from discharge", has_drugs=[False]).visits((8, 20)).infusion(20, 22)
case("drug never stopped", has_drugs=[True]).visits((9000, 9010)).infusion(2, YEAR_9999)
case("drug by mouth", has_drugs=[False]).visits((8, 20)).infusion(9, 10, ORAL)
case("drug without a route", has_drugs=[False]).visits((8, 20)).infusion(9, 10, None)
case("zero length", has_drugs=[True], meas_per_hour=[0.0]).visits((5, 5)).infusion(4, 6)
case("reversed", hospital_los_hours=[-6.0], meas_per_hour=[0.0]).visits((10, 4))
case("insulin after discharge", insulin_count=[2], insulin_adm_cat_24h=["1-2"]).visits(
    (0, 10)
).insulin(0, 23, 24)
case("weighted mean", twa_glucose=[3600 / 22], first_measurement=[at(2)]).visits(
    (0, 48)
).glucose((2, 100), (8, 200), (20, 150), (24, 999))
case("null reading", twa_glucose=[1000 / 6]).visits((0, 10)).glucose(
    (0, 100), (2, None), (6, 200)
)
case("NaN reading", twa_glucose=[100]).visits((0, 10)).glucose((0, 100), (0, math.nan))
case("same-time readings", twa_glucose=[300]).visits((0, 10)).glucose(
    (4, 300), (4, 100)
)
case("average on the limit", twa_glucose=[180], glucose_category_twa=["Normal"]).visits(
    (0, 21.000003)
).glucose((0, 179.9), (7.000001, 180.3), (14.000002, 179.8))
case("average a hair over", glucose_category_twa=["Hyperglycemic"]).visits(
    (0, 24)
).glucose((0, 181), (SECOND / 1e6, 180))
case("absurd reading", twa_glucose=[2.0**99]).visits((0, 2)).glucose(
    (0, 2.0**100), (1, 0)
)
case("survivor", survival_time=[28], status=[0]).visits((12, 20))
case("death on day 10", survival_time=[9.5], status=[1]).visits((12, 20)).died(11)
case("death on day 28", survival_time=[28], status=[1]).visits((0, 20)).died(29)
case("death after follow-up", survival_time=[28], status=[0]).visits((12, 20)).died(30)
case("same-day death", survival_time=[28], status=[1]).visits((12, 20)).died(1)
case("two death reports", status=[1, 1]).visits((0, 20)).died(5).died(5)
case("just adult", born=2007, age=[18]).visits((0, 9))
case("child", born=2008, age=[]).visits((0, 9))
case("unknown age", born=None, age=[]).visits((0, 9))
case("diagnosis with a self row", diabetes=[1], comorbidity_group=["1"]).visits(
    (0, 9)
).diagnosis(DIABETES)
case("diagnosis without one", sepsis=[0], comorbidity_group=["0"]).visits(
    (0, 9)
).diagnosis(SEPSIS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return ClinicalTables(spark, WARD.write(tmp_path_factory.mktemp("ward")))


def cohort_by_case(
    tables: ClinicalTables, config: StudyConfig
) -> dict[str, list[dict]]:
    case_names = {person_id: name for name, person_id in WARD.patients.items()}
    rows = (
        merged_cohort(materialize_chain_markers(tables, config), tables, config)
        .toArrow()
        .to_pylist()
    )
    rows_by_case = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["chain_start"], row["src_name"])):
        rows_by_case[case_names[row["person_id"]]].append(row)
    return rows_by_case


@pytest.fixture(scope="module")
def cohort(tables):
    return cohort_by_case(tables, PROTOCOL_CONFIG)


@pytest.mark.parametrize("name", EXPECTED)
def test_cohort_matches_protocol(cohort, name):
    actual = {
        column: [row[column] for row in cohort[name]] for column in EXPECTED[name]
    }
    assert actual == EXPECTED[name]


def test_reversed_stay_rates_are_not_negative_zero(cohort):
    (row,) = cohort["reversed"]
    assert all(
        math.copysign(1, row[column]) == 1
        for column in row
        if column.endswith("per_hour")
    )


@pytest.mark.parametrize(
    "option, name, column, values",
    [
        ({"chain_mode": "running_max"}, "nested visit", "chain_end", [at(100)]),
        (
            {"count_measurements_once": True},
            "rows counted per visit",
            "icu_level_care",
            [False],
        ),
        ({"early_death": "zero"}, "same-day death", "survival_time", [0]),
    ],
)
def test_each_correction_changes_only_its_own_case(
    tables, cohort, option, name, column, values
):
    corrected = cohort_by_case(tables, replace(PROTOCOL_CONFIG, **option))
    assert [row[column] for row in corrected[name]] == values
    assert [key for key in EXPECTED if corrected[key] != cohort[key]] == [name]


@pytest.mark.parametrize("gap_hours, chains", [(1.5, 1), (1.49, 2), (0, 2), (-3, 2)])
def test_gap_hours_accepts_fractional_and_negative_values(
    spark, tmp_path, gap_hours, chains
):
    source = Ward().patient("only").visits((0, 1), (1, 2), (3.5, 4)).write(tmp_path)
    assert (
        chain_visits(spark, source, StudyConfig(gap_hours=gap_hours)).count() == chains
    )


@pytest.mark.parametrize("site", ["x", "3.0", "", "3\n"])
def test_non_integer_site_on_eligible_visit_raises(spark, tmp_path, site):
    source = Ward().patient("only").visits((0, 1), site=site).write(tmp_path)
    with pytest.raises(Exception, match="of visit 1 is not an integer"):
        chain_visits(spark, source).count()
