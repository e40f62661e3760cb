"""Check model diagnostics, exact tests, confounder selection and early warnings against NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.simulation import TERMS, expit, simulate_index_stays, to_spark
from tests.support import assert_matches_sql_definition, connect_duckdb, collect_rows
from tests.test_models import maximize
from tests.ward import Ward
from wardspan.definitions import build_definition_query
from wardspan.models import queries, survival
from wardspan.models.confounders import high_dimensional_propensity
from wardspan.models.significance import with_fisher_p
from wardspan.operators.frames import small_frame

EFFECT_COLUMNS = "risk_treated", "risk_untreated", "risk_ratio"


def fit_ridge_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return ridge logistic coefficients; the first column of `x` is the unpenalized intercept."""
    beta = np.zeros(x.shape[1])
    ridge = np.diag(np.arange(x.shape[1]) > 0)
    for _ in range(30):
        p = expit(x @ beta)
        beta += np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, (y - p) @ x - ridge @ beta
        )
    return beta


def test_proportional_hazards_check_matches_reference_and_detects_waning_effect(spark):
    stays = simulate_index_stays(400)
    terms = ["vasopressor", "age_decades", "insulin"]
    stays.loc[(stays.status == 1) & (stays.vasopressor == 1), "survival_time"] //= 6
    x = stays[terms].to_numpy(float)
    died = stays.status.to_numpy() == 1
    time = stays.survival_time.to_numpy()
    site = stays.src_name.to_numpy()
    at_risk = (time >= time[died, None]) & (site == site[died, None])

    def objective(beta):
        return (
            x[died] @ beta - np.log(at_risk @ np.exp(x @ beta))
        ).sum() - beta @ beta / 2

    beta, hessian = maximize(objective, np.zeros(3))
    weights = at_risk * np.exp(x @ beta)
    covariance = np.linalg.inv(-hessian)
    centered_times = time[died] - time[died].mean()
    u = centered_times @ (x[died] - weights @ x / weights.sum(axis=1, keepdims=True))
    v = covariance @ u
    scale = died.sum() / (centered_times @ centered_times)

    actual = collect_rows(
        survival.proportional_hazards_check(to_spark(spark, stays), terms)
    )
    names, slopes, statistics = zip(*actual)
    assert names == (*terms, "global") and slopes[-1] is None
    assert_allclose(slopes[:-1], scale * v, rtol=1e-4)
    assert_allclose(
        statistics, scale * np.append(v**2 / covariance.diagonal(), u @ v), rtol=1e-4
    )
    assert slopes[0] < 0 and statistics[0] > 20 > 4 > max(statistics[1:3])


@pytest.mark.parametrize("changes", [{"status": 0}, {"survival_time": 3.0}])
def test_proportional_hazards_check_requires_two_distinct_event_times(spark, changes):
    stays = to_spark(spark, simulate_index_stays(40).assign(**changes))
    actual = collect_rows(survival.proportional_hazards_check(stays, ["male"]))
    assert actual == [("male", None, None), ("global", None, None)]


def test_fisher_p_values_match_exact_fractions_in_extreme_tails(spark):
    def compute_exact_p(
        treated: int, treated_cases: int, untreated: int, untreated_cases: int
    ) -> float:
        cases = treated_cases + untreated_cases
        weights = [
            math.comb(treated, k) * math.comb(untreated, cases - k)
            for k in range(cases + 1)
        ]
        tail = min(sum(weights[: treated_cases + 1]), sum(weights[treated_cases:]))
        return float(min(Fraction(2 * tail, sum(weights)), 1))

    tables = [(4, 3, 4, 1), (0, 0, 5, 2), (3, 3, 2, 2), (10**12, 30, 10**11, 9)]
    tables += [(3000, 1300, 3000, 1200), (3000, 1900, 3000, 600), (2000, 2000, 2000, 0)]
    counts_ddl = ", ".join(
        f"at_risk_{arm} long, cases_{arm} long" for arm in ("treated", "untreated")
    )
    df = small_frame(
        spark, [(n, *table) for n, table in enumerate(tables)], f"id int, {counts_ddl}"
    )
    actual = [row[-1] for row in collect_rows(with_fisher_p(df, "id").orderBy("id"))]
    assert_allclose(actual, [compute_exact_p(*table) for table in tables], rtol=1e-9)
    assert 0 < actual[-2] < 1e-250


def test_confounder_ranking_and_adjusted_effect_match_reference(spark, source, sql):
    actual = queries.high_dimensional_propensity(spark, source)
    assert (
        assert_matches_sql_definition(
            actual.drop(*EFFECT_COLUMNS), sql, "confounder_ranking"
        )
        > 200
    )

    stays, history, ranking = (
        sql.sql(build_definition_query(name)).df()
        for name in ("index_stays", "stay_history_features", "confounder_ranking")
    )
    features = [
        stays.global_chain_id.isin(
            history.global_chain_id[
                (history.concept_id == code) & (history[lookback] > 0)
            ]
        )
        for code, lookback in ranking.loc[
            ranking.selected, ["concept_id", "lookback"]
        ].values
    ]
    x = np.column_stack([np.ones(len(stays)), stays[TERMS], *features]).astype(float)
    treated = stays.insulin.to_numpy(float)
    propensity = expit(x @ fit_ridge_logistic(x, treated))
    arm_weights = treated / propensity, (1 - treated) / (1 - propensity)
    risks = [
        np.average(stays.status.to_numpy(float), weights=weights)
        for weights in arm_weights
    ]
    (effect,) = set(collect_rows(actual.select(*EFFECT_COLUMNS)))
    assert_allclose(effect, [*risks, risks[0] / risks[1]], rtol=1e-7)


def test_empty_arm_has_null_risk_and_risk_ratio(spark):
    stays = simulate_index_stays(4).assign(
        insulin=1, status=[1, 0, 0, 0], global_chain_id=list("abcd")
    )
    schema = "global_chain_id string, concept_id long, n_ever int, n_365_days int, n_30_days int"
    history = small_frame(spark, [("a", 7, 2, 1, 0)], schema)
    actual = high_dimensional_propensity(to_spark(spark, stays), history, selected=1)
    assert sorted(collect_rows(actual), key=lambda row: row[4]) == [
        (7, "n_ever", 1, pytest.approx(math.log(1 + 5 / 4)), 1, True, 0.25, None, None),
        (
            7,
            "n_365_days",
            1,
            pytest.approx(math.log(1 + 5 / 4)),
            2,
            False,
            0.25,
            None,
            None,
        ),
    ]


def roc_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    return (scores.rank()[outcomes].mean() - (outcomes.sum() + 1) / 2) / (
        ~outcomes
    ).sum()


def test_early_warning_is_calibrated_and_no_worse_than_three_feature_baseline(
    spark, data_dir
):
    source = str(data_dir / "sf0.1")
    key = ["global_chain_id", "reading_time"]
    actual = queries.hypoglycemia_early_warning(spark, source).toArrow().to_pandas()
    expected = (
        connect_duckdb(source)
        .sql(build_definition_query("readings_before_low_glucose"))
        .df()
    )
    df = actual.merge(expected, on=[*key, "glucose", "low_follows", "fold"])
    assert len(df) == len(actual) == len(expected) and not df.duplicated(key).any()

    features = np.log(df.glucose), df.low_in_stay, df.dosed_in_stay
    x = np.column_stack([np.ones(len(df)), *features])
    baseline_scores = pd.Series(0.0, df.index)
    for held_out in (df.fold == fold for fold in range(5)):
        outcomes = df.low_follows[~held_out].to_numpy(float)
        baseline_scores[held_out] = x[held_out] @ fit_ridge_logistic(
            x[~held_out], outcomes
        )
    aucs = [roc_auc(scores, df.low_follows) for scores in (df.risk, baseline_scores)]
    assert aucs[0] >= aucs[1] - 0.02 and aucs[0] > 0.6
    assert df.risk.mean() == pytest.approx(df.low_follows.mean(), rel=0.05)


def test_early_warning_uses_six_hour_horizon_within_stay_without_leakage(
    spark, tmp_path
):
    ward = Ward().patient("alone in a fold").visits((0, 20))
    ward.glucose((0, 90), (1, 70), (7, 69), (8, 60), (8, math.inf), (19, 80), (20, 40))
    for person_id in range(2, 13):
        ward.patient(str(person_id)).visits((0, 20)).insulin(1).glucose((1, 90))
    ward.insulin(1.5).glucose((2, 50))
    actual = queries.hypoglycemia_early_warning(spark, ward.write(tmp_path)).orderBy(
        "reading_time"
    )
    rows = actual.collect()
    labels = [row.low_follows for row in rows if row.global_chain_id == "1-1-1"]
    assert labels == [False, True, False, False]
    fold_rows = [row for row in rows if row.fold == 2]
    assert (
        len({row.risk for row in fold_rows}) == 1
        and sum(row.low_follows for row in fold_rows) == 1
    )
