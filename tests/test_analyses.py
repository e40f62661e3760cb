"""End-to-end tests of the analyses on sample data and edge-case rows."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.simulation import (
    TERMS,
    assert_good_clusters,
    simulate_index_stays,
    to_pandas,
    to_spark,
)
from tests.support import assert_same_rows, collect_rows, run_jobs_concurrently
from wardspan.definitions import build_definition_query
from wardspan.models import checks, matching, prediction, propensity, queries
from wardspan.reports.thresholds import RATE

# Reference queries for the output columns that SQL can compute; test_models covers the fitted ones.
EXACT_COLUMN_QUERIES = {
    "mortality_hazard_model": f"SELECT unnest({[*TERMS, 'insulin']}) AS term",
    "covariate_balance": f"SELECT unnest({TERMS}) AS term",
    "insulin_propensity_weights": "SELECT person_id, insulin FROM index_stays",
    "propensity_matched_pairs": (
        "SELECT person_id AS treated_person_id, src_name FROM index_stays WHERE insulin = 1"
    ),
    "mortality_risk_scores": (
        "SELECT person_id, (person_id % 5 + 5) % 5 AS fold, status FROM index_stays"
    ),
    "risk_calibration": "SELECT unnest(range(1, 11)) AS risk_band",
    "site_standardized_mortality": (
        "SELECT src_name, avg(status) AS crude_mortality FROM index_stays GROUP BY ALL"
    ),
    "site_random_effects_mortality": (
        "SELECT src_name, count(*) AS persons, sum(status) AS deaths FROM index_stays GROUP BY ALL"
    ),
    "bootstrap_mortality_intervals": (
        "SELECT glucose_category_twa, avg(status) AS mortality FROM icu_cohort GROUP BY ALL"
    ),
    "site_rate_mixture": (
        f"SELECT src_name, count(*) FILTER ({RATE} > 0) AS n FROM chain_markers GROUP BY ALL"
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, source):
    yield from run_jobs_concurrently(
        request, lambda job: getattr(queries, job)(spark, source)
    )


@pytest.mark.parametrize("job", EXACT_COLUMN_QUERIES)
def test_analysis_returns_expected_rows(results, sql, job):
    cte_names = ("chain_markers", "icu_cohort", "index_stays")
    ctes = ", ".join(
        f"{name} AS ({build_definition_query(name)})" for name in cte_names
    )
    expected = sql.sql(f"WITH {ctes} {EXACT_COLUMN_QUERIES[job]}")
    assert_same_rows(
        collect_rows(results[job].result().select(expected.columns)),
        expected.fetchall(),
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_is_calibrated_and_meets_rate_baseline_auc(spark, source, sql):
    chains = sql.sql(build_definition_query("chain_markers")).df()
    scores = queries.icu_treatment_classifier(spark, source).toArrow().to_pandas()
    scored = chains.merge(scores, on="global_chain_id", validate="1:1")
    assert len(scored) == len(chains) == len(scores)
    assert (scored.treated == scored.has_procedure | scored.has_drugs).all()
    assert scored.score.mean() == pytest.approx(scored.treated.mean(), abs=0.03)
    holdout_auc = roc_auc(scored.score, scored.treated)
    assert holdout_auc >= roc_auc(scored[RATE], scored.treated)


def test_trajectory_means_match_sql_and_clusters_converge(spark, source, sql):
    expected = (
        sql.sql(build_definition_query("glucose_trajectories"))
        .df()
        .sort_values("global_chain_id")
    )
    actual = queries.glucose_trajectory_clusters(spark, source).toArrow().to_pandas()
    actual = actual.sort_values("global_chain_id")
    assert list(actual.global_chain_id) == list(expected.global_chain_id)
    vectors = actual.filter(like="mean_").to_numpy()
    assert_allclose(vectors, expected.filter(like="mean_"), rtol=1e-9)
    assert_good_clusters(vectors, actual.cluster_id.to_numpy())


def test_imputation_covers_every_adult_with_an_icu_stay(spark, source, sql):
    icu_adults = sql.sql(build_definition_query("merged_cohort")).filter(
        "icu_level_care"
    )
    ((n_persons,),) = icu_adults.aggregate("count(DISTINCT person_id)").fetchall()
    report = queries.imputed_glucose_effect(spark, source).collect()
    assert [row.term for row in report] == ["hypoglycemic", "hyperglycemic"]
    for row in report:
        assert 0 < row.imputed < row.persons == n_persons
        assert 0 < row.ci_low < row.odds_ratio < row.ci_high < np.inf


def test_time_varying_model_has_stabilized_weights(spark, source):
    weighted, unweighted = queries.time_varying_insulin_effect(spark, source).collect()
    assert (
        0
        < weighted.deaths
        == unweighted.deaths
        < weighted.persons
        < weighted.person_days
    )
    assert 0 < weighted.ci_low < weighted.hazard_ratio < weighted.ci_high < np.inf
    assert weighted.mean_weight == pytest.approx(1, abs=0.1)


def test_covariate_balance_matches_reference_and_improves_with_weighting(spark):
    scored_df = propensity.with_propensity(
        to_spark(spark, simulate_index_stays(2000).assign(male=1))
    )
    pairs_df = matching.propensity_matched_pairs(scored_df)
    actual = to_pandas(checks.covariate_balance(scored_df, pairs_df), "term").set_index(
        "term"
    )
    stays = to_pandas(scored_df, "person_id")
    matched_pairs = collect_rows(pairs_df.dropna())
    is_matched = stays.person_id.isin(
        [person_id for pair in matched_pairs for person_id in pair[:2]]
    )
    terms = [term for term in TERMS if term != "male"]
    pooled_std = np.sqrt(stays.groupby("insulin")[terms].var().mean())
    weights = {
        "crude": stays.male,
        "weighted": stays.stabilized_weight,
        "matched": is_matched,
    }
    for name, weight in weights.items():
        sums = stays[terms].mul(weight, axis=0).groupby(stays.insulin).sum()
        means = sums.div(weight.groupby(stays.insulin).sum(), axis=0)
        expected = (means.loc[1] - means.loc[0]) / pooled_std
        assert_allclose(actual.loc[terms, f"smd_{name}"], expected, atol=1e-9)
    assert actual.loc["male"].isna().all()
    assert actual.smd_weighted.abs().max() < 0.1 < actual.smd_crude.abs().max()


def test_calibration_bands_are_risk_deciles(spark):
    scores_df = prediction.mortality_risk_scores(
        to_spark(spark, simulate_index_stays(3000))
    )
    actual = to_pandas(checks.risk_calibration(scores_df), "risk_band")
    scores_pdf = to_pandas(scores_df, "person_id")
    expected = scores_pdf.groupby(pd.qcut(scores_pdf.risk, 10, labels=False))
    assert list(actual.persons) == list(expected.size())
    assert list(actual.observed_deaths) == list(expected.status.sum())
    assert_allclose(actual.expected_deaths, expected.risk.sum())
