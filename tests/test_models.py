"""Test the models against brute-force references and simulations with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.simulation import (
    TERMS,
    assert_good_clusters,
    expit,
    simulate_index_stays,
    to_pandas,
    to_spark,
)
from tests.support import assert_same_rows, collect_rows
from wardspan.models import (
    bootstrap,
    imputation,
    matching,
    mixture,
    prediction,
    propensity,
    sites,
    survival,
)
from wardspan.models.trajectories import k_means
from wardspan.operators import scans
from wardspan.reports.thresholds import RATE


def build_design_matrix(stays: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(stays)), stays[TERMS]])


def maximize(
    objective, initial_params: np.ndarray, step: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters that maximize the objective and the Hessian there, using finite differences."""
    params = np.array(initial_params, float)
    offsets = np.eye(len(initial_params)) * step

    def estimate_gradient(func, x):
        return np.array([func(x + offset) - func(x - offset) for offset in offsets]) / (
            2 * step
        )

    for _ in range(40):
        hessian = estimate_gradient(lambda x: estimate_gradient(objective, x), params)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        newton_step = eigenvectors @ (
            eigenvectors.T @ estimate_gradient(objective, params) / np.abs(eigenvalues)
        )
        params += newton_step / max(1, 2 * np.abs(newton_step).max())
        if np.abs(newton_step).max() < 1e-7:
            return params, hessian
    raise AssertionError("no maximum")


def reference_logistic_fit(stays: pd.DataFrame, outcome: str) -> np.ndarray:
    x = build_design_matrix(stays)
    y = stays[outcome].to_numpy()

    def objective(beta):
        return y @ x @ beta - np.logaddexp(0, x @ beta).sum() - beta[1:] @ beta[1:] / 2

    return maximize(objective, np.zeros(x.shape[1]))[0]


@pytest.mark.parametrize("crowded_rows", [10, 1000])
def test_cox_model_maximizes_penalized_partial_likelihood(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(scans, "CROWDED_ROWS", crowded_rows)
    stays = simulate_index_stays(300)
    terms = [*TERMS, "insulin"]
    stays["icu_procedure"] = 1
    x = stays[terms].to_numpy(float)
    died = stays.status.to_numpy() == 1
    time = stays.survival_time.to_numpy()
    site = stays.src_name.to_numpy()
    at_risk = ((time >= time[died, None]) & (site == site[died, None])).astype(float)

    def objective(beta):
        return (
            x[died] @ beta - np.log(at_risk @ np.exp(x @ beta))
        ).sum() - beta @ beta / 2

    beta, hessian = maximize(objective, np.zeros(len(terms)))
    actual_terms, hazard_ratios, std_errors = zip(
        *collect_rows(survival.cox_model(to_spark(spark, stays), terms))
    )
    assert list(actual_terms) == terms
    assert_allclose(hazard_ratios, np.exp(beta), rtol=1e-5)
    assert_allclose(std_errors, np.sqrt(np.diag(np.linalg.inv(-hessian))), rtol=1e-5)


@pytest.mark.parametrize("count", [0, 20])
def test_cox_model_without_deaths_finds_no_effect(spark, count):
    stays_df = to_spark(spark, simulate_index_stays(20).assign(status=0)).limit(count)
    assert collect_rows(survival.cox_model(stays_df, ["male"])) == [("male", 1.0, 1.0)]


def test_propensity_scores_and_weights_match_reference(spark):
    stays = simulate_index_stays(500)
    actual = to_pandas(propensity.with_propensity(to_spark(spark, stays)), "person_id")
    expected = expit(
        build_design_matrix(stays) @ reference_logistic_fit(stays, "insulin")
    )
    treatment_rate = stays.insulin.mean()
    assert_allclose(actual.propensity, expected, rtol=1e-5)
    assert actual.propensity.mean() == pytest.approx(treatment_rate, abs=1e-9)
    weights = np.where(
        stays.insulin, treatment_rate / expected, (1 - treatment_rate) / (1 - expected)
    )
    assert_allclose(actual.stabilized_weight, weights, rtol=1e-5)


@pytest.mark.parametrize("insulin", [0, 1])
def test_propensity_is_zero_or_one_for_constant_treatment(spark, insulin):
    scored_df = propensity.with_propensity(
        to_spark(spark, simulate_index_stays(9).assign(insulin=insulin))
    )
    assert set(collect_rows(scored_df.select("propensity", "stabilized_weight"))) == {
        (insulin, 1.0)
    }
    assert matching.propensity_matched_pairs(scored_df).count() == 9 * insulin


def test_matching_selects_nearest_available_pairs(spark):
    stays = simulate_index_stays(6000)
    rng = np.random.default_rng(1)
    skew_mask = (stays.person_id % 2 == 0).to_numpy()
    stays.loc[skew_mask, "src_name"] = 1
    stays["propensity"] = np.where(skew_mask, 0.5, rng.beta(2 + stays.insulin, 3))
    scored_df = to_spark(spark, stays)
    pairs = sorted(collect_rows(matching.propensity_matched_pairs(scored_df)))
    assert pairs == sorted(
        collect_rows(matching.propensity_matched_pairs(scored_df.repartition(3)))
    )

    patients = stays.set_index("person_id").assign(distance=np.inf)
    assert [pair[0] for pair in pairs] == list(patients.index[patients.insulin == 1])
    treated_ids, control_ids, site_ids, treated_scores, control_scores = map(
        list, zip(*(p for p in pairs if p[1] is not None))
    )
    assert (
        len(set(control_ids)) == len(control_ids)
        and not patients.insulin[control_ids].any()
    )
    assert (
        list(patients.src_name[control_ids])
        == list(patients.src_name[treated_ids])
        == site_ids
    )
    assert (
        list(patients.propensity[treated_ids]),
        list(patients.propensity[control_ids]),
    ) == (treated_scores, control_scores)
    distances = np.abs(np.subtract(treated_scores, control_scores))
    assert distances.max() <= matching.CALIPER
    patients.loc[treated_ids, "distance"] = patients.loc[control_ids, "distance"] = (
        distances
    )
    for _, group in patients.groupby("src_name"):
        treated, controls = (group[group.insulin == arm] for arm in (1, 0))
        pairwise_distances = np.abs(
            np.subtract.outer(
                treated.propensity.to_numpy(), controls.propensity.to_numpy()
            )
        )
        min_matched_distances = np.minimum.outer(
            treated.distance.to_numpy(), controls.distance.to_numpy()
        )
        assert not (
            pairwise_distances + 5e-5
            < np.minimum(min_matched_distances, matching.CALIPER)
        ).any()


def test_risk_scores_are_out_of_fold_predictions(spark):
    stays = simulate_index_stays(400)
    actual = to_pandas(
        prediction.mortality_risk_scores(to_spark(spark, stays)), "person_id"
    )
    assert list(actual.fold) == list(stays.person_id % 5)
    for fold in range(5):
        is_holdout = actual.fold == fold
        expected = expit(
            build_design_matrix(stays[is_holdout])
            @ reference_logistic_fit(stays[~is_holdout], "status")
        )
        assert_allclose(actual.risk[is_holdout], expected, rtol=1e-5)
    flipped_stays = stays.assign(status=stays.status ^ is_holdout)
    rescored = to_pandas(
        prediction.mortality_risk_scores(to_spark(spark, flipped_stays)), "person_id"
    )
    assert list(rescored.risk[is_holdout]) == list(actual.risk[is_holdout])


@pytest.mark.parametrize(
    "ids, status, risks", [([0, 5], [0, 1], [0.5, 0.5]), ([0, 1], [0, 1], [1, 0])]
)
def test_risk_scores_handle_empty_or_single_class_training_data(
    spark, ids, status, risks
):
    stays_df = to_spark(
        spark, simulate_index_stays(2).assign(person_id=ids, status=status)
    )
    actual = to_pandas(prediction.mortality_risk_scores(stays_df), "person_id")
    assert_allclose(actual.risk, risks, atol=1e-9)


def test_raking_matches_row_level_reference(spark):
    stays = simulate_index_stays(300)
    stays.loc[stays.src_name == 2, "vasopressor"] = 0
    factors = [
        stays.age_decades >= 0.5,
        stays.comorbidity_score >= 2,
        stays.vasopressor == 1,
    ]
    weight, site = pd.Series(1.0, stays.index), stays.src_name
    for factor in factors * 25:
        level_weight, site_weight = (
            weight.groupby(keys).transform("sum") for keys in ([site, factor], site)
        )
        weight *= factor.map(factor.value_counts(normalize=True)) / (
            level_weight / site_weight
        )
    total_weight = weight.groupby(site).sum()
    weighted_deaths = (weight * stays.status).groupby(site).sum()
    actual = to_pandas(
        sites.site_standardized_mortality(to_spark(spark, stays)), "src_name"
    )
    assert_allclose(actual.crude_mortality, stays.status.groupby(site).mean())
    assert_allclose(actual.standardized_mortality, weighted_deaths / total_weight)
    assert_allclose(
        actual.effective_persons, total_weight**2 / (weight**2).groupby(site).sum()
    )


def reference_site_effects(stays: pd.DataFrame) -> np.ndarray:
    x = build_design_matrix(stays)
    y = stays.status.to_numpy()
    site_indicators = pd.get_dummies(stays.src_name).to_numpy(float)

    def compute_laplace_approximation(params):
        beta = params[:-1]
        variance = (2 * np.sin(params[-1])) ** 2
        scaled_effects = np.zeros(site_indicators.shape[1])
        fixed_logit = x @ beta
        for _ in range(100):
            p = expit(fixed_logit + site_indicators @ scaled_effects * variance)
            curvature = 1 + variance * (p * (1 - p)) @ site_indicators
            newton_step = ((y - p) @ site_indicators - scaled_effects) / curvature
            scaled_effects += newton_step / np.maximum(
                1, variance * np.abs(newton_step)
            )
            if np.abs(newton_step).max() < 1e-13:
                break
        log_likelihood = (
            y @ np.log(p)
            + (1 - y) @ np.log1p(-p)
            - variance * scaled_effects @ scaled_effects / 2
        )
        return (
            log_likelihood - np.log(curvature).sum() / 2 - beta[1:] @ beta[1:] / 2,
            variance * scaled_effects,
        )

    return compute_laplace_approximation(
        maximize(
            lambda params: compute_laplace_approximation(params)[0],
            [0] * x.shape[1] + [0.4],
            2e-4,
        )[0]
    )[1]


@pytest.mark.parametrize(
    "count, seed, site_spread",
    [(600, 0, 0.7), (300, 1, 0.0), (300, 2, 6.0), (25, 3, 2.0)],
)
def test_site_effects_maximize_laplace_likelihood(spark, count, seed, site_spread):
    stays = simulate_index_stays(count, seed, site_spread)
    actual = to_pandas(
        sites.site_random_effects_mortality(to_spark(spark, stays)), "src_name"
    )
    assert list(actual.deaths) == list(stays.groupby("src_name").status.sum())
    assert_allclose(np.log(actual.odds_ratio), reference_site_effects(stays), atol=1e-5)


def test_site_odds_ratios_are_one_without_deaths(spark):
    result_df = sites.site_random_effects_mortality(
        to_spark(spark, simulate_index_stays(30).assign(status=0))
    )
    assert {row[-1] for row in collect_rows(result_df)} == {1.0}


def test_bootstrap_intervals_are_clustered_by_patient_and_deterministic(spark):
    patients = simulate_index_stays(1500)
    cohort = patients.loc[patients.index.repeat(1 + 5 * (patients.index % 3 == 0))]
    cohort_df = to_spark(spark, cohort)
    actual = sorted(collect_rows(bootstrap.bootstrap_mortality_intervals(cohort_df)))
    assert actual == sorted(
        collect_rows(bootstrap.bootstrap_mortality_intervals(cohort_df.repartition(5)))
    )
    assert len(actual) == 3
    for category, n_rows, mortality, ci_low, ci_high in actual:
        rows = cohort[cohort.glucose_category_twa == category]
        std_error = np.linalg.norm(
            (rows.status - mortality).groupby(rows.person_id).sum()
        ) / len(rows)
        assert (n_rows, mortality) == (len(rows), rows.status.mean())
        assert_allclose(
            [ci_low, ci_high],
            mortality + 1.96 * std_error * np.array([-1, 1]),
            atol=0.5 * std_error,
        )


def reference_mixture_fit(x: np.ndarray) -> list:
    weights = np.array([0.5, 0.5])
    means = x.mean() + x.std() * np.array([-1, 1])
    variance = max(x.var(), 0.01)
    for _ in range(50):
        density = weights * np.exp(-((x[:, None] - means) ** 2) / (2 * variance))
        responsibilities = density / density.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = x @ responsibilities / responsibilities.sum(axis=0)
        variance = max(
            (responsibilities * (x[:, None] - means) ** 2).sum() / len(x), 0.01
        )
    threshold = means.mean() + variance * np.log(weights[0] / weights[1]) / (
        means[1] - means[0]
    )
    return [
        *np.exp(means),
        weights[1],
        np.exp(threshold) if means[0] < threshold < means[1] else None,
    ]


def test_rate_mixture_matches_reference_expectation_maximization(spark):
    rng = np.random.default_rng(0)
    fittable_rates = {
        1: np.exp(np.r_[rng.normal(-1.5, 0.5, 300), rng.normal(0.4, 0.5, 100)]),
        2: np.array([0.25] * 19 + [3.0]),
        3: np.exp(rng.normal(0, 1, 200)),
    }
    unfittable_rates = {4: np.arange(1.0, 20), 5: np.full(30, 0.7), 6: np.array([])}
    rows = [
        (site, rate)
        for site, rates in (fittable_rates | unfittable_rates).items()
        for rate in [*rates, 0.0]
    ]
    markers_df = to_spark(spark, pd.DataFrame(rows, columns=["src_name", RATE]))
    expected = [
        (site, len(x), *reference_mixture_fit(np.log(x)))
        for site, x in fittable_rates.items()
    ]
    expected += [
        (site, len(x), None, None, None, None) for site, x in unfittable_rates.items()
    ]
    assert_same_rows(collect_rows(mixture.site_rate_mixture(markers_df)), expected)


@pytest.mark.parametrize(
    "vectors",
    [
        np.random.default_rng(0).lognormal(5, 0.4, (800, 2)),
        np.array(
            [[100.1, 100.1]] * 500
            + [[90, 300], [300, 90], [95, 310], [500, 500], [40, 40]]
        ),
        np.array([[100.0, 200.0], [200.0, 100.0], [100.0, 200.0]]),
        np.array([[70.1, 70.1]] * 3),
    ],
    ids=["spread", "one crowd", "equal sums", "all alike"],
)
def test_k_means_converges_without_empty_clusters(spark, vectors):
    clustered_df = k_means(
        to_spark(spark, pd.DataFrame(vectors, columns=["a", "b"])), ["a", "b"]
    )
    actual = np.array(collect_rows(clustered_df))
    assert len(actual) == len(vectors)
    assert_good_clusters(actual[:, :2], actual[:, 2].astype(int))


def test_imputation_corrects_complete_case_bias(spark):
    stays = simulate_index_stays(12_000, site_spread=0)
    rng = np.random.default_rng(5)
    full_data_odds_ratio = np.exp(reference_logistic_fit(stays, "status")[-1])
    # Insulin correlates with hyperglycemia, so dropping treated patients who died understates the effect of hyperglycemia.
    is_missing = rng.random(len(stays)) < np.where(
        stays.status & stays.insulin, 0.75, 0.1
    )
    incomplete_stays = stays.copy()
    incomplete_stays.loc[
        is_missing, ["twa_glucose", "hypoglycemic", "hyperglycemic"]
    ] = [np.nan, 0, 0]
    report = to_pandas(
        imputation.imputed_glucose_effect(to_spark(spark, incomplete_stays)), "term"
    )
    estimate = report.iloc[0]
    assert (estimate.term, estimate.persons, estimate.imputed) == (
        "hyperglycemic",
        len(stays),
        is_missing.sum(),
    )
    assert (
        estimate.complete_case_odds_ratio
        < estimate.ci_low
        < full_data_odds_ratio
        < estimate.ci_high
    )
    assert 0.05 < estimate.missing_information < 0.7
