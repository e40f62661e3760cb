"""Test reports on small chain tables and the error bounds of the approximate profiles."""

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows
from wardspan.definitions import build_definition_query
from wardspan.operators.frames import small_frame
from wardspan.quality.queries import (
    approx_measurement_profile,
    approx_site_charting_trend,
)
from wardspan.reports import diagnostics, thresholds, tuning
from wardspan.reports.queries import approx_site_thresholds
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA, to_ddl


def make_rates_df(spark, values):
    rows = [(1, float(value)) for value in values]
    return small_frame(spark, rows, f"src_name int, {thresholds.RATE} double")


def assert_within_rank_error(values, estimates, probabilities, tolerance):
    values, count = np.sort(values), len(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            np.searchsorted(values, estimate, "left")
            <= (probability + tolerance) * count + 1
        )
        assert (
            np.searchsorted(values, estimate, "right")
            >= (probability - tolerance) * count - 1
        )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 0.5, 0.6, 59], [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 1), (59, 58.5, 59.5, 1)]),
        ([0, 0.5 + 1e-10, 59], [(0, -0.5, 0.5, 2), (59, 58.5, 59.5, 1)]),
        ([2, 2], [(0, 2.0, 2.0, 2)]),
        ([], []),
    ],
)
def test_histogram_bins_include_their_upper_edge(spark, values, expected):
    histogram = thresholds.site_histogram(make_rates_df(spark, values)).drop("src_name")
    assert_same_rows(collect_rows(histogram), expected)


def test_totals_and_sweep_return_rows_for_empty_input(spark):
    empty_df = small_frame(spark, [], to_ddl(CHAIN_MARKER_SCHEMA))
    assert collect_rows(diagnostics.reason_totals(empty_df)) == [(0, 0, 0, 0)]
    sweep = collect_rows(tuning.threshold_sweep(empty_df))
    assert [row[3:] for row in sweep] == [(0, 0, None, None)] * 48


def test_approx_thresholds_for_site_exceeding_sketch_size(spark):
    values = np.maximum(np.random.default_rng(0).normal(0.3, 1, 60_000), 0)
    ((_, *estimates, count),) = collect_rows(
        thresholds.approx_site_thresholds(make_rates_df(spark, values))
    )
    assert count == len(values)
    assert_within_rank_error(values, estimates, [0.5, 0.75, 0.9], 0.0002)


def test_approx_thresholds_on_sample_data(spark, source, sql):
    chains = sql.sql(build_definition_query("chain_markers"))
    exact = dict(chains.aggregate(f"src_name, list({thresholds.RATE})").fetchall())
    actual = collect_rows(approx_site_thresholds(spark, source))
    assert {site: count for site, *_, count in actual} == {
        s: len(v) for s, v in exact.items()
    }
    for site, *estimates, _ in actual:
        assert_within_rank_error(exact[site], estimates, [0.5, 0.75, 0.9], 0.005)


def test_measurement_profile_is_within_error_bounds(spark, source, sql):
    summary_query = """
        SELECT measurement_concept_id, count(*), count(DISTINCT person_id),
            coalesce(list(value_as_number) FILTER (NOT isnan(value_as_number)), [])
        FROM measurement WHERE measurement_concept_id IS NOT NULL GROUP BY ALL
    """
    exact = {code: stats for code, *stats in sql.sql(summary_query).fetchall()}
    actual = collect_rows(approx_measurement_profile(spark, source))
    assert sorted(row[0] for row in actual) == sorted(exact)
    for code, n_rows, n_values, n_persons, *estimates in actual:
        expected_rows, expected_persons, values = exact[code]
        assert (n_rows, n_values) == (expected_rows, len(values))
        assert n_persons == pytest.approx(expected_persons, rel=0.05)
        if values:
            assert_within_rank_error(values, estimates, [0.01, 0.5, 0.99], 0.002)
        else:
            assert estimates == [None] * 3


def test_charting_trend_is_within_error_bounds(spark, source, sql):
    exact = sorted(sql.sql(build_definition_query("site_charting_trend")).fetchall())
    actual = sorted(collect_rows(approx_site_charting_trend(spark, source)))
    for row, exact_row in zip(actual, exact, strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05)
