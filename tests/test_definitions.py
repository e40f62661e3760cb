"""Test that every job with a SQL definition matches it on sample data and edge-case rows."""

import pytest

from tests.support import assert_matches_sql_definition, run_jobs_concurrently
from wardspan.cli import jobs

JOBS_WITH_SAME_NAME_SQL = """
    procedure_concept_set vasopressor_concept_set concept_set_losses concept_usage_rollup
    hierarchy_missing_pairs chain_visits chain_visits_running_max visits_with_chain procedure_marker
    vasopressor_marker vasopressor_hours monitoring_intensity peak_monitoring_window chain_markers
    daily_icu_census icu_readmissions first_day_insulin glucose_holds first_day_glucose
    first_day_glucose_harmonized glucose_time_in_range hourly_glucose_grid insulin_glucose_response
    first_day_measurement_summary hypoglycemia_episodes tagged_conditions comorbidity_flags
    prior_comorbidities survival_outcomes merged_cohort icu_cohort icu_cohort_corrected cohort_sizes
    insulin_band_counts cohort_attrition index_stays baseline_characteristics
    mortality_by_glucose_and_insulin site_summary reason_totals earliest_icu_chains site_thresholds
    site_histogram site_adjusted_icu gap_sensitivity threshold_sweep reason_overlap
    chart_review_sample visit_screening source_quality_checks overlapping_chains
    linked_visit_episodes survival_curves insulin_logrank_test hospital_free_days
    glucose_unit_audit measurement_coverage correction_impact discharge_competing_risks
    icu_care_periods stay_history_features icu_flag_validation reidentification_risk
    insulin_outcome_scan
""".split()

SQL_DEFINITIONS = {
    "stream_chain_monitoring": "monitored_chains",
    "stream_measurement_ingest": "ingest_report",
    "stream_visit_chains": "chain_visits",
    "stream_monitoring_alerts": "monitoring_alerts",
    "stream_first_day_glucose": "first_day_glucose",
    "stream_hypoglycemia_after_insulin": "hypoglycemia_after_insulin",
    "study_full_run": "study_inventory",
    "publish_chain_table": "chain_markers",
    "chain_csv_reload": "numbered_chain_markers",
    "load_source_tables": "table_completeness",
    "apply_visit_corrections": "corrected_visits",
    "refresh_chains_after_corrections": "chains_after_corrections",
    "refresh_markers_late_measurements": "late_measurement_changes",
    "deidentified_example": "deidentified_cohort",
    "cohort_source_extract": "extract_sizes",
    **{name: name for name in JOBS_WITH_SAME_NAME_SQL},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, source, sql):
    def validate_job(job: str) -> int:
        return assert_matches_sql_definition(
            jobs()[job](spark, source), sql, SQL_DEFINITIONS[job]
        )

    yield from run_jobs_concurrently(request, validate_job)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, job):
    assert comparisons[job].result() > 0
