-- Adult ICU stays with plausible first-day glucose.
-- uses: merged_cohort
SELECT *, 'Valid' AS glucose_qc_flag
FROM merged_cohort WHERE icu_level_care AND twa_glucose BETWEEN 30 AND 1000
