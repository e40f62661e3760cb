-- The dimensions of both cohorts.
-- uses: icu_cohort
SELECT 'merged' AS cohort, count(*) AS n_rows, 46 AS n_columns FROM merged_cohort
UNION ALL SELECT 'icu', count(*), 47 FROM icu_cohort
