-- The final cohort with and without first-day insulin; a blank row keeps all lines if it is empty.
-- uses: icu_cohort
WITH characteristics AS (
    SELECT insulin_bin = '1' AS treated, (sex = 'Male')::DOUBLE AS male, COLUMNS([
        'age', 'twa_glucose', 'hospital_los_hours', 'comorbidity_score', 'has_procedure',
        'has_drugs',
        'diabetes', 'hypertension', 'heart_failure', 'copd', 'cancer', 'sepsis', 'malnutrition',
        'vte',
        'aki', 'endstage_renal_failure', 'liver_cirrhosis', 'ischemic_stroke'])::DOUBLE
    FROM (FROM icu_cohort UNION ALL BY NAME SELECT NULL AS insulin_bin)
)
SELECT characteristic,
    count(amount) FILTER (treated) AS n_treated,
    avg(amount) FILTER (treated) AS mean_treated,
    stddev_samp(amount) FILTER (treated) AS sd_treated,
    count(amount) FILTER (NOT treated) AS n_untreated,
    avg(amount) FILTER (NOT treated) AS mean_untreated,
    stddev_samp(amount) FILTER (NOT treated) AS sd_untreated,
    (mean_treated - mean_untreated) / nullif(sqrt((sd_treated ^ 2 + sd_untreated ^ 2) / 2), 0)
        AS smd
FROM characteristics
    UNPIVOT INCLUDE NULLS (amount FOR characteristic IN (COLUMNS(* EXCLUDE (treated))))
GROUP BY characteristic
