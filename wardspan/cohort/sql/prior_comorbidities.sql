-- Each stay's comorbidities as known on the day of admission.
-- uses: chain_visits, tagged_conditions
WITH found AS (
    SELECT global_chain_id, comorbidity,
        coalesce(min(condition_start_date) <= min(chain_start)::DATE, false)::INT AS known,
        (sum(known) OVER stay)::INT AS prior_score,
        (count(comorbidity) OVER stay)::INT AS ever_score
    FROM chain_visits
        LEFT JOIN (tagged_conditions NATURAL JOIN condition_occurrence) USING (person_id)
    GROUP BY global_chain_id, comorbidity
    WINDOW stay AS (PARTITION BY global_chain_id)
)
SELECT * EXCLUDE (prior_score, ever_score), prior_score, ever_score
FROM found PIVOT (coalesce(max(known), 0) FOR comorbidity IN (
    diabetes, hypertension, heart_failure, copd, cancer, sepsis, malnutrition, vte,
    aki, endstage_renal_failure, liver_cirrhosis, ischemic_stroke))
