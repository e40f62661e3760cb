-- Each patient's comorbidities at any date.
-- uses: tagged_conditions
WITH found AS (
    SELECT person_id, comorbidity, (count(*) OVER (PARTITION BY person_id))::INT AS score
    FROM tagged_conditions GROUP BY person_id, comorbidity
)
SELECT * EXCLUDE (score), score AS comorbidity_score,
    if(score >= 4, '4+', score::VARCHAR) AS comorbidity_group
FROM found PIVOT (count(*)::INT FOR comorbidity IN (
    diabetes, hypertension, heart_failure, copd, cancer, sepsis, malnutrition, vte,
    aki, endstage_renal_failure, liver_cirrhosis, ischemic_stroke))
