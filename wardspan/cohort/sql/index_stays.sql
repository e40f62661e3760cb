-- Each patient's first stay in the final cohort.
-- uses: icu_cohort
SELECT person_id, global_chain_id, src_name, survival_time, status, glucose_category_twa,
    insulin_adm_cat_24h, (age - 60) / 10 AS age_decades, if(sex = 'Male', 1, 0) AS male,
    comorbidity_score, has_procedure::INT AS icu_procedure, has_drugs::INT AS vasopressor,
    (glucose_category_twa = 'Hypoglycemic')::INT AS hypoglycemic,
    (glucose_category_twa = 'Hyperglycemic')::INT AS hyperglycemic, insulin_bin::INT AS insulin
FROM icu_cohort
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY chain_start, src_name, status DESC, survival_time) = 1
