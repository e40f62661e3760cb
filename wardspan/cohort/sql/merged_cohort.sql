-- All adult stays with every cohort column.
-- uses: chain_markers, first_day_insulin, survival_outcomes, comorbidity_flags
WITH flags AS (
    SELECT ifnull(COLUMNS(* EXCLUDE (comorbidity_group)), 0) AS '\0',
        ifnull(comorbidity_group, '0') AS comorbidity_group
    FROM (SELECT person_id FROM person) LEFT JOIN comorbidity_flags USING (person_id)
)
SELECT chain_markers.*, split_part(global_chain_id, '-', -1)::INT AS chain_id, insulin_count,
    twa_glucose, first_measurement, glucose_category_twa, survival_time, status,
    2025 - year_of_birth AS age,
    CASE gender_concept_id WHEN 8507 THEN 'Male' WHEN 8532 THEN 'Female' END AS sex,
    flags.* EXCLUDE (person_id, comorbidity_score, comorbidity_group),
    insulin_adm_cat_24h, insulin_bin, comorbidity_score, comorbidity_group
FROM chain_markers JOIN person USING (person_id) JOIN flags USING (person_id)
    JOIN first_day_insulin USING (global_chain_id) JOIN survival_outcomes USING (global_chain_id)
    LEFT JOIN first_day_glucose USING (global_chain_id)
WHERE age >= 18
