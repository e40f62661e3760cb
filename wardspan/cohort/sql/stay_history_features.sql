-- Each cohort stay's earlier diagnoses, drugs and procedures under every code.
-- uses: icu_cohort
WITH events AS (
    SELECT *, row_number() OVER () AS event_id FROM (
        SELECT person_id, condition_concept_id AS code, condition_start_date AS day
        FROM condition_occurrence
        UNION ALL SELECT person_id, drug_concept_id,
            coalesce(drug_exposure_start_datetime::DATE, drug_exposure_start_date)
        FROM drug_exposure
        UNION ALL SELECT person_id, procedure_concept_id,
            coalesce(procedure_datetime::DATE, procedure_date)
        FROM procedure_occurrence)
    WHERE code != 0
), filed AS (
    SELECT DISTINCT event_id, person_id, day, unnest([code, ancestor_concept_id]) AS concept_id
    FROM events LEFT JOIN concept_ancestor ON descendant_concept_id = code
), lagged AS (
    SELECT global_chain_id, concept_id, chain_start::DATE - day AS lag
    FROM (SELECT DISTINCT global_chain_id, person_id, chain_start FROM icu_cohort)
        JOIN filed USING (person_id)
)
SELECT global_chain_id, concept_id, count(*) AS n_ever, count(*) FILTER (lag <= 365) AS n_365_days,
    count(*) FILTER (lag <= 30) AS n_30_days, min(lag)::INT AS days_since_last
FROM lagged WHERE lag >= 1 AND concept_id IS NOT NULL
GROUP BY ALL
