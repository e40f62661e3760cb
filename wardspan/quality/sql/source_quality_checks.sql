-- Faulty rows per clinical table.
WITH record(table_name, person_id, code, day, copy) AS (
    SELECT 'visit_occurrence', person_id, visit_concept_id, visit_start_datetime::DATE,
        row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (visit_occurrence_id) FROM visit_occurrence) AS content
    UNION ALL
    SELECT 'procedure_occurrence', person_id, procedure_concept_id,
        ifnull(procedure_datetime::DATE, procedure_date), row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (procedure_occurrence_id) FROM procedure_occurrence) AS content
    UNION ALL
    SELECT 'drug_exposure', person_id, drug_concept_id,
        ifnull(drug_exposure_start_datetime::DATE, drug_exposure_start_date),
        row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (drug_exposure_id) FROM drug_exposure) AS content
    UNION ALL
    SELECT 'measurement', person_id, measurement_concept_id,
        ifnull(measurement_datetime::DATE, measurement_date),
        row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (measurement_id) FROM measurement) AS content
    UNION ALL
    SELECT 'observation', person_id, observation_concept_id,
        ifnull(observation_datetime::DATE, observation_date),
        row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (observation_id) FROM observation) AS content
    UNION ALL
    SELECT 'condition_occurrence', person_id, condition_concept_id, condition_start_date,
        row_number() OVER (PARTITION BY content)
    FROM (SELECT * EXCLUDE (condition_occurrence_id) FROM condition_occurrence) AS content
)
SELECT table_name, count(copy) AS n_rows, count(copy) FILTER (copy > 1) AS n_repeated,
    count(copy) FILTER (person_id NOT IN (SELECT person_id FROM person)) AS n_unknown_person,
    count(copy) FILTER (ifnull(code, 0) = 0 OR code NOT IN (SELECT concept_id FROM concept))
        AS n_unmapped,
    count(copy) FILTER (day IS NULL) AS n_undated, count(copy) FILTER (day > died) AS n_after_death
FROM unnest(['visit_occurrence', 'procedure_occurrence', 'drug_exposure', 'measurement',
    'observation',
        'condition_occurrence']) AS checked(table_name)
    LEFT JOIN record USING (table_name)
    LEFT JOIN (SELECT person_id, min(death_date) AS died FROM death GROUP BY person_id)
        USING (person_id)
GROUP BY table_name
