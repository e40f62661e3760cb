-- The size of each table, in the source and for the final cohort's patients.
-- uses: icu_cohort
WITH records AS (
    SELECT 'visit_occurrence' AS table_name, person_id FROM visit_occurrence
    UNION ALL SELECT 'procedure_occurrence', person_id FROM procedure_occurrence
    UNION ALL SELECT 'drug_exposure', person_id FROM drug_exposure
    UNION ALL SELECT 'measurement', person_id FROM measurement
    UNION ALL SELECT 'observation', person_id FROM observation
    UNION ALL SELECT 'condition_occurrence', person_id FROM condition_occurrence
    UNION ALL SELECT 'person', person_id FROM person
    UNION ALL SELECT 'death', person_id FROM death
), names AS (
    SELECT unnest(['visit_occurrence', 'procedure_occurrence', 'drug_exposure', 'measurement',
        'observation', 'condition_occurrence', 'person', 'death']) AS table_name
)
SELECT table_name, count(records.person_id) AS source_rows, count(member) AS n_rows,
    count(DISTINCT member) AS n_persons
FROM names LEFT JOIN records USING (table_name)
    LEFT JOIN (SELECT DISTINCT person_id AS member FROM icu_cohort) ON member = records.person_id
GROUP BY table_name
UNION ALL SELECT 'concept', count(*), count(*), NULL FROM concept
UNION ALL SELECT 'concept_ancestor', count(*), count(*), NULL FROM concept_ancestor
UNION ALL SELECT 'code_list', count(*), count(*), NULL FROM code_list
