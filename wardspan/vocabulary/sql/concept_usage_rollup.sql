-- Records and patients under each concept.
WITH coded(person_id, code) AS (
    SELECT person_id, procedure_concept_id FROM procedure_occurrence
    UNION ALL SELECT person_id, drug_concept_id FROM drug_exposure
    UNION ALL SELECT person_id, measurement_concept_id FROM measurement
    UNION ALL SELECT person_id, observation_concept_id FROM observation
    UNION ALL SELECT person_id, condition_concept_id FROM condition_occurrence
), falls_under(concept_id, code) AS (
    SELECT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
    UNION SELECT concept_id, concept_id FROM concept
)
SELECT concept_id, count(*) FILTER (code = concept_id) AS direct_events,
    count(*) AS total_events, count(DISTINCT person_id) AS total_persons
FROM concept JOIN falls_under USING (concept_id) JOIN coded USING (code)
GROUP BY concept_id
