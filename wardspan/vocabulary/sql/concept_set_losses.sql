-- Rejected candidates and the records that carry them.
-- uses: judged_candidates
SELECT set_name, concept_id, reason, count(person_id) AS n_events,
    count(DISTINCT person_id) AS n_persons
FROM judged_candidates LEFT JOIN (
    SELECT 'procedure' AS set_name, procedure_concept_id AS concept_id, person_id
    FROM procedure_occurrence
    UNION ALL SELECT 'vasopressor', drug_concept_id, person_id FROM drug_exposure
) USING (set_name, concept_id)
WHERE reason IS NOT NULL
GROUP BY ALL
