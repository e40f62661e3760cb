-- Each candidate with the first reason why its set rejects it; null if it is kept.
-- uses: set_candidates
SELECT set_name, candidate.concept_id, CASE
    WHEN known.concept_id IS NULL THEN 'unknown'
    WHEN invalid_reason IS NOT NULL THEN 'retired'
    WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
    WHEN domain_id IS DISTINCT FROM if(set_name = 'procedure', 'Procedure', 'Drug')
        THEN 'wrong_domain'
    WHEN set_name = 'vasopressor' AND coalesce(concept_class_id, '') NOT IN (
        'Ingredient', 'Clinical Drug', 'Branded Drug', 'Clinical Dose Group', 'Branded Dose Group')
    THEN 'wrong_class'
END AS reason
FROM set_candidates AS candidate
    LEFT JOIN concept AS known ON known.concept_id = candidate.concept_id
