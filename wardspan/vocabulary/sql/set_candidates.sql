-- The seeds of both concept sets and everything that the hierarchy lists under them.
WITH seed AS (
    SELECT concept_id, CASE
        WHEN domain_id = 'Procedure' AND vocabulary_id IN ('SNOMED', 'CPT4', 'HCPCS')
            AND list_bool_or([
                contains(lower(concept_name), term) FOR term IN [
                    'mechanical ventilation', 'endotracheal intubation',
                    'insertion of arterial line', 'arterial catheter',
                    'central venous catheter', 'central line insertion']])
        THEN 'procedure'
        WHEN [domain_id, vocabulary_id, concept_class_id] = ['Drug', 'RxNorm', 'Ingredient']
            AND lower(concept_name) IN (
                'norepinephrine', 'noradrenaline', 'epinephrine', 'adrenaline',
                'dopamine', 'phenylephrine', 'vasopressin', 'dobutamine')
        THEN 'vasopressor'
    END AS set_name
    FROM concept
)
SELECT DISTINCT set_name,
    unnest([concept_id, coalesce(descendant_concept_id, concept_id)]) AS concept_id
FROM seed LEFT JOIN concept_ancestor ON ancestor_concept_id = concept_id
WHERE set_name IS NOT NULL
