-- Each diagnosis under each comorbidity ancestor.
SELECT condition_occurrence_id, person_id, list_name AS comorbidity, ancestor_concept_id
FROM code_list JOIN concept_ancestor ON ancestor_concept_id = concept_id
    JOIN condition_occurrence ON condition_concept_id = descendant_concept_id
WHERE list_name IN (
    'diabetes', 'hypertension', 'heart_failure', 'copd', 'cancer', 'sepsis', 'malnutrition', 'vte',
    'aki', 'endstage_renal_failure', 'liver_cirrhosis', 'ischemic_stroke')
