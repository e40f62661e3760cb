-- Standard codes of vasopressors and their products.
-- uses: judged_candidates
SELECT concept_id FROM judged_candidates WHERE set_name = 'vasopressor' AND reason IS NULL
