-- Standard codes of intensive-care procedures.
-- uses: judged_candidates
SELECT concept_id FROM judged_candidates WHERE set_name = 'procedure' AND reason IS NULL
