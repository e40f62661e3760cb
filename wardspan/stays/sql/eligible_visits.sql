-- The visits that stays are made of.
-- uses: visit_screening
SELECT visit_occurrence_id, person_id, try_cast(src_name AS INT) AS src_name,
    visit_start_datetime, visit_end_datetime
FROM visit_occurrence JOIN visit_screening USING (visit_occurrence_id)
WHERE eligible
