-- The visits after each one's latest usable correction.
WITH winner AS (
    FROM visit_correction
    WHERE visit_occurrence_id IS NOT NULL AND corrected_datetime IS NOT NULL
        AND (change_type = 'delete' OR change_type = 'upsert' AND person_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY visit_occurrence_id ORDER BY corrected_datetime DESC, correction_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM visit_occurrence ANTI JOIN winner USING (visit_occurrence_id)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, corrected_datetime, change_type),
    if(visit_occurrence_id IN (SELECT visit_occurrence_id FROM visit_occurrence), 'replaced',
        'inserted')
        AS origin
FROM winner WHERE change_type = 'upsert'
