-- Why each visit is or isn't eligible.
WITH judged AS (
    SELECT *, regexp_full_match(src_name, ' *[+-]?[0-9]+ *') AS whole, concat_ws(',',
        if(visit_concept_id IS DISTINCT FROM 9201, 'not_inpatient', NULL),
        if(visit_start_datetime IS NULL, 'no_start', NULL),
        if(visit_end_datetime IS NULL, 'no_end', NULL),
        if(src_name IS NULL, 'no_site', NULL),
        if(NOT whole, 'site_not_integer', NULL),
        if(whole AND ifnull(try_cast(src_name AS INT), 0) NOT BETWEEN 1 AND 13, 'site_out_of_range',
            NULL)
    ) AS reasons
    FROM visit_occurrence
)
SELECT visit_occurrence_id, reasons = '' AS eligible, reasons, CASE
    WHEN visit_end_datetime = visit_start_datetime THEN 'zero_length'
    WHEN visit_end_datetime < visit_start_datetime THEN 'reversed'
END AS warning
FROM judged
