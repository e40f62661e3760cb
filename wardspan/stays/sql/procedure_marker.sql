-- Whether an intensive-care procedure falls in each stay.
-- uses: chain_visits, procedure_concept_set
WITH done AS (
    SELECT person_id, ifnull(procedure_datetime, procedure_date) AS done_at
    FROM procedure_occurrence WHERE procedure_concept_id IN (FROM procedure_concept_set)
)
SELECT global_chain_id, EXISTS (
    FROM done WHERE done.person_id = stay.person_id AND done_at >= chain_start
        AND done_at < chain_end
) AS has_procedure
FROM chain_visits AS stay
