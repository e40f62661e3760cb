-- Each stay cut into blocks of 24 hours, as far as its patient has any record.
-- uses: chain_visits
WITH recorded AS (
    SELECT person_id, max(moment) AS latest FROM (
        SELECT person_id, measurement_datetime AS moment FROM measurement
        UNION ALL SELECT person_id, greatest(procedure_datetime, procedure_date)
        FROM procedure_occurrence
        UNION ALL SELECT person_id, greatest(*COLUMNS('_date')) FROM drug_exposure)
    GROUP BY person_id
), cut AS (
    SELECT *, unnest(range(chain_start, least(chain_end, latest + INTERVAL 1 DAY), INTERVAL 1 DAY))
        AS block_start
    FROM chain_visits JOIN recorded USING (person_id) WHERE latest IS NOT NULL
)
SELECT person_id, src_name, global_chain_id || '/' || block_start AS global_chain_id,
    block_start AS chain_start, least(block_start + INTERVAL 1 DAY, chain_end) AS chain_end,
    1 AS n_visits
FROM cut
