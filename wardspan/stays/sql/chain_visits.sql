-- One row per stay.
-- uses: numbered_visits
SELECT person_id, src_name, chain_id,
    concat_ws('-', person_id, src_name, chain_id) AS global_chain_id,
    min(starts) AS chain_start, max(ends) AS chain_end, count(*) AS n_visits
FROM numbered_visits
GROUP BY ALL
