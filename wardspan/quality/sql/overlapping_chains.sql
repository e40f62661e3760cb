-- Pairs of a patient's stays that share time.
-- uses: chain_visits
WITH pair AS (
    SELECT person_id, a.global_chain_id AS first_chain, b.global_chain_id AS second_chain,
        a.src_name = b.src_name AS same_site,
        greatest(a.chain_start, b.chain_start) AS starts, least(a.chain_end, b.chain_end) AS ends
    FROM chain_visits AS a JOIN chain_visits AS b USING (person_id)
    WHERE (a.src_name, a.chain_id) < (b.src_name, b.chain_id) AND starts < ends
)
SELECT * EXCLUDE (starts, ends), (epoch_us(ends) - epoch_us(starts)) / 3.6e9 AS overlap_hours,
    (SELECT count(*) FROM measurement WHERE measurement.person_id = pair.person_id
        AND measurement_datetime >= starts AND measurement_datetime < ends) AS shared_measurements
FROM pair
