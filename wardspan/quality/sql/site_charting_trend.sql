-- The exact counts that the monthly trend estimates.
-- uses: chain_measurements
SELECT src_name, date_trunc('month', charted_minute)::DATE AS month_start,
    sum(copies)::BIGINT AS n_rows,
    count(DISTINCT person_id) AS persons, count(DISTINCT measurement_concept_id) AS types,
    count(DISTINCT (person_id, charted_minute)) AS person_minutes
FROM (
    SELECT DISTINCT src_name, person_id, measurement_id, measurement_concept_id, charted_minute,
        count(*) OVER (PARTITION BY global_chain_id, measurement_id) AS copies
    FROM chain_measurements
)
GROUP BY ALL
