-- Each stay's 24 hours with the most charted minutes.
-- uses: chain_measurements
WITH candidate AS (
    SELECT global_chain_id, charted_minute AS peak_start, count(*) OVER (
        PARTITION BY global_chain_id ORDER BY charted_minute
        RANGE BETWEEN CURRENT ROW AND INTERVAL 1439 MINUTE FOLLOWING) AS peak_minutes
    FROM (SELECT DISTINCT global_chain_id, charted_minute FROM chain_measurements)
), peak AS (
    FROM candidate
    QUALIFY row_number() OVER (PARTITION BY global_chain_id ORDER BY peak_minutes DESC,
        peak_start) = 1
)
SELECT global_chain_id, peak_start, peak_minutes,
    count(DISTINCT measurement_concept_id) AS peak_types
FROM peak JOIN chain_measurements USING (global_chain_id)
WHERE charted_minute >= peak_start AND charted_minute < peak_start + INTERVAL 24 HOUR
GROUP BY ALL
