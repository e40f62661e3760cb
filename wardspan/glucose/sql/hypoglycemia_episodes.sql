-- Runs of low readings; a run is numbered by the normal readings before it and ends with the next.
-- uses: chain_visits, standing_glucose
WITH numbered AS (
    SELECT *, glucose < 70 AS low, count(*) FILTER (glucose >= 70) OVER (
        PARTITION BY global_chain_id ORDER BY reading_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM chain_visits JOIN standing_glucose USING (person_id)
    WHERE glucose IS NOT NULL AND reading_time >= chain_start AND reading_time < chain_end
)
SELECT global_chain_id, min(reading_time) AS episode_start,
    coalesce(min(reading_time) FILTER (NOT low), chain_end) AS episode_end,
    bool_or(NOT low) AS recovered, count(*) FILTER (low) AS n_readings, min(glucose) AS nadir
FROM numbered
GROUP BY global_chain_id, chain_end, run
HAVING bool_or(low)
