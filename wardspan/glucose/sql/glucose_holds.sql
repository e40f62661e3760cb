-- The spans of the first day for which each glucose value holds.
-- uses: chain_visits, standing_glucose
WITH first_day AS (
    SELECT *, least(chain_start + INTERVAL 24 HOUR, chain_end) AS day_end FROM chain_visits
)
SELECT global_chain_id, reading_time AS hold_start,
    lead(reading_time, 1, day_end) OVER (PARTITION BY global_chain_id ORDER BY reading_time)
        AS hold_end,
    glucose, (epoch_us(hold_end) - epoch_us(hold_start)) / 3.6e9 AS hold_hours
FROM first_day JOIN standing_glucose USING (person_id)
WHERE reading_time >= chain_start AND reading_time < day_end
QUALIFY glucose IS NOT NULL
