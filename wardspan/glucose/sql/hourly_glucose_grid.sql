-- First-day glucose and insulin by the hour.
-- uses: glucose_holds, insulin_doses
WITH grid AS (
    SELECT *, chain_start + to_hours(hour_index) AS grid_time
    FROM (SELECT *, unnest(range(24))::INT AS hour_index FROM chain_visits)
    WHERE grid_time < chain_end AND global_chain_id IN (SELECT global_chain_id FROM glucose_holds)
)
SELECT global_chain_id, hour_index, grid_time,
    (SELECT max(glucose) FROM glucose_holds AS held
        WHERE held.global_chain_id = grid.global_chain_id
        AND hold_start <= grid_time AND grid_time < hold_end) AS glucose,
    (SELECT count(*) FROM insulin_doses AS dose WHERE dose.person_id = grid.person_id
        AND grid_time <= dose_time AND dose_time < grid_time + INTERVAL 1 HOUR) AS insulin_doses
FROM grid
