-- First-day hours below, in and above the normal range.
-- uses: first_day_glucose
SELECT global_chain_id,
    sum(if(glucose < 70, hold_hours, 0)) AS hours_below,
    sum(if(glucose BETWEEN 70 AND 180, hold_hours, 0)) AS hours_in_range,
    sum(if(glucose > 180, hold_hours, 0)) AS hours_above,
    hours_in_range / sum(hold_hours) AS share_in_range,
    min(glucose) AS min_glucose, max(glucose) AS max_glucose,
    if(min_glucose = max_glucose, 0, sqrt(weighted_avg((glucose - twa_glucose) ^ 2, hold_hours)))
        AS weighted_sd
FROM glucose_holds JOIN first_day_glucose USING (global_chain_id)
GROUP BY global_chain_id
