-- Each stay's 28-day outcome, once per death report.
-- uses: first_day_glucose
WITH followed AS (
    SELECT global_chain_id, ifnull(first_measurement, chain_start) AS index_time, death_date,
        (epoch_us(death_date) - epoch_us(index_time)) / 8.64e10 AS days_lived
    FROM chain_visits LEFT JOIN first_day_glucose USING (global_chain_id)
        LEFT JOIN death USING (person_id)
)
SELECT global_chain_id, index_time, death_date,
    CASE WHEN days_lived BETWEEN 0 AND 28 THEN days_lived
        WHEN days_lived < 0 AND 'early_deaths' IN corrected THEN 0 ELSE 28 END AS survival_time,
    if(days_lived <= 28, 1, 0) AS status
FROM followed, flaws_corrected
